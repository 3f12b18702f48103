"""Model training and inference: Spark ML estimators and neural networks trained in Spark tasks."""
