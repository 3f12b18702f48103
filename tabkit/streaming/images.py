"""Streaming classification of garment images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.pixels import pixel_validation_error
from tabkit.functions.scores import confidence
from tabkit.plans.images.loading import class_names
from tabkit.plans.images.saved_nets import classified, saved_net, trained_net
from tabkit.sources.output import Output
from tabkit.sources.tables import stream_table
from tabkit.streaming.sinks import StreamJob


def stream_image_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Classify incoming images with a saved network and quarantine invalid ones.

    Appends one row per image to the `predictions` table, where `confidence` is the softmax
    probability of the predicted class. Invalid images have no prediction and are also appended to
    `quarantine` with their pixels and validation error. Set `model_path` to use a trained network
    instead of the default `mlp_wide`.
    """
    images_df = stream_table(spark, data_dir, "garment_images")
    net = (
        trained_net(spark, model_path)
        if model_path
        else saved_net(spark, data_dir, "mlp_wide")
    )
    scored_df = classified(images_df, *net).select(
        "image_id",
        F.col("logits").isNotNull().alias("is_valid"),
        "predicted_class",
        F.try_element_at(class_names(spark, data_dir), "predicted_class").alias(
            "predicted_name"
        ),
        confidence(F.col("logits")).alias("confidence"),
    )
    invalid_df = images_df.withColumn(
        "fault", pixel_validation_error(F.col("pixels"))
    ).filter("fault IS NOT NULL")
    job = StreamJob(Output.of_job(spark, "stream_image_scoring", output_dir), every)
    predictions_df, _ = job.append(predictions=scored_df, quarantine=invalid_df)
    return predictions_df
