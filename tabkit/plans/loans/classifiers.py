"""Jobs that train, inspect and apply approval classifiers on the stored applications."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import ResultValidationError
from tabkit.functions.draws import DEFAULT_SEED
from tabkit.models.classifiers import KINDS, FitConfig, fit_classifier, fit_classifiers
from tabkit.models.logistic import fit_logistic_weights
from tabkit.models.tree_rules import extract_leaf_rules
from tabkit.operators.cutoffs import area_under_curve, confusion_counts_by_cutoff
from tabkit.operators.lookup import lookup
from tabkit.operators.patterns import count_patterns
from tabkit.operators.sampling import random_split
from tabkit.plans.loans.approval_model import (
    SCORE_COLUMNS,
    ApprovalModel,
    predicted_status,
)
from tabkit.plans.loans.columns import FEATURES, read_applications
from tabkit.plans.loans.evaluation import holdout_counts
from tabkit.plans.loans.preparation import (
    Preparation,
    get_training_examples,
    has_valid_label,
    build_patterns,
    fit_preprocessing,
)
from tabkit.runtime import run_concurrently, checkpoint_df, create_small_df
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

_SCORED_SCHEMA = "model_name string, chance double, positive boolean, n_rows long"


def loan_random_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the loans deterministically into about 80% for training and 20% for testing.

    Returns one row per loan with its source row count. The split depends only on the ID and the
    seed, so duplicates of a loan cannot leak into the test set. Reports the row count per split.
    """
    split = random_split(
        read_table(spark, data_dir, "loan_applications"), "loan_id", seed=seed
    )
    output = Output.of_job(spark, "loan_random_split", output_dir)
    output.report("split_sizes", split.groupBy("split_name").count())
    loan_counts = split.groupBy("loan_id", "split_name").count()
    return loan_counts.selectExpr("loan_id", "count AS n_rows", "split_name")


def loan_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a logistic regression on 80% of the labelled loans and score all of them.

    This is the baseline: ten iterations, no regularization, and the eight selected features treated
    as numeric. Returns one row per loan with its split and approval probability. Reports test
    accuracy.
    """
    return _train_and_predict(
        "logistic_regression", spark, data_dir, output_dir, FitConfig(seed)
    )


def loan_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a decision tree on 80% of the labelled loans and score all of them.

    The maximum depth is five, and a loan's approval probability is the approval rate in its leaf.
    Returns one row per loan with its split. Reports test accuracy.
    """
    return _train_and_predict(
        "decision_tree", spark, data_dir, output_dir, FitConfig(seed)
    )


def loan_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Train a 50-tree random forest on 80% of the labelled loans and score all of them.

    Averaging trees gives more stable probabilities than a single tree. Returns one row per loan
    with its split and approval probability. Reports test accuracy.
    """
    return _train_and_predict("random_forest", spark, data_dir, output_dir, fitting)


def loan_cutoff_job(
    spark: SparkSession, data_dir: str, *, fitting: FitConfig = FitConfig()
) -> DataFrame:
    """Compute the test set confusion matrix at each approval cutoff for all three classifiers.

    False positives and false negatives have different costs, so lenders rarely use a 50% cutoff.
    Returns one row per model and cutoff from 0 to 100 percent, counting deduplicated test loans by
    actual decision and by whether their probability reaches the cutoff. `auc` measures how well
    the model ranks them.
    """
    applications = random_split(
        read_applications(spark, data_dir), "loan_id", seed=fitting.seed
    )
    preparation, encoded, patterns = fit_preprocessing(applications, "split_name")
    test_examples = (
        get_training_examples(encoded).filter("split_name = 'test'").distinct()
    )
    train_patterns = patterns.filter("split_name = 'train'")
    classifiers, test_patterns = run_concurrently(
        spark,
        lambda: fit_classifiers(KINDS, train_patterns, preparation.arities, fitting),
        lambda: build_patterns(test_examples),
    )
    model_scores = (
        classifier.transform(test_patterns).withColumn("model_name", F.lit(kind))
        for kind, classifier in zip(KINDS, classifiers)
    )
    # A zero-count placeholder per model ensures it gets cutoff rows even if the test set is empty.
    placeholders = create_small_df(
        spark, ((kind, 0.0, False, 0) for kind in KINDS), _SCORED_SCHEMA
    )
    scored = checkpoint_df(
        reduce(
            lambda acc, df: acc.union(df.select(*acc.columns)),
            model_scores,
            placeholders,
        )
    )
    counts = confusion_counts_by_cutoff(scored, "model_name")
    return counts.join(area_under_curve(scored, "model_name"), "model_name").selectExpr(
        "model_name",
        "cutoff_percent",
        "true_positives AS true_approved",
        "false_positives AS false_approved",
        "false_negatives AS false_refused",
        "true_negatives AS true_refused",
        "auc",
    )


def loan_logistic_weights(
    spark: SparkSession, data_dir: str, *, weight_decay: float = 0.0001
) -> DataFrame:
    """Return the weights of a converged logistic regression; positive weights favour approval.

    All eleven features are used without scaling, and the intercept comes last. The result is empty
    unless the data contains both approvals and refusals.
    """
    applications = read_applications(spark, data_dir)
    patterns = build_patterns(Preparation.fit(applications).encode(applications))
    weights = fit_logistic_weights(patterns, FEATURES, weight_decay)
    rows = zip(range(len(weights)), (*FEATURES, "intercept"), weights)
    return create_small_df(
        spark, rows, "feature_no int, feature_name string, weight double"
    )


def loan_tree_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a decision tree on all labelled loans and return each leaf as an underwriting rule.

    For each of the eight selected features, `allowed` lists the values that lead to the leaf. Every
    application matches exactly one rule. The counts give each rule's support.
    """
    preparation, _, patterns = fit_preprocessing(read_applications(spark, data_dir))
    tree = fit_classifier("decision_tree", patterns, preparation.arities)
    output = Output.of_job(spark, "loan_tree_rules", output_dir)
    output.report("rule_features", [{"features": preparation.kept}])
    return extract_leaf_rules(tree, patterns, output).select(
        "allowed",
        "n_rows",
        F.col("n_positive").alias("n_approved"),
        predicted_status(F.expr("n_positive / n_rows")),
    )


def loan_forest_importance(
    spark: SparkSession, data_dir: str, *, fitting: FitConfig = FitConfig()
) -> DataFrame:
    """Return the feature importances of a random forest trained on all eleven features.

    Chi-square selection is univariate, so a high `importance` where `selected` is false means it
    dropped a feature that matters through interactions with others. Importances are fractions of
    the total impurity decrease, and are null if there are no training examples.
    """
    preparation, _, patterns = fit_preprocessing(read_applications(spark, data_dir))
    all_arities = replace(preparation, kept=FEATURES).arities
    forest = fit_classifier("random_forest", patterns, all_arities, fitting).model
    importances = (
        forest.featureImportances.toArray().tolist()
        if forest
        else [None] * len(FEATURES)
    )
    rows = (
        (i, name, importances[i], name in preparation.kept)
        for i, name in enumerate(FEATURES)
    )
    schema = "feature_no int, feature_name string, importance double, selected boolean"
    return create_small_df(spark, rows, schema)


def loan_score_undecided(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    classifier: str = "random_forest",
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Train and save a model, reload it, and score the undecided applications.

    Returns one row per undecided loan. The job fails unless the reloaded model's predictions
    exactly match the original's, so the `model` directory is safe to use in `stream_loan_scoring`.
    """
    output = Output.of_job(spark, "loan_score_undecided", output_dir)
    applications = read_applications(spark, data_dir)
    model_dir = output.path("model")
    trained_model, undecided = run_concurrently(
        spark,
        lambda: ApprovalModel.train(classifier, applications, fitting),
        lambda: checkpoint_df(applications.filter(~has_valid_label()).distinct()),
    )

    def score_undecided(model: ApprovalModel) -> DataFrame:
        return model.score(undecided).select("loan_id", *SCORE_COLUMNS)

    expected, _ = run_concurrently(
        spark,
        lambda: checkpoint_df(score_undecided(trained_model)),
        lambda: trained_model.save(model_dir),
    )
    scores = output.write_table(
        "scores", score_undecided(ApprovalModel.load(spark, model_dir))
    )
    if not expected.exceptAll(scores).isEmpty():
        raise ResultValidationError(
            f"the model reloaded from {model_dir} does not predict as the saved one"
        )
    return scores


def _train_and_predict(
    kind: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    fitting: FitConfig,
) -> DataFrame:
    """Train a model, score each distinct feature pattern once, and join the scores to the loans."""
    output = Output.of_job(spark, f"loan_{kind}", output_dir)
    applications = random_split(
        read_applications(spark, data_dir), "loan_id", seed=fitting.seed
    )
    preparation, encoded, patterns = fit_preprocessing(applications, "split_name")
    train_patterns = patterns.filter("split_name = 'train'")
    classifier = fit_classifier(kind, train_patterns, preparation.arities, fitting)

    pattern_scores = classifier.transform(count_patterns(patterns, preparation.kept))
    predictions, _ = run_concurrently(
        spark,
        lambda: lookup(
            get_training_examples(encoded),
            pattern_scores,
            preparation.kept,
            weight="n_rows",
        ),
        lambda: output.report(
            "test_accuracy", holdout_counts(classifier.transform(patterns))
        ),
    )
    loans = predictions.selectExpr(
        "loan_id", "loan_status", "split_name", "chance AS approval_prob"
    )
    return loans.distinct().select("*", predicted_status(F.col("approval_prob")))
