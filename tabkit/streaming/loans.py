"""Streaming profiling and scoring of loan applications from CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.cells import NULL_TOKENS
from tabkit.plans.loans.approval_model import SCORE_COLUMNS, ApprovalModel
from tabkit.plans.loans.columns import COLUMNS, read_applications, typed
from tabkit.plans.loans.deliveries import (
    parse_accepted_lines,
    rejected_lines,
    parse_well_formed_lines,
)
from tabkit.sources.output import Output
from tabkit.sources.tables import stream_table
from tabkit.streaming.sinks import StreamJob


def stream_loan_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts of empty fields and null tokens per file and column.

    Only well-formed lines are counted. A spike in `missing_share` indicates that an upstream source
    has changed its export. Results are upserted into the `profile` table.
    """
    parsed_df = parse_well_formed_lines(stream_table(spark, data_dir, "loan_csv_lines"))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_empty"),
            F.count_if(F.col(name).isin(*NULL_TOKENS)).alias("n_text_null"),
        )
        for name in COLUMNS
    )
    profile_df = (
        parsed_df.groupBy("file_name")
        .agg(F.array(*column_stats).alias("columns"))
        .selectExpr("file_name", "inline(columns)")
        .selectExpr("*", "(n_empty + n_text_null) / n_rows AS missing_share")
    )
    job = StreamJob(Output.of_job(spark, "stream_loan_profile", output_dir), every)
    return job.keep_current("profile", profile_df, ["file_name", "column_name"])


def stream_loan_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming applications with a saved model and quarantine rejected lines.

    If `model_dir` is not set, a logistic regression is first trained on the stored applications and
    saved in the output directory. The same model is reused on restart.
    """
    output = Output.of_job(spark, "stream_loan_scoring", output_dir)
    if model_dir is None:
        model_dir = output.path("model")
        if not ApprovalModel.is_saved(spark, model_dir):
            applications_df = read_applications(spark, data_dir)
            ApprovalModel.train("logistic_regression", applications_df).save(model_dir)

    lines_df = stream_table(spark, data_dir, "loan_csv_lines")
    scored_df = ApprovalModel.load(spark, model_dir).score(
        typed(parse_accepted_lines(lines_df))
    )
    result_df, _ = StreamJob(output, every).append(
        scores=scored_df.select("file_name", "line_no", "loan_id", *SCORE_COLUMNS),
        quarantine=rejected_lines(lines_df),
    )
    return result_df
