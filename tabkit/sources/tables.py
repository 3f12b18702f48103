"""Schemas and readers for the input tables at `<data_dir>/<name>.parquet` (file or directory)."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabkit.errors import InputError

# CSV schema inference can assign any of these types to a numeric column.
_NUMERIC_OR_STRING_TYPES = "int|bigint|double|string"

TABLE_SCHEMAS = {
    "loan_applications": {
        "loan_id": "string",
        "gender": "string",
        "married": "string",
        "dependents": "string",
        "education": "string",
        "self_employed": "string",
        "applicant_income": _NUMERIC_OR_STRING_TYPES,
        "coapplicant_income": _NUMERIC_OR_STRING_TYPES,
        "loan_amount": _NUMERIC_OR_STRING_TYPES,
        "loan_amount_term": _NUMERIC_OR_STRING_TYPES,
        "credit_history": _NUMERIC_OR_STRING_TYPES,
        "property_area": "string",
        "loan_status": "string",
    },
    "loan_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "loan_predictions": {
        "loan_id": "string",
        "model_name": "string",
        "predicted_status": "string",
    },
    "price_bars": {
        "ticker": "string",
        "trade_date": "date",
        "close_price": "double",
        "fetched_at": "timestamp_ntz|timestamp",
    },
    "price_forecasts": {
        "ticker": "string",
        "trade_date": "date",
        "model_name": "string",
        "scaled_forecast": "double",
    },
    "garment_images": {
        "image_id": "bigint",
        "image_set": "string",
        "class_no": "bigint",
        "pixels": "array<array<smallint>>",
    },
    "garment_idx_files": {"file_name": "string", "content": "binary"},
    "garment_classes": {"class_no": "bigint", "class_name": "string"},
    "net_weights": {
        "net_name": "string",
        "tensor_name": "string",
        "row_no": "int",
        "weights": "array<float>|array<double>",
    },
    "image_logits": {
        "run_id": "bigint",
        "image_id": "bigint",
        "logits": "array<float>|array<double>",
    },
    "training_runs": {
        "run_id": "bigint",
        "net_name": "string",
        "hidden_sizes": "array<int>",
        "learning_rate": "double",
        "dropout": "double",
        "max_epochs": "int",
    },
    "epoch_log": {
        "run_id": "bigint",
        "epoch": "int",
        "train_loss": "double",
        "val_loss": "double",
        "val_acc": "double",
        "logged_at": "timestamp_ntz|timestamp",
    },
    "batch_log": {
        "run_id": "bigint",
        "epoch": "int",
        "phase": "string",
        "batch_no": "bigint",
        "batch_rows": "int",
        "loss": "float|double",
        "n_correct": "int",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's columns declared in `TABLE_SCHEMAS`, validating their presence and types."""
    return read_columns(spark, data_dir, name, TABLE_SCHEMAS[name])


def read_columns(
    spark: SparkSession, data_dir: str, name: str, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Read the given columns from any table, validating that each has one of its allowed types."""
    try:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        raise InputError(
            f"table {name} cannot be read: {error.getMessage()}"
        ) from error
    actual_types = dict(df.dtypes)
    schema_errors = [
        f"{column} must be {types.replace('|', ' or ')} but is {actual_types.get(column, 'absent')}"
        for column, types in expected_schema.items()
        if actual_types.get(column) not in types.split("|")
    ]
    if schema_errors:
        raise InputError(f"table {name}: " + "; ".join(schema_errors))
    return df.selectExpr(*expected_schema)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read the table as a file stream, processing any backlog at `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The braces make the path a glob, the only form in which the file source accepts a single file.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
