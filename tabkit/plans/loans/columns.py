"""Loan application columns, grouped by their role in the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tabkit.operators.cleaning import cast_numbers, normalize_text_nulls
from tabkit.sources.tables import TABLE_SCHEMAS, read_table

COLUMNS = tuple(TABLE_SCHEMAS["loan_applications"])

APPROVED, REFUSED = "Y", "N"

CATEGORICAL_COLUMNS = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "property_area",
)
AMOUNT_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
)
NUMERIC_COLUMNS = (*AMOUNT_COLUMNS, "credit_history")
TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, "loan_status")

# These columns are imputed with the mode and AMOUNT_COLUMNS with the median; others are not imputed.
MODE_IMPUTED_COLUMNS = (
    "gender",
    "married",
    "dependents",
    "self_employed",
    "credit_history",
)

# Lower bin edges. Incomes are monthly, the loan amount is in thousands and the term is in months.
BIN_EDGES = {
    "applicant_income": (0, 3000, 6000, 10000),
    "coapplicant_income": (0, 3000, 6000, 10000),
    "loan_amount": (0, 100, 200, 350),
    "loan_amount_term": (0, 180, 300, 360),
}

# Feature vector order, and the number of features selected for the classifiers.
FEATURES = (*CATEGORICAL_COLUMNS, "credit_history", *AMOUNT_COLUMNS)
N_SELECTED_FEATURES = 8


def typed(applications: DataFrame) -> DataFrame:
    """Normalize null markers and cast numeric columns to finite doubles or null. The ID is unchanged."""
    return cast_numbers(
        normalize_text_nulls(applications, TEXT_COLUMNS), NUMERIC_COLUMNS
    )


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan_applications table and normalize its values with `typed`."""
    return typed(read_table(spark, data_dir, "loan_applications"))
