"""Loan application jobs, from CSV ingestion to approval classifiers."""

from tabkit.plans.loans.approval_job import (
    loan_approval_job,
    loan_blind_comparison,
    loan_cross_validation,
    loan_csv_folder_approval_job,
)
from tabkit.plans.loans.classifiers import (
    loan_cutoff_job,
    loan_decision_tree,
    loan_forest_importance,
    loan_logistic_regression,
    loan_logistic_weights,
    loan_random_forest,
    loan_random_split,
    loan_score_undecided,
    loan_tree_rules,
)
from tabkit.plans.loans.deliveries import (
    loan_csv_folder_ingest,
    loan_csv_infer_schema,
    loan_csv_ingest,
    loan_delivery_upsert,
)
from tabkit.plans.loans.evaluation import loan_accuracy_report, loan_confusion_counts
from tabkit.plans.loans.features import (
    loan_approval_by_feature,
    loan_bins,
    loan_category_index,
    loan_chi_square,
    loan_encode_deliveries,
    loan_feature_vectors,
    loan_selected_vectors,
)
from tabkit.plans.loans.headers import loan_csv_header_load
from tabkit.plans.loans.quality import (
    loan_fill_values,
    loan_impute,
    loan_null_profile,
    loan_outlier_report,
    loan_outlier_rows,
    loan_quartiles_approx,
    loan_segment_outliers_approx,
    loan_value_counts,
)

__all__ = [
    "loan_accuracy_report",
    "loan_approval_by_feature",
    "loan_approval_job",
    "loan_bins",
    "loan_blind_comparison",
    "loan_category_index",
    "loan_chi_square",
    "loan_confusion_counts",
    "loan_cross_validation",
    "loan_csv_folder_approval_job",
    "loan_csv_folder_ingest",
    "loan_csv_header_load",
    "loan_csv_infer_schema",
    "loan_csv_ingest",
    "loan_cutoff_job",
    "loan_decision_tree",
    "loan_delivery_upsert",
    "loan_encode_deliveries",
    "loan_feature_vectors",
    "loan_fill_values",
    "loan_forest_importance",
    "loan_impute",
    "loan_logistic_regression",
    "loan_logistic_weights",
    "loan_null_profile",
    "loan_outlier_report",
    "loan_outlier_rows",
    "loan_quartiles_approx",
    "loan_random_forest",
    "loan_random_split",
    "loan_score_undecided",
    "loan_segment_outliers_approx",
    "loan_selected_vectors",
    "loan_tree_rules",
    "loan_value_counts",
]
