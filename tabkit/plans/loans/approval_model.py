"""Preprocessing and a classifier, trained, saved and applied as a single model."""

import json
from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.models.classifiers import Classifier, FitConfig, fit_classifier
from tabkit.plans.loans.columns import APPROVED, REFUSED
from tabkit.plans.loans.preparation import Preparation, fit_preprocessing
from tabkit.sources.files import FileSystemClient

SCORE_COLUMNS = ("scored", "approval_prob", "predicted_status")


def predicted_status(probability: Column) -> Column:
    """Return APPROVED above 0.5, REFUSED at or below 0.5, and null for a null probability."""
    return (
        F.when(probability > 0.5, APPROVED)
        .when(probability <= 0.5, REFUSED)
        .alias("predicted_status")
    )


@dataclass(frozen=True)
class ApprovalModel:
    """A fitted pipeline that predicts the approval probability of typed applications."""

    preparation: Preparation
    classifier: Classifier

    @classmethod
    def train(
        cls, kind: str, applications: DataFrame, fitting: FitConfig = FitConfig()
    ) -> "ApprovalModel":
        """Fit the preprocessing steps and a classifier of the given kind on typed applications."""
        preparation, _, patterns = fit_preprocessing(applications)
        return cls(
            preparation, fit_classifier(kind, patterns, preparation.arities, fitting)
        )

    def score(self, applications: DataFrame) -> DataFrame:
        """Encode a batch or streaming DataFrame of typed applications and add SCORE_COLUMNS.

        If a numeric value is negative or cannot be imputed, `scored` is false and the other two
        columns are null.
        """
        return (
            self.classifier.transform(self.preparation.encode(applications))
            .selectExpr(
                "*", "is_sound AS scored", "if(is_sound, chance, NULL) AS approval_prob"
            )
            .select("*", predicted_status(F.col("approval_prob")))
        )

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`, overwriting any existing model."""
        fs = FileSystemClient(self.preparation.index.dictionary.sparkSession)
        model = self.classifier.model
        categories = self.classifier.categories
        metadata = {"type": model and type(model).__name__, "categories": categories}
        with fs.replacing(model_dir) as path:
            self.preparation.save(f"{path}/preparation")
            if model is not None:
                model.save(f"{path}/classifier")
            fs.write(f"{path}/classifier.json", json.dumps(metadata, indent=2).encode())

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Check for a complete model in `model_dir` via its metadata file, which is written last."""
        return FileSystemClient(spark).exists(f"{model_dir}/classifier.json")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ApprovalModel":
        if not cls.is_saved(spark, model_dir):
            raise InputError(f"there is no complete approval model in {model_dir}")
        metadata = json.loads(
            FileSystemClient(spark).read(f"{model_dir}/classifier.json")
        )
        model = None
        if metadata["type"]:
            model = getattr(classification, metadata["type"]).load(
                f"{model_dir}/classifier"
            )
        preparation = Preparation.load(spark, f"{model_dir}/preparation")
        return cls(preparation, Classifier(model, metadata["categories"]))
