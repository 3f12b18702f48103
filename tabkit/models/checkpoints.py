"""Training checkpoints with all the state needed to resume exactly where training stopped."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from tabkit.models.network import AdamState, Network
from tabkit.models.weights import read_weights, weight_table, write_parquet_file
from tabkit.sources.files import FileSystemClient

_STATE_FIELDS = ("weights", "adam_mean", "adam_square")


@dataclass
class Checkpoint:
    """Optimizer state, one record per completed epoch, and the test accuracy if available."""

    state: AdamState
    epochs: list[dict]
    test_accuracy: float | None = None

    def save(self, spark: SparkSession, folder: str, net: Network) -> None:
        """Write `tensors.parquet` (one named set of tensors per state field) and `progress.json`."""
        fs = FileSystemClient(spark)
        tensors = weight_table(net, dict(zip(_STATE_FIELDS, self.state.values)))
        write_parquet_file(fs, f"{folder}/tensors.parquet", tensors)
        progress = {
            "epoch": len(self.epochs),
            "adam_steps": self.state.steps,
            "test_accuracy": self.test_accuracy,
            "epochs": self.epochs,
        }
        fs.write(f"{folder}/progress.json", json.dumps(progress, indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str, net: Network) -> "Checkpoint":
        progress = json.loads(FileSystemClient(spark).read(f"{folder}/progress.json"))
        tensors_df = spark.read.parquet(f"{folder}/tensors.parquet")
        values = np.stack(
            [read_weights(tensors_df, field, net) for field in _STATE_FIELDS]
        )
        state = AdamState(values, progress["adam_steps"])
        return cls(state, progress["epochs"], progress["test_accuracy"])
