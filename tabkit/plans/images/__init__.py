"""Garment image jobs, from raw pixel ingestion to classifier training and evaluation."""

from tabkit.plans.images.loading import (
    image_class_counts,
    image_idx_folder_import,
    image_idx_folder_table,
    image_set_load,
)

__all__ = [
    "image_class_counts",
    "image_idx_folder_import",
    "image_idx_folder_table",
    "image_set_load",
]
