"""Model inference as column functions, vectorised over Arrow batches with matrix products."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.pixels import flatten_pixels, scale_pixel
from tabkit.models.arrays import (
    raise_mmap_threshold,
    row_slices,
    extract_valid_images,
    to_lists,
    to_matrix,
)
from tabkit.models.dense import DenseNet
from tabkit.models.network import Network
from tabkit.models.recurrent import RecurrentNet
from tabkit.models.weights import check_size


def class_scores(net: DenseNet, weights: np.ndarray, pixels: Column) -> Column:
    """Return the network's class scores for each image, or null for invalid images."""
    return _apply_image_udf(net.scores, net.classes, net, weights, pixels)


def first_layer_outputs(net: DenseNet, weights: np.ndarray, pixels: Column) -> Column:
    """Return each first-layer unit's input to batch normalisation, or null for invalid images."""
    return _apply_image_udf(net.first_layer, net.hidden[0], net, weights, pixels)


def forecast_next_values(
    net: RecurrentNet,
    weights: np.ndarray,
    history: Column,
    lookback: int,
    steps: int = 1,
) -> Column:
    """Forecast the next `steps` values autoregressively from `lookback` observations."""
    broadcast_weights = _broadcast_weights(net, weights)

    @F.arrow_udf("array<double>")
    def forecast_batch(histories: pa.Array) -> pa.Array:
        raise_mmap_threshold()
        series = to_matrix(histories, lookback)
        for _ in range(steps):
            series = np.column_stack(
                [series, net.forecast(broadcast_weights.value, series[:, -lookback:])]
            )
        return to_lists(series[:, lookback:], present=np.asarray(histories.is_valid()))

    return _as_nondeterministic(forecast_batch)(history)


def _apply_image_udf(
    forward_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_outputs: int,
    net: DenseNet,
    weights: np.ndarray,
    pixels: Column,
) -> Column:
    """Apply `forward_fn` in an Arrow UDF, where vectorised pixel validation adds little cost."""
    broadcast_weights = _broadcast_weights(net, weights)

    @F.arrow_udf("array<double>")
    def apply_network(pixel_arrays: pa.Array) -> pa.Array:
        valid_mask, images = extract_valid_images(pixel_arrays, net.inputs)
        outputs = np.empty((len(images), n_outputs))
        for row_slice in row_slices(len(images)):
            outputs[row_slice] = forward_fn(
                broadcast_weights.value, scale_pixel(images[row_slice])
            )
        return to_lists(outputs, present=valid_mask)

    return _as_nondeterministic(apply_network)(flatten_pixels(pixels))


def _broadcast_weights(net: Network, weights: np.ndarray) -> Broadcast:
    check_size(net)
    return SparkSession.active().sparkContext.broadcast(weights)


def _as_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a UDF nondeterministic so the optimiser does not duplicate it in downstream filters."""
    return udf.asNondeterministic()
