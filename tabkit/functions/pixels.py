"""Validation and transforms for greyscale images stored as arrays of pixel rows.

An image is valid if it is square, has the expected size, and every pixel is in 0..255.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Images are 28 x 28 bytes, scaled to 0..1 and then normalised by this mean and standard deviation.
IMAGE_SIZE = 28
MAX_PIXEL = 255
PIXEL_MEAN = 0.5
PIXEL_STD = 0.5


def pixel_validation_error(pixels: Column, size: int = IMAGE_SIZE) -> Column:
    """Return the first applicable error ('no_pixels', 'bad_shape', 'bad_pixel'), or null if valid."""
    return (
        F.when(pixels.isNull(), "no_pixels")
        .when(~_is_square(pixels, size), "bad_shape")
        .when(~_all_in_pixel_range(F.flatten(pixels)), "bad_pixel")
    )


def flatten_pixels(pixels: Column, size: int = IMAGE_SIZE) -> Column:
    """Flatten the image in row-major order, or return null if it is not `size` x `size`."""
    return F.when(_is_square(pixels, size), F.flatten(pixels))


def scale_pixel(pixel: Column | np.ndarray) -> Column | np.ndarray:
    """Scale pixel values from 0..255 to -1..1."""
    return (pixel / MAX_PIXEL - PIXEL_MEAN) / PIXEL_STD


def normalized(pixels: Column) -> Column:
    """Flatten a valid image in row-major order and scale it to -1..1 using a lookup table."""
    lookup_table = F.lit(scale_pixel(np.arange(MAX_PIXEL + 1)))
    return F.transform(F.flatten(pixels), lambda pixel: F.get(lookup_table, pixel))


def mirrored(pixels: Column) -> Column:
    """Flip the image horizontally."""
    return F.transform(pixels, lambda row: F.reverse(row))


def _is_square(pixels: Column, size: int) -> Column:
    return (F.size(pixels) == size) & F.forall(
        pixels, lambda row: F.size(row).eqNullSafe(size)
    )


def _all_in_pixel_range(values: Column) -> Column:
    # With no match, array_contains returns null if the array contains a null, and false otherwise.
    # This is much cheaper than evaluating a lambda for every pixel.
    no_nulls = F.array_contains(values, F.lit(-1).cast("tinyint")).eqNullSafe(False)
    return no_nulls & (F.array_min(values) >= 0) & (F.array_max(values) <= MAX_PIXEL)
