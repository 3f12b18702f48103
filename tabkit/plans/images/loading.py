"""Validate, count and store the labelled garment images."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.pixels import pixel_validation_error
from tabkit.operators.ranking import add_global_row_number
from tabkit.runtime import collect_at_most
from tabkit.sources.batches import BatchStore, load_incrementally
from tabkit.sources.binary_files import write_binary_files, read_binary_files
from tabkit.sources.idx_files import IDX_NAME_PATTERN, read_idx_pairs
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

N_CLASSES = 10
MAX_NAMED_CLASSES = 1000


def has_label() -> Column:
    """Return whether `class_no` is a valid class index. The result is never null."""
    return F.col("class_no").between(0, N_CLASSES - 1).eqNullSafe(True)


def read_images(
    spark: SparkSession, data_dir: str, image_set: str | None = None
) -> DataFrame:
    """Read images, optionally filtered by `image_set`, without validating pixels or labels."""
    images = read_table(spark, data_dir, "garment_images")
    return (
        images if image_set is None else images.filter(F.col("image_set") == image_set)
    )


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the images with no `pixel_validation_error`, including unlabelled ones."""
    return images.filter(pixel_validation_error(F.col("pixels")).isNull())


def class_names(spark: SparkSession, data_dir: str) -> Column:
    """Build a literal map from class_no to class_name, for lookups without a join."""
    classes = collect_at_most(
        read_table(spark, data_dir, "garment_classes"), MAX_NAMED_CLASSES
    )
    numbers, names = (F.lit([row[i] for row in classes]) for i in range(2))
    return F.map_from_arrays(numbers.cast("array<bigint>"), names.cast("array<string>"))


def image_idx_folder_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    idx_dir: str | None = None,
) -> DataFrame:
    """Import IDX file pairs, partitioning the output by image set, and quarantine invalid pairs.

    Files are read from `idx_dir` or, if it is omitted, staged in `landed` from the
    garment_idx_files table. Each batch commits the `images` and `quarantine` tables. A rerun skips
    file stems already imported and retries the rest. Returns every image imported so far, with its
    file stem, position in the file and class name.
    """
    output = Output.of_job(spark, "image_idx_folder_import", output_dir)
    if idx_dir is None:
        stored = read_table(spark, data_dir, "garment_idx_files")
        files = write_binary_files(
            stored.filter(F.col("file_name").rlike(IDX_NAME_PATTERN)),
            output.path("landed"),
        )
    else:
        files = read_binary_files(spark, idx_dir)
    batch_store = BatchStore(spark, output.path("loads"))
    batch_no = batch_store.next_number()
    stems, images = read_idx_pairs(
        files, skipped=batch_store.read("imported") if batch_no else None
    )
    class_name = F.try_element_at(class_names(spark, data_dir), "class_no").alias(
        "class_name"
    )
    images = images.select(
        "stem", "item_no", "image_set", "class_no", class_name, "pixels"
    )
    with batch_store.writing(batch_no) as batch_dir:
        writer = images.withColumn("set", F.col("image_set")).write.partitionBy("set")
        writer.parquet(f"{batch_dir}/images")
        stems.filter("reason IS NULL").select("stem").write.parquet(
            f"{batch_dir}/imported"
        )
        stems.filter("reason IS NOT NULL").write.parquet(f"{batch_dir}/quarantine")
    output.report("stems", stems.groupBy("reason").count())
    return batch_store.read("images", schema=images.schema)


def image_idx_folder_table(
    spark: SparkSession, idx_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a directory of IDX files into the garment_images table used by the other image jobs.

    Image IDs start at 1, ordered by file stem and position in the file. Invalid pairs are written
    to the `quarantine` table.
    """
    output = Output.of_job(spark, "image_idx_folder_table", output_dir)
    stems, images = read_idx_pairs(read_binary_files(spark, idx_dir))
    output.write_table("quarantine", stems.filter("reason IS NOT NULL"))
    numbered = add_global_row_number(images, ["stem", "item_no"], "image_id")
    table = numbered.select("image_id", "image_set", "class_no", "pixels")
    return output.write_table("garment_images.parquet", table)


def image_set_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid, labelled images partitioned by image set, and quarantine the rest.

    A rerun skips sets already loaded. Returns every image loaded so far with its `outcome`, the
    first match among 'no_pixels', 'bad_shape', 'bad_pixel', 'unlabelled' and 'ok'.
    """
    images = read_images(spark, data_dir)
    class_map = class_names(spark, data_dir)

    def write_batch(new_images: DataFrame, batch_dir: str) -> None:
        # Write both areas in one pass: `images/area=ok/set=train`, `images/area=quarantine/set=train`, ...
        routed = _with_outcome(new_images, class_map).selectExpr(
            "*",
            "if(outcome = 'ok', 'ok', 'quarantine') AS area",
            "url_encode(image_set) AS set",
        )
        routed.write.partitionBy("area", "set").parquet(f"{batch_dir}/images")

    batch_store = BatchStore(
        spark, Output.of_job(spark, "image_set_load", output_dir).path("loads")
    )
    load_incrementally(batch_store, images, "image_set", write_batch)
    return batch_store.read(
        "images", schema=_with_outcome(images, class_map).drop("pixels").schema
    )


def image_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per set and class to check for class imbalance.

    Images with invalid pixels are included. Classes with no images get a zero count, and images
    with an unknown class are grouped into one extra row per set, with a null class.
    """
    class_map = class_names(spark, data_dir)
    known_class = F.when(
        F.map_contains_key(class_map, F.col("class_no")), F.col("class_no")
    )
    counts = (
        read_images(spark, data_dir)
        .groupBy("image_set", known_class.alias("class_no"))
        .count()
    )
    zero_counts = counts.select("image_set", F.explode(F.map_keys(class_map)), F.lit(0))
    n_images = F.col("n_images")
    return (
        counts.union(zero_counts)
        .groupBy("image_set", "class_no")
        .agg(F.sum("count").alias("n_images"))
        .select(
            "image_set",
            "class_no",
            F.try_element_at(class_map, "class_no").alias("class_name"),
            n_images,
            (n_images / F.sum(n_images).over(Window.partitionBy("image_set"))).alias(
                "share"
            ),
        )
    )


def _with_outcome(images: DataFrame, class_map: Column) -> DataFrame:
    enriched = images.withColumn("class_name", F.try_element_at(class_map, "class_no"))
    label_status = F.when(F.col("class_name").isNull(), "unlabelled").otherwise("ok")
    return enriched.withColumn(
        "outcome", F.coalesce(pixel_validation_error(F.col("pixels")), label_status)
    )
