"""Incrementally update the stored close series by upserting deliveries of new and restated bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.cells import is_finite
from tabkit.operators.versions import latest_per_key
from tabkit.plans.prices.series import read_bars
from tabkit.runtime import create_small_df
from tabkit.sources.batches import KeyedTable
from tabkit.sources.output import Output

KEYS = ("ticker", "trade_date")
# Batch IDs reserved per delivery: the first for the delivery itself, the rest for late-arriving data.
PARTS_PER_DELIVERY = 1_000_000

_SUMMARY_SCHEMA = (
    "ticker string, fetch_year int,"
    " n_inserted bigint, n_updated bigint, n_unchanged bigint, n_stored bigint"
)


def price_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the bars into the stored closes, treating each fetch year as one delivery.

    Returns one row per ticker and delivery with the inserted, updated and unchanged day counts and
    the running total of stored days. On completion, the table `closes` holds the same series as
    `price_history_load`.
    """
    output = Output.of_job(spark, "price_store_upsert", output_dir)
    store = KeyedTable(spark, output.path("closes"), KEYS)
    upsert_deliveries(
        store, read_bars(spark, data_dir).withColumn("delivery", F.year("fetched_at"))
    )
    if not store.batches.committed():
        return create_small_df(spark, [], _SUMMARY_SCHEMA)
    counts = (
        store.batches.read("rows")
        .groupBy("ticker", F.col("delivery").alias("fetch_year"))
        .agg(
            F.expr("count_if(change = 'inserted') AS n_inserted"),
            F.expr("count_if(change = 'updated') AS n_updated"),
            F.expr("count_if(change = 'unchanged') AS n_unchanged"),
        )
    )
    cumulative_window = Window.partitionBy("ticker").orderBy("fetch_year")
    return counts.withColumn("n_stored", F.sum("n_inserted").over(cumulative_window))


def upsert_deliveries(store: KeyedTable, bars: DataFrame) -> None:
    """Upsert bars into the store, committing one batch per `delivery` in ascending order.

    A rerun resumes at the first uncommitted delivery. Late-arriving bars for earlier deliveries are
    committed first as an extra batch, but only if they supersede the stored version. Changes for
    the whole backlog are computed in one pass, to avoid reading the store for each batch.
    """
    committed_ids = store.batches.committed()
    late_batch_id = committed_ids[-1] + 1 if committed_ids else None
    batch_id = F.greatest(
        F.col("delivery").cast("bigint") * PARTS_PER_DELIVERY, F.lit(late_batch_id)
    )
    valid_bars = bars.filter(is_finite("close_price")).withColumn("part", batch_id)
    versions = latest_per_key(
        valid_bars, [*KEYS, "part"], ["fetched_at", "close_price"]
    )
    if committed_ids:
        existing_df = store.current().join(versions, list(KEYS), "left_semi")
        base_versions = existing_df.select(*KEYS, "fetched_at", "close_price")
        versions = versions.unionByName(base_versions, allowMissingColumns=True)
    changes = _classify_changes(versions).filter(
        F.col("supersedes") | ~F.col("part").eqNullSafe(late_batch_id)
    )
    store.upsert_backlog(changes.drop("supersedes"), numbered_by="part")


def _classify_changes(versions: DataFrame) -> DataFrame:
    """Return the post-upsert values and `change` type for each incoming row."""
    version = F.struct("fetched_at", "close_price")
    key_window = Window.partitionBy(*KEYS).orderBy(F.asc_nulls_first("part"))
    previous_version = F.max(version).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("before", previous_version)
        .withColumn("after", F.greatest("before", version))
        .filter("part IS NOT NULL")
        .selectExpr(
            *KEYS,
            "after.*",
            """CASE WHEN before IS NULL THEN 'inserted'
                    WHEN after.close_price = before.close_price THEN 'unchanged'
                    ELSE 'updated' END AS change""",
            "NOT (after <=> before) AS supersedes",
            "delivery",
            "part",
        )
    )
