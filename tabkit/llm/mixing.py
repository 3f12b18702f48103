"""Mixing sources to target weights by Poisson replication. Built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.draws import DEFAULT_SEED, random_bits, uniform
from tabkit.llm.corpus import row_key
from tabkit.operators.lookup import lookup
from tabkit.runtime import checkpoint_df, repartition_by_keys, get_parallelism

# A document that is repeated more often than this is copied by several tasks.
COPIES_PER_RUN = 1024
# The final shuffle has enough tasks for each to sort no more than about this much text.
BYTES_PER_RANGE = 128 << 20

# Poisson counts beyond so many standard deviations from the mean are too rare for a 53-bit draw.
_TAIL = 9
# Above this mean, exp(-mean) comes too near the smallest double to start a sum with.
_LARGE_MEAN = 500


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat or leave out rows (doc_id, text, source) until each source has its target share.

    Returns one row per copy, in the global order of `shuffle_key`: `document` (a struct of the
    whole input row), its source's target_share and rate from `source_rates`, n_copies (a Poisson
    draw with that rate as its mean), copy_no (from 0) and shuffle_key. The draws are hashes of the
    seed and the row's key, so neither partitioning nor a task that runs again changes them.

    Repeated rows are each copied, equally often. A row without an id draws by its text. A null text
    has size 0 and is copied like any other. An empty table gives no rows.
    """
    rates = compute_source_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    rows = docs.select(
        F.struct("*").alias("document"),
        "source",
        random_bits("mix", seed, *row_key()).alias("key"),
    )
    rated = lookup(rows, rates.drop("size", "n_bytes"), ["source"], weight="n_docs")
    n_copies = poisson_quantile(F.col("rate"), uniform("copies", seed, "key"))
    top_rate, mixed_bytes = rates.selectExpr(
        "zeroifnull(max(rate))", "zeroifnull(sum(rate * n_bytes))"
    ).first()
    copies = (
        _explode_copies(
            rated.withColumn("n_copies", n_copies), any_heavy=top_rate > COPIES_PER_RUN
        )
        .withColumn("shuffle_key", uniform("shuffle", seed, "key", "copy_no"))
        .select(
            "document", "target_share", "rate", "n_copies", "copy_no", "shuffle_key"
        )
    )
    # The keys are uniform, so equal ranges are balanced and need no pass that samples them.
    n_ranges = max(
        get_parallelism(docs.sparkSession), math.ceil(mixed_bytes / BYTES_PER_RANGE)
    )
    ranged = copies.repartitionById(
        n_ranges, (F.col("shuffle_key") * n_ranges).cast("int")
    )
    return ranged.sortWithinPartitions("shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per source: n_docs, n_bytes, size, target_share and rate, a document's mean copy count.

    A row's `size` is the characters of its text, unless another column is given, such as a count
    of tokens. The mixture is `epochs` times as large as the input. Shares follow `weights`, where
    a source that is not named gets nothing; without them they follow size ** (1 / temperature).
    Null is a source of its own. A source of size 0 gets no share, whatever its weight.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise InputError("epochs and weights must be finite and not negative")
    if not temperature > 0:
        raise InputError("temperature must be positive")
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        pairs = (
            F.lit(item)
            for name, value in weights.items()
            for item in (name, float(value))
        )
        weight = F.create_map(*pairs).cast("map<string, double>")[F.col("source")]
    row_size = F.greatest(F.length("text") if size is None else size, F.lit(0))
    sources = checkpoint_df(
        docs.groupBy("source")
        .agg(
            F.count("*").alias("n_docs"),
            F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
            F.sum(row_size).alias("size"),
        )
        .withColumn("weight", F.when(F.col("size") > 0, weight))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.zeroifnull(F.try_divide("weight", F.lit(total_weight)))
    rate = F.zeroifnull(F.try_divide(share * epochs * F.lit(total_size), "size"))
    return sources.select(
        "source",
        "n_docs",
        "n_bytes",
        "size",
        share.alias("target_share"),
        rate.alias("rate"),
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """The smallest count k for which a Poisson variable has P(X <= k) above `probability`."""
    large = mean > _LARGE_MEAN
    first = F.when(large, F.floor(mean - _TAIL * F.sqrt(mean))).otherwise(0)
    last = F.ceil(mean + _TAIL * (F.sqrt(mean) + 2))
    log_mass = (
        F.when(large, first * F.log(mean) - _log_factorial(first)).otherwise(0) - mean
    )

    def state(count: Column, mass: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), mass.alias("mass"), total.alias("total"))

    def advance(so_far: Column, count: Column) -> Column:
        mass = so_far["mass"] * mean / count
        further = state(count, mass, so_far["total"] + mass)
        return F.when(so_far["total"] > probability, so_far).otherwise(further)

    start = state(first, F.exp(log_mass), F.exp(log_mass))
    return F.aggregate(F.sequence(first + 1, last), start, advance)["count"]


def _explode_copies(counted: DataFrame, any_heavy: bool) -> DataFrame:
    """One row per `copy_no`. Runs of copies are first dealt out where a source's rate is huge."""
    starts = (
        f"explode(IF(n_copies > 0, sequence(0, n_copies - 1, {COPIES_PER_RUN}), NULL))"
    )
    runs = counted.withColumn("run", F.expr(starts))
    if any_heavy:
        heavy = F.col("rate") > COPIES_PER_RUN
        runs = runs.filter(~heavy).union(
            repartition_by_keys(runs.filter(heavy), "key", "run")
        )
    last = F.least(F.col("run") + COPIES_PER_RUN, "n_copies") - 1
    return runs.withColumn("copy_no", F.explode(F.sequence("run", last)))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, which is as exact as a double from n = 200 on."""
    return (
        (n + 0.5) * F.log(n)
        - n
        + math.log(2 * math.pi) / 2
        + 1 / (12 * n)
        - F.pow(n, -3) / 360
    )
