"""Exactly-once streaming table sinks that can restart from their checkpoints."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabkit.operators.lookup import lookup
from tabkit.runtime import checkpoint_df
from tabkit.sources.batches import KeyedTable
from tabkit.sources.output import Output

# Arbitrarily late data is accepted, so state is never evicted. RocksDB keeps it on disk, off the
# heap. Row count tracking is disabled because it adds a read to every write. Values already set on
# the session take precedence over these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Runs a job's streaming queries, storing their tables and checkpoints in one directory.

    Without `every`, queries process the available input and terminate. With a trigger interval
    such as '1 minute', they poll for new input until stopped. A micro-batch replayed after a
    restart overwrites its previous attempt.
    """

    def __init__(self, output: Output, every: str | None = None):
        self._spark = output.spark
        self._output = output
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def keep_current(
        self, name: str, updates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert each micro-batch's changed rows into a KeyedTable, and return its current rows."""
        table = KeyedTable(self._spark, self._output.path(name), keys)
        self._for_each_batch(
            name, updates, lambda df, batch_id: table.upsert(batch_id, df)
        )
        return table.current() if table.batches.committed() else self._no_rows(updates)

    def keep_summarized(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
        n_buckets: int,
    ) -> DataFrame:
        """Maintain one row per `keys[0]` group by applying `summarize` to its current rows.

        Use this for aggregations that need a group's full history. The history can grow without
        bound and is stored in the `<name>_history` table, partitioned by group into `n_buckets`
        buckets. Each micro-batch reads only the affected buckets and recomputes only the affected
        groups.
        """
        group_key = keys[0]
        history_path = self._output.path(f"{name}_history")
        history = KeyedTable(self._spark, history_path, keys, n_buckets=n_buckets)
        summaries = KeyedTable(self._spark, self._output.path(name), [group_key])

        def refresh_summaries(batch_df: DataFrame, batch_id: int) -> None:
            history.upsert(batch_id, batch_df)
            if not (buckets := history.buckets_of(batch_id)):
                return
            changed_keys = (
                history.batches.read("rows", [batch_id]).select(group_key).distinct()
            )
            history_df = checkpoint_df(history.current(buckets))
            counts = (
                history_df.groupBy(group_key)
                .count()
                .join(changed_keys, group_key, "left_semi")
            )
            affected_df = lookup(
                history_df, counts, [group_key], weight="count"
            ).filter("count IS NOT NULL")
            # If a group no longer has a summary, a row of nulls overwrites the stale one.
            summaries.upsert(
                batch_id,
                changed_keys.join(
                    summarize(affected_df.drop("count")), group_key, "left"
                ),
            )

        self._for_each_batch(name, updates, refresh_summaries)
        if not summaries.batches.committed():
            return summarize(self._no_rows(updates))
        return summaries.current()

    def append(self, **streams: DataFrame) -> list[DataFrame]:
        """Append each stream to the Parquet table of the same name, and return the tables."""
        paths = {name: self._output.path(name) for name in streams}
        _await_termination(
            [
                self._start(
                    name, df.writeStream.format("parquet").option("path", paths[name])
                )
                for name, df in streams.items()
            ]
        )
        reader = self._spark.read
        return [
            reader.schema(df.schema).parquet(paths[name])
            for name, df in streams.items()
        ]

    def _for_each_batch(
        self, name: str, updates: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        _await_termination(
            [
                self._start(
                    name, updates.writeStream.outputMode("update").foreachBatch(handler)
                )
            ]
        )

    def _no_rows(self, stream: DataFrame) -> DataFrame:
        return self._spark.createDataFrame([], stream.schema)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", self._output.path(f"checkpoints/{name}")
        )
        conf = self._spark.conf
        unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONF[key])
        try:
            return writer.trigger(**self._trigger).start()
        finally:
            # A query copies the session config on start, so it is safe to restore it here.
            for key in unset_keys:
                conf.unset(key)


def _await_termination(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
