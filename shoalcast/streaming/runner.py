"""Read Parquet files as a stream and merge micro-batches into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shoalcast.schemas import DELIVERY, TABLE_SCHEMAS
from shoalcast.sources import files
from shoalcast.sources.keyed import KeyedTable
from shoalcast.sources.tables import Tables

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Every micro-batch opens and commits every state store partition. For a few thousand groups, the
# partition count of a large cluster would cost far more than the aggregation itself.
LOW_CARDINALITY_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

_start_lock = Lock()


def read_stream(
    source: Tables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files using its declared schema."""
    reader = source.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **files.NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch is None:
        reader = reader.options(**files.BATCH_SIZE_LIMIT_OPTIONS)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark skips a streaming sink's uncommitted files only when given a plain path, not a glob.
    location = source.locate(name)
    if files.is_folder(source.spark, location):
        return reader.parquet(location)
    # A glob also matches a single file, or a directory that does not exist yet.
    parent_dir, _, basename = location.rpartition("/")
    return reader.parquet(
        f"{files.escape_glob(parent_dir)}/{{{files.escape_glob(basename)}}}"
    )


@dataclass(frozen=True)
class TableStream:
    """A stream whose micro-batches are merged into a table.

    The checkpoint is stored next to the table. On restart, Spark replays the uncommitted batch;
    the merge is idempotent, so no row is lost or counted twice. If `names_batches` is set, each
    batch is tagged with its ID in the `delivery` column, which distinguishes a replay from new
    rows with identical values.
    """

    rows: DataFrame
    table: KeyedTable
    merge: Callable[[DataFrame], object]
    few_groups: bool = False
    names_batches: bool = False

    @classmethod
    def of_aggregate(
        cls,
        agg_df: DataFrame,
        target: Tables,
        name: str,
        key: Sequence[str],
        few_groups: bool,
    ) -> TableStream:
        """Create a stream that upserts each micro-batch's updated aggregates into a table.

        Set `few_groups` for low-cardinality keys that grow only with time, not with the cell count.
        """
        table = KeyedTable.named(target, name, key, agg_df.schema)
        return cls(agg_df, table, table.upsert, few_groups)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like "5 minutes", or `availableNow` if None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._merge_batch)
            .trigger(**trigger)
        )
        # A streaming query captures the session configuration when it starts.
        with _start_lock, _override_conf(
            self.rows.sparkSession, self._state_settings()
        ):
            return writer.start(checkpointLocation=f"{self.table.path}.checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all currently available files and return the table."""
        self.start().awaitTermination()
        return self.table.read()

    def _merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.names_batches:
            batch_df = batch_df.withColumn(DELIVERY, lit(f"batch-{batch_id}"))
        self.merge(batch_df)

    def _state_settings(self) -> dict[str, str]:
        conf = self.rows.sparkSession.conf
        defaults = {
            k: v for k, v in STATE_STORE_DEFAULTS.items() if conf.get(k, None) is None
        }
        return defaults | (LOW_CARDINALITY_SETTINGS if self.few_groups else {})


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
