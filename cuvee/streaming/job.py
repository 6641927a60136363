"""Streaming jobs that resume from their checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cuvee.session import defaults
from cuvee.sources.delimited import get_listing_settings
from cuvee.sources.warehouse import Warehouse

# Without watermarks, state outgrows the heap. RocksDB keeps it on disk and uploads only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Process a backlog in bounded micro-batches. Raise maxFileAge because by default Spark skips any
# file that is more than a week older than the newest one.
FILE_SOURCE_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files under `path` recursively as a stream."""
    reader = spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS)
    return reader.parquet(path, recursiveFileLookup=True)


def get_state_partitions(spark: SparkSession) -> int:
    """The session's `spark.sql.shuffle.partitions` if that is set, else one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


class StreamJob:
    """A streaming DataFrame and its sink. `name` identifies its checkpoint within the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        stream: DataFrame,
        launch: Callable[[DataStreamWriter], StreamingQuery],
    ):
        self._spark = warehouse.spark
        self._stream = stream
        self._launch = launch
        self.checkpoint = warehouse.folder / f"{name}.progress"

    @classmethod
    def appending(
        cls, warehouse: Warehouse, table: str, stream: DataFrame
    ) -> "StreamJob":
        """Create a job that appends to a table using Spark's exactly-once file sink."""
        name = warehouse.table(table).name
        path = (warehouse.folder / f"{table}.appends").path
        return cls(
            warehouse, table, stream, lambda w: w.toTable(name, "parquet", path=path)
        )

    @classmethod
    def per_batch(
        cls,
        warehouse: Warehouse,
        name: str,
        stream: DataFrame,
        write: Callable[[DataFrame, int], None],
    ) -> "StreamJob":
        """Create a job that passes new and updated rows to `write` using `foreachBatch`.

        The last micro-batch may be replayed after a restart.
        """
        return cls(
            warehouse,
            name,
            stream,
            lambda w: w.outputMode("update").foreachBatch(write).start(),
        )

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query, passing `trigger_options` to `DataStreamWriter.trigger`.

        The first start permanently sets the number of state partitions (`get_state_partitions`).
        """
        writer = self._stream.writeStream.option(
            "checkpointLocation", self.checkpoint.path
        )
        with defaults(self._spark, self._settings()):
            return self._launch(writer.trigger(**trigger_options))

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with defaults(self._spark, self._settings()):
            self.start(availableNow=True).awaitTermination()

    def _settings(self) -> dict[str, str]:
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_state_partitions(self._spark))
        }
        return {
            **STATE_SETTINGS,
            **shuffle_settings,
            **get_listing_settings(self._spark),
        }
