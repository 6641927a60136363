"""Session helpers for shared scratch storage, checkpointing, scoped config and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuvee.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    default_settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("cuvee")
    return builder.config(map={**default_settings, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every machine can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="cuvee-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions.

    Passing this to `repartition` explicitly prevents AQE from coalescing partitions that are small
    in bytes but expensive to process.
    """
    n_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(n_initial or spark.conf.get("spark.sql.shuffle.partitions"))


class Scratch(Folder):
    """A uniquely named scratch folder inside the shared folder."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark).path}/cuvee-{uuid.uuid4().hex}"
        )

    def hold(self, rows: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Write `rows` as Parquet and read them back to truncate lineage and allow scan pruning."""
        rows.write.partitionBy(*partition_by).parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete this folder. Its name is unique, so it contains only its creator's data."""
        self._fs.delete(self._handle, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block, letting AQE size the cached partitions."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with defaults(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count `rows` and add a broadcast hint if there are at most `max_rows`. Assumes narrow rows."""
    return broadcast(rows) if rows.count() <= max_rows else rows


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` within a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def submit(spark: SparkSession, pool: Executor, func: Callable, *args) -> Future:
    """Submit `func` to `pool`, inheriting the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply `func`, which runs Spark jobs, to `items` concurrently, preserving input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [submit(spark, pool, func, item) for item in items]
        return [future.result() for future in futures]
