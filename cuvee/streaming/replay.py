"""Backfill a streaming job from a stored table, oldest rows first."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, width_bucket

from cuvee.session import Scratch
from cuvee.sources.folders import Folder
from cuvee.streaming.job import StreamJob, read_landing_stream

WAVE = "wave"
N_WAVES = 3


def assign_waves_by_time(
    rows: DataFrame, timestamp_col: str, n_waves: int = N_WAVES
) -> Column:
    """Return each row's zero-based wave index, splitting the time range into equal buckets."""
    seconds = col(timestamp_col).cast("timestamp").cast("double")
    min_seconds, max_seconds = rows.agg(F.min(seconds), F.max(seconds)).first()
    bucket = width_bucket(seconds, lit(min_seconds), lit(max_seconds), n_waves)
    return least(bucket, lit(n_waves)) - 1


def _write_parquet(rows: DataFrame, folder: Folder, within: list[str]) -> None:
    rows.write.parquet(folder.path, partitionBy=within)


class Replay:
    """Stages a table's rows unchanged, then moves them to a landing folder one wave at a time."""

    def __init__(
        self,
        rows: DataFrame,
        wave: Column,
        write: Callable[[DataFrame, Folder, list[str]], None] = _write_parquet,
    ):
        scratch = Scratch(rows.sparkSession)
        self.landing = scratch / "landing"
        self._held = scratch / "held"
        self._schema = rows.schema
        self.landing.create()
        write(rows.withColumn(WAVE, wave), self._held, [WAVE])

    @classmethod
    def by_time(cls, rows: DataFrame, timestamp_col: str) -> "Replay":
        return cls(rows, assign_waves_by_time(rows, timestamp_col))

    def stream(self) -> DataFrame:
        return read_landing_stream(self.landing.spark, self.landing.path, self._schema)

    def release(self, wave: int) -> None:
        if self._held.holds(partition_dir := f"{WAVE}={wave}"):
            (self._held / partition_dir).move_into(self.landing)


def backfill(job: StreamJob, *sources: Replay, n_waves: int = N_WAVES) -> None:
    """Run a job once per wave, stopping after each and restarting from its checkpoint."""
    for wave in range(n_waves):
        for source in sources:
            source.release(wave)
        job.catch_up()
