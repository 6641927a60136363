"""Track training runs: their parameters, metrics, loss curves and models.

The log consists of three append-only tables. A run gets one row when it starts and another when it
ends. `RunLog.runs` returns the latest, so `operators.runs` can query it like any other runs table.
"""

import hashlib
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from queue import SimpleQueue
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from cuvee.models.stored import Ensemble, StoredEnsemble
from cuvee.models.trees import TreeEnsemble, nodes_column
from cuvee.operators.ordered import first_per_group
from cuvee.operators.runs import abandoned_runs
from cuvee.session import create_small_df
from cuvee.sources.tables import SCHEMAS
from cuvee.sources.warehouse import Warehouse

RUNS_TABLE = "training_runs"

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"

Result = TypeVar("Result")


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def derive_run_id(*parts: object) -> str:
    """Hash `parts` into a deterministic run ID that is stable across job restarts."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Run:
    name: str
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    model: Ensemble | None = None
    val_losses: Sequence[float] = ()
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=now)
    end_time: datetime | None = field(default_factory=now)
    status: str = FINISHED


class RunLog:
    """Reads and writes the runs of one experiment in a warehouse."""

    def __init__(
        self, warehouse: Warehouse, experiment_id: int = 1, runs_table: str = RUNS_TABLE
    ):
        self.spark = warehouse.spark
        self.experiment_id = experiment_id
        self._tables = {
            name: warehouse.table(name) for name in ("round_losses", "run_models")
        }
        self._tables[RUNS_TABLE] = warehouse.table(runs_table)
        self._unsaved: SimpleQueue[tuple[Sequence[Run], Future]] = SimpleQueue()
        self._writing = threading.Lock()

    def runs(self) -> DataFrame:
        """Return the latest state of each run in this experiment."""
        return _get_latest_attempts(
            self._read(RUNS_TABLE).where(col("experiment_id") == self.experiment_id)
        )

    def all_runs(self) -> DataFrame:
        """Return the latest state of each run across all experiments."""
        return _get_latest_attempts(self._read(RUNS_TABLE))

    def finished_runs(self) -> DataFrame:
        in_experiment = col("experiment_id") == self.experiment_id
        return self._read(RUNS_TABLE).where(
            in_experiment & (col("run_status") == FINISHED)
        )

    def losses(self) -> DataFrame:
        return self._read("round_losses")

    def models(self) -> DataFrame:
        return self._read("run_models")

    def find(self, run_id: str) -> Row | None:
        """Return the finished run with the given ID, or None if there is none."""
        return self.finished_runs().where(col("run_id") == run_id).first()

    def newest(self, name: str) -> Row | None:
        matching_runs = self.finished_runs().where(col("run_name") == name)
        return matching_runs.orderBy(desc("start_time"), "run_id").first()

    def track(
        self, run: Run, run_fn: Callable[[], tuple[Run, Result]]
    ) -> tuple[Run, Result]:
        """Log a run as RUNNING, call `run_fn`, then log it as FINISHED, or as FAILED on error.

        The run returned by `run_fn` supplies the metrics, the model and any additional params.
        """
        started_run = replace(run, start_time=now(), end_time=None, status=RUNNING)
        self.record(started_run)
        try:
            returned_run, result = run_fn()
        except Exception:
            self.record(replace(started_run, end_time=now(), status=FAILED))
            raise
        finished_run = replace(
            started_run,
            params={**run.params, **returned_run.params},
            metrics=returned_run.metrics,
            model=returned_run.model,
            val_losses=returned_run.val_losses,
            end_time=now(),
            status=FINISHED,
        )
        self.record(finished_run)
        return finished_run, result

    def close_abandoned(self, timeout_hours: float = 24) -> None:
        """Mark the `abandoned_runs` of all experiments as KILLED. Only their rows are written."""
        stale = abandoned_runs(self.all_runs(), timeout_hours)
        self._append(
            RUNS_TABLE, stale.withColumn("run_status", lit(KILLED)).hint("rebalance")
        )

    def record(self, *runs: Run) -> None:
        """Log runs. Thread-safe: calls queued during a write are batched into the next one."""
        write_future = Future()
        self._unsaved.put((runs, write_future))
        with self._writing:
            pending = [self._unsaved.get() for _ in range(self._unsaved.qsize())]
            try:
                if pending:
                    self._write(
                        [run for queued_runs, _ in pending for run in queued_runs]
                    )
            except BaseException as error:
                for _, future in pending:
                    future.set_exception(error)
            else:
                for _, future in pending:
                    future.set_result(None)
        write_future.result()

    def _write(self, runs: Sequence[Run]) -> None:
        """Write models and losses before the run rows, so a finished run always has its model."""
        for run in runs:
            if isinstance(run.model, StoredEnsemble):
                self.append_models(
                    run.model.pieces(self.spark).withColumns(_build_model_columns(run))
                )
        models = [
            _build_model_rows(run)
            for run in runs
            if isinstance(run.model, TreeEnsemble)
        ]
        if models:
            df = self.spark.createDataFrame(
                pa.concat_tables(models), SCHEMAS["run_models"]
            )
            self.append_models(df.coalesce(1))
        losses = [
            {
                "run_id": run.run_id,
                "round_no": i,
                "val_loss": loss,
                "logged_at": run.end_time,
            }
            for run in runs
            for i, loss in enumerate(run.val_losses)
        ]
        if losses:
            df = create_small_df(self.spark, losses, SCHEMAS["round_losses"])
            self._append("round_losses", df.coalesce(1))
        df = create_small_df(self.spark, map(_build_run_row, runs), SCHEMAS[RUNS_TABLE])
        self.append_runs(df.coalesce(1))

    def append_models(self, trees: DataFrame) -> None:
        """Bulk-append models from a DataFrame with the `run_models` schema."""
        self._append("run_models", trees)

    def append_runs(self, runs: DataFrame) -> None:
        """Bulk-append runs from a DataFrame with the `training_runs` schema."""
        self._append(
            RUNS_TABLE, runs.withColumn("experiment_id", lit(self.experiment_id))
        )

    def _read(self, table: str) -> DataFrame:
        return self._tables[table].read_or_empty(SCHEMAS[table])

    def _append(self, table: str, df: DataFrame) -> None:
        self._tables[table].append(df.to(StructType.fromDDL(SCHEMAS[table])))


def _get_latest_attempts(df: DataFrame) -> DataFrame:
    """Return the latest state of each run, using the last attempt if the run was restarted."""
    return first_per_group(
        df, ["run_id"], [desc("start_time"), col("run_status") == RUNNING]
    )


def _build_run_row(run: Run) -> dict:
    return {
        "run_id": run.run_id,
        "parent_run_id": run.parent_run_id,
        "run_name": run.name,
        "run_status": run.status,
        "start_time": run.start_time,
        "end_time": run.end_time,
        "params": {name: str(value) for name, value in run.params.items()},
        "metrics": dict(run.metrics),
    }


def _build_model_columns(run: Run) -> dict[str, Column]:
    return {
        "run_id": lit(run.run_id),
        "learner": lit(run.model.learner),
        "signature": run.model.signature.to_column(),
        "output": lit(run.model.signature.output),
    }


def _build_model_rows(run: Run) -> pa.Table:
    model, n_trees = run.model, len(run.model.trees)
    return pa.table(
        {
            "run_id": [run.run_id] * n_trees,
            "learner": [model.learner] * n_trees,
            "signature": [model.signature.to_records()] * n_trees,
            "output": [model.signature.output] * n_trees,
            "tree_no": np.arange(n_trees, dtype=np.int32),
            "nodes": nodes_column(model.trees, model.signature.names),
        }
    )
