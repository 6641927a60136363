"""Shared test helpers for building DataFrames, computing reference metrics and comparing rows."""

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuvee.session import create_small_df
from cuvee.sources.folders import Folder
from cuvee.sources.warehouse import Warehouse

NAN = float("nan")
INF = float("inf")

LEARNABLE_FEATURES = ("strong", "weak", "noise", "flat")


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    names = StructType.fromDDL(ddl).names
    return create_small_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), ddl
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the storage under a new schema name to simulate a restart without a metastore."""
    return Warehouse(
        warehouse.spark, f"s{uuid.uuid4().hex}", location=warehouse.folder.path
    )


def local_path(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos = scores[labels == 1][:, None]
    neg = scores[labels == 0]
    if not (pos.size and neg.size):
        return None
    return float(((pos > neg).sum() + (pos == neg).sum() / 2) / (pos.size * neg.size))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle, in descending order."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return sorted(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan()),
        reverse=True,
    )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(values.to_pylist() for values in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so rounding cannot reorder rows; null < NaN < values."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (0,) if v is None else (1,) if v != v else (2, type(v).__name__, v)
        for v in values
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def generate_learnable_rows(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """Generate rows whose `label` depends only on `strong` and, to a lesser degree, `weak`."""
    rng = np.random.default_rng(seed)
    strong, weak, noise = rng.normal(size=(3, n)).round(2)
    labels = rng.random(n) < 1 / (1 + np.exp(1 - 4 * strong - weak))
    rows = zip(range(n), strong, weak, noise, [1] * n, labels.astype(int))
    return create_df(
        spark,
        "id bigint, strong double, weak double, noise double, flat int, label int",
        rows,
    )


class Crash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crashing(owner: object, method: str, on_call: int = 1) -> Iterator[None]:
    """Raise `Crash` in place of a method's `on_call`-th call and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise Crash("Crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, crash_on_nth_call):
        with pytest.raises((Crash, StreamingQueryException), match="Crash"):
            yield
