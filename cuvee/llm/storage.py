"""Helpers for intermediate tables and direct file I/O from Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from cuvee.session import Scratch


def hold(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory."""
    return Scratch(df.sparkSession).hold(df)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to its input rows.

    Spark splits a skewed join key only if it shuffles both sides itself, and it skips the shuffle
    for an aggregate that is already partitioned by that key.
    """
    return aggregated.hint("rebalance")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for `uri`, mapping Hadoop's `s3a` and `s3n` to `s3`."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `uri` on success.

    A failed task never leaves a partial file at `uri`, so a retry can safely use the same path.
    """
    fs, path = _resolve_filesystem(uri)
    directory, filename = posixpath.split(path)
    tmp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp_path, compression=None, buffer_size=2**20) as stream:
        yield stream
    fs.move(tmp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)
