"""Read and write semicolon-delimited files with per-file headers.

Spark's CSV reader applies one header to all files by position, which silently swaps columns when
files order them differently. These readers pair every line with its own file's header instead.
They read from a folder or from an archive table with one whole file per row, and both return
one row per data line:

    line_no    the 1-based index among the file's data lines
    line       the line's text
    names      the file's column names
    folded     the lowercased column names
    collides   whether the header has duplicate names, ignoring case

Both split lines the same way: a line ends at LF or EOF, and one trailing CR is stripped.
Byte-order marks and empty lines are ignored.
"""

import posixpath
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    first,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from cuvee.functions.fields import column_name, content
from cuvee.session import cached, defaults, get_shuffle_partitions
from cuvee.sources.folders import Folder

SEPARATOR = ";"
LAYOUT_COLUMNS = ("names", "folded", "collides")

_LINE_END = r"(?:\r?\n|\r?\z)"

# An archived file is a single value, so a scan cannot split it. Repartitioning its lines in chunks
# of this size distributes even a very large file across all tasks.
LINES_PER_CHUNK = 2000

# File headers use a broadcast join up to this total size, and a shuffle join above it.
MAX_BROADCAST_BYTES = 64 * 2**20


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: str | None = None
) -> DataFrame:
    """Read files that all have the same header. Without `schema`, an extra pass infers types."""
    return spark.read.csv(
        paths,
        schema=schema,
        inferSchema=schema is None,
        sep=SEPARATOR,
        header=True,
        enforceSchema=False,
        nullValue="NA",
    )


def split_fields(line: Column) -> Column:
    return split(line, SEPARATOR)


def _with_layout(files_df: DataFrame) -> DataFrame:
    """Derive `raw_names` and the layout columns from `header`."""
    return (
        files_df.withColumn(
            "raw_names", transform(split_fields(col("header")), content)
        )
        .withColumn("names", transform("raw_names", column_name))
        .withColumn("folded", transform("names", lambda name: lower(name)))
        .withColumn("collides", size(array_distinct("folded")) < size("folded"))
    )


def _file_text_without_bom() -> Column:
    text = col("file_text")
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def parse_archive_headers(archive_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse the header of each `file_text` into layout columns, which are null for empty files."""
    first_line = regexp_extract(
        _file_text_without_bom(), rf"\A(?:\r?\n)*+([^\n]*?){_LINE_END}", 1
    )
    files_df = archive_df.select(
        *keep_cols, nullif(first_line, lit("")).alias("header")
    )
    return _with_layout(files_df).drop("header")


def extract_archive_lines(archive_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode `file_text` into one row per data line. `keep_cols` must uniquely identify a file."""
    lines = col("lines")
    non_empty_lines = array_remove(split(_file_text_without_bom(), _LINE_END), "")
    files_df = archive_df.select(*keep_cols, non_empty_lines.alias("lines"))
    chunk_starts = sequence(lit(2), greatest(size(lines), lit(2)), lit(LINES_PER_CHUNK))
    chunks_df = files_df.select(
        *keep_cols,
        get(lines, 0).alias("header"),
        posexplode(
            transform(
                chunk_starts, lambda start: F.slice(lines, start, LINES_PER_CHUNK)
            )
        ),
    ).withColumnsRenamed({"pos": "piece_no", "col": "piece"})
    n_partitions = get_shuffle_partitions(archive_df.sparkSession)
    repartitioned_df = _with_layout(
        chunks_df.repartition(n_partitions, *keep_cols, "piece_no")
    )
    exploded_df = repartitioned_df.select(
        *keep_cols, *LAYOUT_COLUMNS, "piece_no", posexplode("piece").alias("at", "line")
    )
    line_no = col("piece_no").cast("long") * LINES_PER_CHUNK + col("at") + 1
    return exploded_df.select(
        *keep_cols, line_no.alias("line_no"), "line", *LAYOUT_COLUMNS
    )


def write_files(files_df: DataFrame, folder: Folder) -> None:
    """Write each row's `file_text` to its `file_path` under `folder`.

    Spark's writers cannot set output file names, so the tasks use Arrow's file systems. Task
    retries are idempotent: they write the same bytes to the same paths.
    """
    root_uri = re.sub(r"^s3[an]:", "s3:", folder.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                fs.create_dir(posixpath.dirname(f"{root}/{path}"))
                with fs.open_output_stream(f"{root}/{path}") as file:
                    file.write(text.as_buffer())
        yield from ()

    folder.create()
    files_df.mapInArrow(write_partition, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core rather than one per path."""
    n_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores)}


def scan_text(reader: DataFrameReader | DataStreamReader, folder: Folder) -> DataFrame:
    """Read raw lines from all files under `folder`, as a batch or a stream, for `folder_lines`."""
    with defaults(folder.spark, get_listing_settings(folder.spark)):
        text = reader.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    return text.where(~col("value").isin("", "\r")).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block_start"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


@contextmanager
def folder_lines(
    text: DataFrame, folder: Folder, describe: Callable[[Column], Mapping[str, Column]]
) -> Iterator[DataFrame]:
    """Yield the data lines from a `scan_text` of `folder`, valid within the `with` block.

    Each line includes its `file_path` relative to the folder and the columns that `describe`
    derives from that path. Large files are read in parallel blocks and never shuffled into one
    task. The first scan aggregates each block's first line and line count to determine its header
    and starting line number. A second scan joins that metadata to the lines as they are read.
    """
    block_keys = ["scan_task", "file_hash", "block_start"]
    indexed_df = text.withColumns(
        {
            "scan_task": spark_partition_id(),
            "file_hash": xxhash64("uri"),
            "place": monotonically_increasing_id(),
        }
    )
    # Coalesce because Spark creates a task for every few files, however small. Each task adds
    # driver overhead and writes its own file, propagating the small files problem downstream.
    n_cores = folder.spark.sparkContext.defaultParallelism
    indexed_df = indexed_df.coalesce(
        max(get_shuffle_partitions(text.sparkSession), n_cores)
    )
    blocks_df = _get_block_headers(indexed_df, block_keys, folder)
    path_cols = describe(col("file_path"))
    line_offset = coalesce(
        "shift", raise_error("The second scan cut the files into other blocks")
    )
    # Pin the split size: Spark derives it from the core count, which may change between scans.
    with (
        defaults(text.sparkSession, {"spark.sql.files.minPartitionNum": str(n_cores)}),
        cached(_with_layout(blocks_df).withColumns(dict(path_cols))) as headers_df,
    ):
        yield (
            indexed_df.join(
                headers_df.hint(_choose_join_strategy(headers_df)), block_keys, "left"
            )
            .where(coalesce(col("place") + col("shift") > 0, lit(True)))
            .withColumn("line_no", col("place") + line_offset)
            .select("file_path", *path_cols, "line_no", "line", *LAYOUT_COLUMNS)
        )


def _get_block_headers(
    indexed_df: DataFrame, block_keys: Sequence[str], folder: Folder
) -> DataFrame:
    """Return each block's `file_path`, `header` and `shift` (offset from row ID to line number)."""
    file_window = Window.partitionBy("uri").orderBy("block_start")
    lines_before = F.sum("n_lines").over(file_window) - col("n_lines")
    return (
        indexed_df.groupBy(*block_keys)
        .agg(
            count("*").alias("n_lines"),
            F.min(struct("place", "line", "uri")).alias("first"),
        )
        .withColumn("uri", col("first.uri"))
        .select(
            *block_keys,
            _get_relative_path(folder, col("uri")).alias("file_path"),
            first("first.line").over(file_window).alias("header"),
            (lines_before - col("first.place")).alias("shift"),
        )
    )


def _get_relative_path(folder: Folder, uri: Column) -> Column:
    depth = len([segment for segment in folder.path.split("/") if segment])
    encoded_path = regexp_replace(uri, rf"\A(?:[^/]+/+){{{depth}}}", "")
    return url_decode(regexp_replace(encoded_path, r"\+", "%2B"))


def _choose_join_strategy(headers_df: DataFrame) -> str:
    row_bytes = (
        octet_length("file_path") + 2 * octet_length("header") + 48 * size("names")
    )
    estimated_bytes = headers_df.agg(F.sum(row_bytes)).first()[0] or 0
    return "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
