"""Streaming ingestion of files from a landing folder."""

from pyspark.sql import DataFrame

from cuvee.plans.ingest import malformed, parsed_lines, trainable, well_formed
from cuvee.session import cached
from cuvee.sources.delimited import scan_text
from cuvee.sources.folders import Folder
from cuvee.sources.warehouse import Warehouse
from cuvee.streaming.job import FILE_SOURCE_OPTIONS, StreamJob
from cuvee.wine import FILE_MEASUREMENTS

TRAINING_TABLE = "streamed_training_rows"
QUARANTINE_TABLE = "streamed_quarantine"


def ingest_files(warehouse: Warehouse, source_path: str) -> StreamJob:
    """Build a job that appends training rows from new files and quarantines malformed lines."""
    folder = Folder(warehouse.spark, source_path)
    measurements_ddl = ", ".join(f"{name} double" for name in FILE_MEASUREMENTS)
    training_table = warehouse.table(
        TRAINING_TABLE, partition_by="batch_id"
    ).create_if_absent(
        f"file_id bigint, line_no bigint, {measurements_ddl}, quality int, is_red int, batch_id bigint"
    )
    quarantine_table = warehouse.table(
        QUARANTINE_TABLE, partition_by="batch_id"
    ).create_if_absent(
        "file_id bigint, file_path string, line_no bigint, problem string, line string, "
        "batch_id bigint"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parsed_lines(batch_df, folder) as parsed_df, cached(parsed_df):
            quarantine_table.append_once(malformed(parsed_df), batch_id)
            training_table.append_once(trainable(well_formed(parsed_df)), batch_id)

    reader = warehouse.spark.readStream.options(**FILE_SOURCE_OPTIONS)
    return StreamJob.per_batch(
        warehouse, TRAINING_TABLE, scan_text(reader, folder), write_batch
    )
