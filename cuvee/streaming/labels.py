"""Join streaming lab reports with their tasting grades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

from cuvee.sources.warehouse import Table, Warehouse
from cuvee.streaming.copies import deduplicate_stream
from cuvee.streaming.job import StreamJob
from cuvee.wine import FEATURES, with_label

LABELLED_REPORTS_TABLE = "labelled_reports"

# Buffers every report and grade received so far.
JOIN_BUFFER_TABLE = "reports_and_grades"


def attach_labels(
    warehouse: Warehouse,
    arrivals: DataFrame,
    tastings: DataFrame,
    within_days: int = 30,
) -> StreamJob:
    """Append each report joined with every grade its sample got up to `within_days` days later.

    Both sides are buffered in a table, and each micro-batch is joined against it in bulk. A
    stream-stream join would instead read and write its state row by row, and Spark could not split
    a skewed `sample_id` across tasks. Both inputs are deduplicated first to avoid join fan-out.
    """
    raw_reports = arrivals.select("arrival_id", "sample_id", "measured_at", *FEATURES)
    raw_grades = tastings.select("tasting_id", "sample_id", "tasted_at", "quality")
    reports = deduplicate_stream(raw_reports.dropna(subset="measured_at"), "arrival_id")
    grades = deduplicate_stream(
        raw_grades.dropna(subset=["sample_id", "quality"]), "tasting_id"
    )
    events = reports.withColumn("is_report", lit(True)).unionByName(
        grades.withColumn("is_report", lit(False)), allowMissingColumns=True
    )

    def join_grades(report_source: DataFrame, grade_source: DataFrame) -> DataFrame:
        left = report_source.where("is_report").select(*raw_reports.columns)
        right = grade_source.where("NOT is_report").select(*raw_grades.columns)
        labelled = with_label(
            left.join(right, "sample_id").where(_tasted_within_days(within_days))
        )
        return labelled.select(
            "arrival_id", "tasting_id", "sample_id", *FEATURES, "label"
        )

    buffer = _get_or_create_batch_table(warehouse, JOIN_BUFFER_TABLE, events)
    target = _get_or_create_batch_table(
        warehouse, LABELLED_REPORTS_TABLE, join_grades(buffer.read(), buffer.read())
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rewrite replayed batches too: their keys only enter the deduplication state when read.
        buffer.replace_partitions(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        buffered = buffer.read()
        new_rows = buffered.where(col("batch_id") == batch_id)
        # Filter on the join key range so the scan can skip files that cannot match a new row.
        min_id, max_id = new_rows.agg(F.min("sample_id"), F.max("sample_id")).first()
        candidates = buffered.where(col("sample_id").between(min_id, max_id))
        new_report_matches = join_grades(
            new_rows, candidates.where(col("batch_id") <= batch_id)
        )
        old_report_matches = join_grades(
            candidates.where(col("batch_id") < batch_id), new_rows
        )
        target.append_once(new_report_matches.union(old_report_matches), batch_id)

    return StreamJob.per_batch(warehouse, LABELLED_REPORTS_TABLE, events, write_batch)


def _get_or_create_batch_table(
    warehouse: Warehouse, name: str, template_df: DataFrame
) -> Table:
    ddl = f"{template_df.schema.toNullable().toDDL()}, batch_id bigint"
    return warehouse.table(name, partition_by="batch_id").create_if_absent(ddl)


def _tasted_within_days(days: int) -> Column:
    measured_at = col("measured_at")
    return col("tasted_at").between(
        measured_at, measured_at + make_dt_interval(lit(days))
    )
