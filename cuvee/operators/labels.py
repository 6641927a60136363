"""Join lab reports with late-arriving quality grades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from cuvee.operators.ordered import first_per_group


def get_latest_reports(arrivals: DataFrame) -> DataFrame:
    """Return the latest report per sample. Null timestamps rank last; later arrivals win ties."""
    order_by = [desc_nulls_last("measured_at"), desc("arrival_id")]
    return first_per_group(arrivals, ["sample_id"], order_by)


def get_latest_grades(tastings: DataFrame) -> DataFrame:
    """Return the latest tasting with a non-null grade for each sample."""
    graded_df = tastings.where(
        col("quality").isNotNull() & col("sample_id").isNotNull()
    )
    return first_per_group(
        graded_df, ["sample_id"], [desc("tasted_at"), desc("tasting_id")]
    )


def attach_grades(
    arrivals: DataFrame, tastings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the latest reports with the latest grades; `how="left"` keeps ungraded samples.

    Both sides are deduplicated by `sample_id` first, and the join reuses their partitioning.
    """
    return get_latest_reports(arrivals).join(
        get_latest_grades(tastings), "sample_id", how
    )


def unmatched_samples(arrivals: DataFrame, tastings: DataFrame) -> DataFrame:
    """Return samples that have a report or a grade, but not both.

    Each row gives the missing side (`lacks`), the record count and the earliest timestamp.
    """
    reports = arrivals.select("sample_id", lit(True), "arrival_id", "received_at")
    grades = tastings.where(col("quality").isNotNull()).select(
        "sample_id", lit(False), "tasting_id", "tasted_at"
    )
    return (
        reports.union(grades)
        .toDF("sample_id", "is_report", "record_id", "seen_at")
        .distinct()
        .groupBy("sample_id")
        .agg(
            when(bool_and("is_report"), "label")
            .when(~bool_or("is_report"), "features")
            .alias("lacks"),
            count("*").alias("n_records"),
            F.min("seen_at").alias("first_seen"),
        )
        .where(col("lacks").isNotNull())
    )
