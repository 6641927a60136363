"""Build training batches from raw documents: filter, deduplicate lines and documents, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes the Spark session, the previous stage's output and the input data directory.
All stages except the last return documents with the same columns as their input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cuvee.llm.line_dedup import dedup_lines
from cuvee.llm.lsh_forest import drop_near_duplicates
from cuvee.llm.mixing import apply_mix, plan_mix
from cuvee.llm.quality import filter_quality
from cuvee.llm.queries import STANDARD_MIX, pack_documents, read_table
from cuvee.llm.storage import hold
from cuvee.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those that fail the quality rules calibrated on `labels`."""
    return filter_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently shared lines from all but one document. Rows left empty are kept."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicate documents. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original id."""
    return apply_mix(docs, plan_mix(docs, **STANDARD_MIX))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a batch and slot to every sequence, including those of upsampled copies."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = hold(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a plan of training batches."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
