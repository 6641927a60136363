"""Predefined corpus jobs. Each takes `(spark, data_dir)` and reads full tables from `data_dir`.

| Table | Columns |
|---|---|
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `quality` (1 good, 0 bad), for a subset of the documents |
| `pages` | `page_id`, `url`, `html` |
| `embeddings` | `vec_id`, `embedding` |
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, sha2, substring_index

from cuvee.llm.length_buckets import plan_batches
from cuvee.llm.licenses import scan_licenses
from cuvee.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from cuvee.llm.lsh_forest import jaccard_join
from cuvee.llm.mixing import plan_mix
from cuvee.llm.quality import evaluate_quality
from cuvee.llm.threshold_search import quantize, top_k
from cuvee.llm.token_files import read_tokens, write_tokens
from cuvee.llm.tokenizing import token_count
from cuvee.llm.warc import read_warc, write_warc
from cuvee.session import Scratch

# Standard mix: weights cycle through 5, 2, 1 over the sources in name order, the budget is 1.5
# times the total word count, and each document is sampled at most twice.
STANDARD_MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files and read back their offsets, token counts and checksums."""
    path = Scratch(spark).path
    write_tokens(read_table(spark, data_dir, "documents"), path)
    tokens = read_tokens(spark, path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files and read back each record's metadata."""
    path = Scratch(spark).path
    write_warc(read_table(spark, data_dir, "pages"), path)
    stated_digest = substring_index("stated_digest", ":", -1)
    return read_warc(spark, path).select(
        "page_id",
        coalesce(length("payload"), "stated_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), stated_digest).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Plan document batches by token count, including the end-of-document token."""
    n_tokens = token_count(docs.sparkSession, "text") + 1
    return plan_batches(docs.select("doc_id", n_tokens.alias("n_tokens")))


def bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, batch and slot for each sequence of each document."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "severity", "cutoff"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes()
