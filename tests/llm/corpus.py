"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Ünï cödé\u00a0text \u2003 with 漢字 and 🙂, isn't it?  \n\n  <|endoftext|> 12.5%",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int, words_per_line: int | None = None) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnprst", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, n_words, step))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})
