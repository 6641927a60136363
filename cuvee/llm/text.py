"""Column expressions for text processing. All run in time linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Word delimiters, and the regex that matches a word.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for each element of an array whose lambda references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def lines(text: Column) -> Column:
    """Split the text on line feeds. An empty text yields one empty line."""
    return split(text, "\n")


def strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def positions(n: Column) -> Column:
    """Return the indices 0 to n - 1, or an empty array if n is not positive."""
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array())


def ngrams(items: Column, n: int) -> Column:
    """Return the n-grams of `items` as space-joined strings. Bind `items` with `let` first."""
    return transform(
        positions(size(items) - (n - 1)),
        lambda start: concat_ws(" ", *(items[start + offset] for offset in range(n))),
    )


def ngram_hashes(items: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram of `items`, built recursively from its two halves."""
    if n == 1:
        return transform(items, lambda item: xxhash64(item))

    def combine_halves(halves: Column) -> Column:
        n_ngrams = greatest(size(halves) - n // 2, lit(0))
        prefixes = F.slice(halves, 1, n_ngrams)
        suffixes = F.slice(halves, n // 2 + 1, n_ngrams)
        return zip_with(
            prefixes, suffixes, lambda prefix, suffix: xxhash64(prefix, suffix)
        )

    return let(items if n == 2 else ngram_hashes(items, n - n // 2), combine_halves)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
