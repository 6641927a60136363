"""Preprocess raw tables into classifier training data. None of these steps triggers a shuffle."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, when

from cuvee.functions.columns import any_of, column, is_missing, quoted


def tag_source(df: DataFrame, source_col: str, value: int) -> DataFrame:
    """Add a constant column that identifies the source of each row."""
    return df.withColumn(source_col, lit(value))


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores.

    Raises ValueError if the resulting names collide, ignoring case.
    """
    names = [name.replace(" ", "_") for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    duplicate_names = [name for name in names if name_counts[name.lower()] > 1]
    if duplicate_names:
        raise ValueError(f"Column names collide: {', '.join(duplicate_names)}")
    return df.toDF(*names)


def binarize_label(
    df: DataFrame, grade_col: str, threshold: float, into: str | None = None
) -> DataFrame:
    """Map `grade_col` to 1 if it is at least `threshold`, else 0, in place or in the column `into`.

    Missing grades map to 0. NaN needs an explicit check because Spark orders it above every number.
    """
    is_positive = ~is_missing(df, grade_col) & (column(grade_col) >= threshold)
    return df.withColumn(into or grade_col, when(is_positive, 1).otherwise(0))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns` (all columns by default)."""
    return df.dropna(subset=[quoted(name) for name in columns or df.columns])


def preprocess(
    sources: Mapping[int, DataFrame], source_col: str, grade_col: str, threshold: float
) -> DataFrame:
    """Union the sources, binarize `grade_col` and drop rows with missing values.

    Each source's key in `sources` is written to `source_col`. The label is derived before rows are
    dropped, so a row that is missing only its grade is retained.
    """
    combined_df = union_sources(
        tag_source(normalize_column_names(df), source_col, value)
        for value, df in sources.items()
    )
    return drop_missing(binarize_label(combined_df, grade_col, threshold))


def incomplete_rows(
    df: DataFrame, key: str, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Report rows with missing values in `columns`: the key, missing count and affected columns.

    If `strict` is set, raises ValueError when any such row exists.
    """
    missing_flags = {
        name: is_missing(df, name) for name in df.columns if name in columns
    }
    incomplete_df = df.where(any_of(missing_flags.values())).select(
        column(key),
        sum(flag.cast("int") for flag in missing_flags.values()).alias("n_missing"),
        concat_ws(
            ",", *(when(flag, name) for name, flag in missing_flags.items())
        ).alias("missing_columns"),
    )
    if strict and (example := incomplete_df.first()):
        raise ValueError(
            f"Missing values: {key} {example[0]} lacks {example.missing_columns}"
        )
    return incomplete_df


def split_features_label(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into feature and label DataFrames. Both retain `keys` as join keys."""
    return df.drop(label_col), df.select(*keys, label_col)
