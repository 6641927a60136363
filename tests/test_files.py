"""Tests for reading delimited files. All file contents, including corrupt ones, are synthetic."""

import pytest
from cuvee.sources import delimited
from tests.support import collect_sorted_tuples


def test_read_csv_uses_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"fixed acidity";"quality"\n7.5;6\nNA;7\n')
    inferred_df = delimited.read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("fixed acidity", "double"), ("quality", "int")]
    assert set(collect_sorted_tuples(inferred_df)) == {(7.5, 6), (None, 7)}
    explicit_df = delimited.read_csv(
        spark, str(tmp_path), "`fixed acidity` float, quality double"
    )
    assert explicit_df.dtypes == [("fixed acidity", "float"), ("quality", "double")]
