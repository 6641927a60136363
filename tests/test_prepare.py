import pytest

from cuvee.operators import prepare
from tests.support import INF, NAN, get_executed_plan, create_df, collect_sorted_tuples


def test_normalize_column_names_replaces_spaces_and_preserves_case(spark):
    df = create_df(spark, "`fixed acidity` int, pH int, `a  b.c` int", [(1, 2, 3)])
    assert prepare.normalize_column_names(df).columns == [
        "fixed_acidity",
        "pH",
        "a__b.c",
    ]


def test_normalize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="a_b, A_b"):
        prepare.normalize_column_names(create_df(spark, "`a b` int, A_b int", []))


def test_binarize_label_maps_missing_grades_to_zero(spark):
    df = create_df(spark, "id int, grade double", enumerate([6, 7, 9, None, NAN]))
    labelled_df = prepare.binarize_label(df, "grade", 7)
    assert [grade for _, grade in collect_sorted_tuples(labelled_df)] == [0, 1, 1, 0, 0]


def test_union_sources_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2)])
    second_df = create_df(spark, "b int, a int, c int", [(2, 1, None), (4, 3, 5)])
    union_df = prepare.union_sources([first_df, second_df])
    assert collect_sorted_tuples(union_df) == [(1, 2, None), (1, 2, None), (3, 4, 5)]


def test_preprocess_keeps_ungraded_rows_and_drops_incomplete_rows_without_shuffle(
    spark,
):
    red_df = create_df(
        spark, "`citric acid` double, quality int", [(0.1, None), (NAN, 8), (INF, 7)]
    )
    white_df = create_df(
        spark, "quality int, `citric acid` double", [(9, None), (5, 0.2)]
    )
    df = prepare.preprocess({1: red_df, 0: white_df}, "is_red", "quality", 7)
    assert df.columns == ["citric_acid", "quality", "is_red"]
    assert set(collect_sorted_tuples(df)) == {(0.1, 0, 1), (INF, 1, 1), (0.2, 0, 0)}
    assert "Exchange" not in get_executed_plan(df)


def test_incomplete_rows_lists_columns_in_schema_order_or_raises_when_strict(spark):
    df = create_df(
        spark, "id int, z double, a string", [(1, NAN, None), (2, INF, "NaN")]
    )
    assert collect_sorted_tuples(prepare.incomplete_rows(df, "id", ["a", "z"])) == [
        (1, 2, "z,a")
    ]
    with pytest.raises(ValueError, match="id 1 lacks z,a"):
        prepare.incomplete_rows(df, "id", ["a", "z"], strict=True)
    assert prepare.incomplete_rows(
        df.where("id = 2"), "id", ["a", "z"], strict=True
    ).isEmpty()


def test_split_features_label_keeps_key_in_both_outputs(spark):
    df = create_df(spark, "id int, x double, label int", [])
    features_df, labels_df = prepare.split_features_label(df, ["id"], "label")
    assert (features_df.columns, labels_df.columns) == (["id", "x"], ["id", "label"])
