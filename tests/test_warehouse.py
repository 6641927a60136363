from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, input_file_name, lit, raise_error, when

from cuvee.session import Scratch, defaults, get_shared_folder
from cuvee.sources.changes import MergeOnReadTable
from cuvee.sources.warehouse import NotFound, Table, Warehouse
from tests.support import crashing, create_df, reopen_warehouse, collect_sorted_tuples

KEYED_SCHEMA = "id int, value string, part string"


def test_replace_supports_self_referencing_query(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.select((col("id") * 2).alias("twice it")))
    assert spark.table(table.name).columns == ["twice it"]
    assert collect_sorted_tuples(table.read()) == [(0,), (2,), (4,)]
    assert collect_sorted_tuples(original_df) == [(0,), (1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(100))
    failing_expr = when(col("id") == 99, raise_error("stopped")).otherwise(1)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(table.read().withColumn("more", failing_expr))
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        spark.range(100)
    )
    assert collect_sorted_tuples(
        reopen_warehouse(warehouse).table("numbers").read()
    ) == collect_sorted_tuples(spark.range(100))


def test_dropped_table_is_not_recovered(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    spark.sql(f"DROP TABLE {table.name}")
    assert not table.exists()
    table.append(spark.range(7, 8))
    assert collect_sorted_tuples(table.read()) == [(7,)]


def test_crash_between_drop_and_create_loses_no_data(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with crashing(Table, "_succeed"):
        table.replace(table.read().withColumn("more", lit(1)))
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 1)]


def test_concurrent_reader_sees_consistent_snapshot_during_replace(spark, warehouse):
    table = warehouse.table("numbers")
    versions = [spark.range(start, start + 3) for start in range(12)]
    table.replace(versions[0])
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(lambda: [table.replace(df) for df in versions])
        while not write_future.done():
            ids = [row_id for (row_id,) in collect_sorted_tuples(table.read())]
            assert ids == [ids[0], ids[0] + 1, ids[0] + 2]
        write_future.result()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(versions[-1])


def test_replace_keeps_backup_of_managed_table(spark, warehouse):
    table = warehouse.table("numbers")
    spark.range(2).write.saveAsTable(table.name)
    table.replace(table.read().withColumn("more", lit(1)))
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 1)]
    (backup_table,) = spark.catalog.listTables(warehouse.name, "numbers_replaced_*")
    assert collect_sorted_tuples(warehouse.table(backup_table.name).read()) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("kind", ["MANAGED", "EXTERNAL"])
def test_replace_preserves_table_type_format_and_partitions(
    spark, warehouse, tmp_path, kind
):
    table = warehouse.table("keyed")
    rows = [(1, "a", "x"), (2, "b", "y")]
    write_options = {"path": str(tmp_path / "own")} if kind == "EXTERNAL" else {}
    create_df(spark, KEYED_SCHEMA, rows).write.saveAsTable(
        table.name, "orc", None, ["value", "part"], **write_options
    )
    failing_expr = expr("if(id = 2, raise_error('stopped'), 1)")
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(table.read().withColumn("more", failing_expr))
    table.replace(table.read().withColumn("more", lit(1)))
    assert collect_sorted_tuples(table.read().where("more = 1").drop("more")) == rows
    assert (spark.catalog.getTable(table.name).tableType, table.stored_format()) == (
        kind,
        "orc",
    )
    partitions = collect_sorted_tuples(spark.sql(f"SHOW PARTITIONS {table.name}"))
    assert partitions == [("value=a/part=x",), ("value=b/part=y",)]


def test_warehouse_writes_in_configured_format(spark):
    warehouse = Warehouse.scratch(spark, "orc")
    table = warehouse.table("keyed", partition_by="part")
    for value in ("old", "new"):
        table.upsert(create_df(spark, KEYED_SCHEMA, [(1, value, "x")]), ["id"])
    stored_df = reopen_warehouse(warehouse).table("keyed").read()
    assert collect_sorted_tuples(stored_df) == [
        (1, "new", "x")
    ] and stored_df.inputFiles()[0].endswith(".orc")


def test_merge_on_read_defers_compaction_until_threshold(spark, warehouse):
    table = MergeOnReadTable(warehouse, "seen", "id bigint", lambda df: df.distinct())
    table.add(spark.range(100))
    base_files = set(table.table.read().inputFiles())
    table.add(spark.range(90, 130))
    assert base_files < set(table.table.read().inputFiles())
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        spark.range(130)
    )
    table.add(spark.range(120, 140))
    assert collect_sorted_tuples(table.table.read()) == [(n, True) for n in range(140)]


def test_missing_table_raises_or_reads_as_empty(warehouse):
    with pytest.raises(NotFound, match="absent"):
        warehouse.table("absent").read()
    assert warehouse.table("absent").read_or_empty("id int").dtypes == [("id", "int")]


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("pairs")
    table.append(create_df(spark, "a int, b int", [(1, 2)]))
    table.append(create_df(spark, "b int, a int", [(4, 3)]))
    assert collect_sorted_tuples(table.read()) == [(1, 2), (3, 4)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    special_chars = "it's 50% a/b=c"
    table = warehouse.table("keyed", partition_by="part")
    table.upsert(
        create_df(
            spark,
            KEYED_SCHEMA,
            [(1, "a", "x"), (2, "b", special_chars), (None, "c", special_chars)],
        ),
        ["id"],
    )

    def list_partition_x_files() -> list:
        return collect_sorted_tuples(
            table.read().where("part = 'x'").select(input_file_name())
        )

    files_before = list_partition_x_files()
    table.upsert(
        create_df(spark, KEYED_SCHEMA, [(None, "new", special_chars), (4, "d", "z")]),
        ["id"],
    )
    assert collect_sorted_tuples(table.read()) == [
        (None, "new", special_chars),
        (1, "a", "x"),
        (2, "b", special_chars),
        (4, "d", "z"),
    ]
    assert list_partition_x_files() == files_before


def test_interrupted_upsert_loses_no_data_and_succeeds_on_retry(spark, warehouse):
    table = warehouse.table("keyed", partition_by="part")
    table.upsert(create_df(spark, KEYED_SCHEMA, [(1, "a", "x"), (2, "b", "x")]), ["id"])
    updates_df = create_df(spark, KEYED_SCHEMA, [(2, "new", "x")])
    with crashing(Table, "_point_partitions_at"):
        table.upsert(updates_df, ["id"])
    assert collect_sorted_tuples(table.read()) == [(1, "a", "x"), (2, "b", "x")]
    table.upsert(updates_df, ["id"])
    assert collect_sorted_tuples(table.read()) == [(1, "a", "x"), (2, "new", "x")]


def test_append_once_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("batches", partition_by="batch_id")
    for first_id, batch_id in [(0, 0), (10, 1), (20, 1)]:
        table.append_once(spark.range(first_id, first_id + 1), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, 0), (10, 1)]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, warehouse):
    table = warehouse.table("keyed", partition_by="part")
    table.replace(create_df(spark, KEYED_SCHEMA, [(0, "gone", "w")]))
    table.replace(create_df(spark, KEYED_SCHEMA, [(1, "a", "x"), (2, "b", "y")]))
    for value in ("older", "newer"):
        table.upsert(create_df(spark, KEYED_SCHEMA, [(2, value, "y")]), ["id"])
    assert collect_sorted_tuples(reopen_warehouse(warehouse).table("keyed").read()) == [
        (1, "a", "x"),
        (2, "newer", "y"),
    ]


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_folder = get_shared_folder(spark)
    assert shared_folder.path.endswith(spark.conf.get("spark.checkpoint.dir"))
    other_scratch_df = Scratch(spark).hold(spark.range(2))
    with Scratch(spark) as scratch:
        scratch.hold(spark.range(2))
        assert shared_folder.holds(scratch.name)
    assert not shared_folder.holds(scratch.name)
    assert other_scratch_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_defaults_apply_only_to_unset_configs_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
