"""Catalog tables that can be replaced or merged into while they are being read.

File formats are not transactional, and Spark's overwrite deletes before it writes. Each write is
therefore staged in a new folder, which is registered as the table or partition location only once
committed. A job can fail at any point without data loss, and a table can be replaced by a query
that reads from it. Superseded folders are retained for in-flight readers.
Concurrent writes to the same table are not supported.
"""

import json
import time
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cuvee.functions.columns import column, quoted, null_safe_join_condition
from cuvee.session import Scratch, cached, create_small_df
from cuvee.sources.folders import Folder

DEFAULT_FORMAT = "parquet"

# This file marks a folder as committed and records the table's schema, format and partitioning.
_DEFINITION_FILE = "_definition"
_DEFINITION_PROPERTY = "cuvee.definition"
_STAMP_PROPERTY = "cuvee.stamp"

# Folder name suffixes for a table's root, a full snapshot and a partition-level write.
_WRITES_SUFFIX = ".writes"
_FULL_WRITE = "whole"
_PARTIAL_WRITE = "patch"


class NotFound(LookupError):
    """Raised when a required table, version, alias or saved model does not exist."""


def _string_literal_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _equals_sql(name: str, value: str) -> str:
    return f"{quoted(name)} = {_string_literal_sql(value)}"


def _partition_spec_sql(folder_name: str) -> str:
    """Build the SQL PARTITION clause for a folder name such as `split=train`."""
    return f"PARTITION ({_equals_sql(*map(unquote, folder_name.split('=')))})"


class Warehouse:
    """A catalog schema, created at `location` if it does not exist.

    Tables are written in `table_format`. If omitted, existing tables keep their format and new
    ones use Parquet. An in-memory catalog does not persist across applications, so creating a
    schema also registers any tables already stored in its folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        catalog: str | None = None,
        location: str | None = None,
        table_format: str | None = None,
    ):
        self.spark = spark
        self.table_format = table_format
        self.name = (
            f"{quoted(catalog or spark.catalog.currentCatalog())}.{quoted(schema)}"
        )
        is_new = not spark.catalog.databaseExists(self.name)
        location_clause = (
            f" LOCATION {_string_literal_sql(Folder(spark, location).path)}"
            if location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}{location_clause}")
        self.folder = Folder(spark, spark.catalog.getDatabase(self.name).locationUri)
        for table_root in self.folder.subfolders() if is_new else ():
            if table_root.name.endswith(_WRITES_SUFFIX):
                self.table(table_root.name.removesuffix(_WRITES_SUFFIX)).reopen()

    @classmethod
    def scratch(
        cls, spark: SparkSession, table_format: str | None = None
    ) -> "Warehouse":
        """Create an empty, uniquely named schema in the shared folder."""
        folder = Scratch(spark)
        return cls(
            spark, folder.name.replace("-", "_"), None, folder.path, table_format
        )

    def table(self, name: str, partition_by: str | None = None) -> "Table":
        return Table(self, name, partition_by)


class Table:
    """A file-based table. New tables are external. The partition column must not contain nulls."""

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: str | None = None
    ):
        self.spark = warehouse.spark
        self.name = f"{warehouse.name}.{quoted(name)}"
        self.partition_by = partition_by
        self._warehouse = warehouse
        self._short_name = name
        self._successor = f"{warehouse.name}.{quoted(f'{name}__successor')}"

    def exists(self) -> bool:
        """Return whether the table exists, completing any swap interrupted before its rename."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if self.spark.catalog.tableExists(self._successor):
            self._succeed()
            return True
        return False

    def stored_format(self) -> str | None:
        return self._details().get("provider")

    def stamp(self) -> str | None:
        """Return the `stamp` recorded by the last `replace`, if any."""
        return self._own_properties().get(_STAMP_PROPERTY)

    def read(self) -> DataFrame:
        if not self.exists():
            raise NotFound(f"Table {self.name} does not exist")
        self.spark.catalog.refreshTable(self.name)
        return self.spark.read.table(self.name)

    def read_or_empty(self, ddl: str) -> DataFrame:
        return self.read() if self.exists() else create_small_df(self.spark, [], ddl)

    def create_if_absent(self, ddl: str) -> "Table":
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            folder = self._new_folder(_FULL_WRITE)
            self._finish(folder, ddl, *self._layout({}, []))
            self._create(self.name, folder)
        return self

    def replace(self, rows: DataFrame, stamp: str = "") -> None:
        """Replace the table's data and schema, creating the table if needed.

        An existing table keeps its format and partitioning, and a managed table stays managed. An
        external, unpartitioned table with an unchanged schema is replaced atomically. Otherwise,
        a staging table is built and renamed into place, so the table is briefly missing from the
        catalog.
        """
        details = self._details()
        table_format, partition_cols = self._layout(details, rows.columns)
        self._free(self._successor)
        if details.get("type") == "MANAGED":
            rows.write.saveAsTable(
                self._successor, table_format, partitionBy=partition_cols
            )
        else:
            folder = self._write(rows, _FULL_WRITE, table_format, partition_cols, stamp)
            if not details:
                self._create(self.name, folder)
                return
            if (
                not partition_cols
                and _read_table_properties(folder) == self._own_properties()
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {_string_literal_sql(folder.path)}"
                )
                return
            self._create(self._successor, folder)
        self._free(self.name)
        self._succeed()

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        if self.exists():
            rows.select(*map(quoted, self.read().columns)).write.insertInto(self.name)
        else:
            self.replace(rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`."""
        if self.exists():
            self._point_partitions_at(
                self._write(
                    rows, _PARTIAL_WRITE, self.stored_format(), [self.partition_by]
                )
            )
        else:
            self.replace(rows)

    def append_once(self, rows: DataFrame, partition: int) -> None:
        """Idempotently append `rows` as a new partition, skipping the write if it exists."""
        if not (
            self.exists()
            and self._partitions(
                _partition_spec_sql(f"{self.partition_by}={partition}")
            )
        ):
            value = lit(partition).cast("long")
            self.replace_partitions(rows.withColumn(self.partition_by, value))

    def merge(
        self,
        changes_df: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list:
        """Rewrite the partitions in `changes_df` with `merge_func(stored_df, changes_df)`.

        Partitions are swapped one at a time, so `merge_func` must be idempotent for a retry to
        complete an interrupted merge. Returns the affected partition values.
        """
        with cached(changes_df):
            affected_partitions = [
                row[0]
                for row in changes_df.select(self.partition_by).distinct().collect()
            ]
            stored_df = self.read() if self.exists() else changes_df.limit(0)
            merged_df = merge_func(
                stored_df.where(column(self.partition_by).isin(affected_partitions)),
                changes_df,
            )
            self.replace_partitions(merged_df.hint("rebalance", self.partition_by))
        return affected_partitions

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> list:
        """Upsert `changes_df`, replacing stored rows that match on `keys`."""

        def apply_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            update_keys_df = updates_df.select(*keys).distinct().alias("new")
            unchanged_df = stored_df.alias("old").join(
                update_keys_df,
                null_safe_join_condition("old", "new", keys),
                "left_anti",
            )
            return unchanged_df.unionByName(updates_df)

        return self.merge(changes_df, apply_updates)

    def name_partition(self, partition: str, view: str) -> None:
        """Create or replace a view over a single partition."""
        data_cols = [
            quoted(name) for name in self.read().columns if name != self.partition_by
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._warehouse.name}.{quoted(view)} AS "
            f"SELECT {', '.join(data_cols)} FROM {self.name} "
            f"WHERE {_equals_sql(self.partition_by, partition)}"
        )

    def reopen(self) -> None:
        """Restore the catalog entry from the last committed snapshot and later partition writes."""
        partial_writes = []
        for folder in reversed(self._writes.subfolders()):
            if not folder.holds(_DEFINITION_FILE):
                continue
            if folder.name.endswith(_FULL_WRITE):
                self._create(self.name, folder)
                for partial_write in reversed(partial_writes):
                    self._point_partitions_at(partial_write)
                return
            partial_writes.append(folder)

    @property
    def _writes(self) -> Folder:
        return self._warehouse.folder / f"{self._short_name.lower()}{_WRITES_SUFFIX}"

    def _details(self) -> dict:
        """Return the table's catalog metadata, or an empty dict if it does not exist."""
        if not self.exists():
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _own_properties(self) -> dict[str, str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {
            key: value
            for key, value in properties
            if key in (_DEFINITION_PROPERTY, _STAMP_PROPERTY)
        }

    def _layout(self, details: dict, columns: Sequence[str]) -> tuple[str, list[str]]:
        """Return the format and partition columns for writing data with the given `columns`."""
        inherited_cols = [
            name for name in details.get("partition_columns", ()) if name in columns
        ]
        return (
            self._warehouse.table_format or details.get("provider", DEFAULT_FORMAT),
            [self.partition_by] if self.partition_by else inherited_cols,
        )

    def _new_folder(self, write_type: str) -> Folder:
        return self._writes / f"{time.time_ns()}-{uuid.uuid4().hex[:8]}-{write_type}"

    def _write(
        self,
        rows: DataFrame,
        write_type: str,
        table_format: str,
        partition_cols: list[str],
        stamp: str = "",
    ) -> Folder:
        folder = self._new_folder(write_type)
        rows.write.save(folder.path, table_format, partitionBy=partition_cols)
        self._finish(
            folder,
            rows.schema.toNullable().toDDL(),
            table_format,
            partition_cols,
            stamp,
        )
        return folder

    def _finish(
        self,
        folder: Folder,
        ddl: str,
        table_format: str,
        partition_cols: list[str],
        stamp: str = "",
    ) -> None:
        partition_clause = (
            f" PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
            if partition_cols
            else ""
        )
        properties = {
            _DEFINITION_PROPERTY: f"({ddl}) USING {table_format}{partition_clause}"
        }
        if stamp:
            properties[_STAMP_PROPERTY] = stamp
        folder.put(_DEFINITION_FILE, json.dumps(properties).encode())

    def _create(self, name: str, folder: Folder) -> None:
        properties = _read_table_properties(folder)
        properties_sql = ", ".join(
            f"{key} = {_string_literal_sql(value)}" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE {name} {properties[_DEFINITION_PROPERTY]} "
            f"LOCATION {_string_literal_sql(folder.path)} TBLPROPERTIES ({properties_sql})"
        )
        if any("=" in partition.name for partition in folder.subfolders()):
            self.spark.catalog.recoverPartitions(name)

    def _free(self, name: str) -> None:
        """Drop an external table, or rename a managed one since dropping it deletes its files."""
        if not self.spark.catalog.tableExists(name):
            return
        if self.spark.catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        else:
            self._rename(name, f"{self._short_name}_replaced_{uuid.uuid4().hex[:8]}")

    def _succeed(self) -> None:
        self._rename(self._successor, self._short_name)

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {quoted(new_name)}")
        renamed_table = self._warehouse.table(new_name)
        details = renamed_table._details()
        # The in-memory catalog moves a managed table's files without updating partition locations.
        if details["type"] == "MANAGED" and "partition_columns" in details:
            self.spark.sql(f"MSCK REPAIR TABLE {renamed_table.name} SYNC PARTITIONS")

    def _point_partitions_at(self, folder: Folder) -> None:
        partitions = [
            partition for partition in folder.subfolders() if "=" in partition.name
        ]
        if not partitions:
            return
        # Streams add one partition at a time, so avoid listing all existing partitions in that case.
        existing_partitions = self._partitions(
            _partition_spec_sql(partitions[0].name) if len(partitions) == 1 else ""
        )
        add_clauses = []
        for partition in partitions:
            spec = _partition_spec_sql(partition.name)
            location = f"LOCATION {_string_literal_sql(partition.path)}"
            if partition.name in existing_partitions:
                self.spark.sql(f"ALTER TABLE {self.name} {spec} SET {location}")
            else:
                add_clauses.append(f"{spec} {location}")
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )

    def _partitions(self, spec: str) -> set[str]:
        return {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name} {spec}").collect()
        }


def _read_table_properties(folder: Folder) -> dict[str, str]:
    return json.loads(folder.get(_DEFINITION_FILE))
