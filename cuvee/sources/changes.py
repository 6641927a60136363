"""Merge-on-read tables whose write cost scales with the batch size rather than the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cuvee.sources.warehouse import Warehouse

# Compaction thresholds: the ratio of change rows to base rows, and change files minus base files.
MAX_CHANGED_FRACTION = 0.5
MAX_EXTRA_FILES = 256


class MergeOnReadTable:
    """A table of compacted base rows and appended changes, merged by `resolve` at read time.

    `resolve` must be idempotent: its result must be the same if a change is duplicated, or if
    changes are replaced by their resolved output. An interrupted load can then be safely retried.
    The table is compacted only once the changes reach a fixed fraction of its size, so the
    amortized rewrite cost per changed row is constant.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        ddl: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.table = warehouse.table(name).create_if_absent(
            f"{ddl}, is_settled boolean"
        )
        self._resolve = resolve

    def read(self) -> DataFrame:
        return self._resolve(self.table.read().drop("is_settled"))

    def add(self, changes_df: DataFrame) -> None:
        self.table.append(changes_df.withColumn("is_settled", lit(False)))
        stored_df = self.table.read()
        is_compacted = col("is_settled")
        files_df = stored_df.groupBy(is_compacted, "_metadata.file_path").count()
        excess_rows = F.sum(
            col("count") * when(is_compacted, -MAX_CHANGED_FRACTION).otherwise(1)
        )
        extra_files = F.sum(when(is_compacted, -1).otherwise(1))
        if files_df.agg((excess_rows > 0) | (extra_files > MAX_EXTRA_FILES)).first()[0]:
            compacted_df = self.read().withColumn("is_settled", lit(True))
            self.table.replace(compacted_df.select(stored_df.columns))
