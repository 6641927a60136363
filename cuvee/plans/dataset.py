"""Create, save and load the train, validation and test splits."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from cuvee.functions.columns import quoted
from cuvee.operators.prepare import incomplete_rows, split_features_label
from cuvee.operators.splits import SPLITS, exact_split
from cuvee.plans.ingest import load_folder, trainable
from cuvee.session import cached, map_concurrently
from cuvee.sources.warehouse import NotFound, Table, Warehouse
from cuvee.wine import FILE_FEATURES, SEED

SCORING_TABLE = "wine_data"

# The feature and label tables are partitioned by split, with a view per split (e.g. `dataset_y_test`).
FEATURE_TABLE = "dataset_x"
LABEL_TABLE = "dataset_y"


@dataclass(frozen=True)
class Dataset:
    """A DataFrame with a unique `key`, numeric `features`, a 0/1 `label` and a `split` column."""

    rows: DataFrame
    key: str
    features: tuple[str, ...]

    @classmethod
    def split(
        cls, df: DataFrame, key: str, features: Sequence[str], seed: int = SEED
    ) -> "Dataset":
        """Split labelled rows 60/20/20 into train, validation and test sets with exact sizes."""
        labelled_df = df.select(key, *features, "label")
        return cls(exact_split(labelled_df, key, seed), key, tuple(features))

    def part(self, split: str) -> DataFrame:
        return self.rows.where(col("split") == split)

    def fingerprint(self, splits: Sequence[str]) -> str:
        """Return a content hash of the given splits that changes when any of their values do."""
        columns = (self.key, *self.features, "label", "split")
        row_hash = xxhash64(lit(repr(columns)), *map(quoted, columns))
        selected_df = self.rows.where(col("split").isin(*splits))
        n_rows, digest = selected_df.agg(count("*"), F.hex(bit_xor(row_hash))).first()
        return f"{n_rows}-{digest}"

    @contextmanager
    def cached(self) -> Iterator["Dataset"]:
        with cached(self.rows) as cached_df:
            yield replace(self, rows=cached_df)


def _split_tables(warehouse: Warehouse) -> list[Table]:
    return [
        warehouse.table(name, partition_by="split")
        for name in (FEATURE_TABLE, LABEL_TABLE)
    ]


def save_splits(warehouse: Warehouse, dataset: Dataset) -> None:
    """Overwrite the stored splits. Raises ValueError before writing if a value is missing."""
    incomplete_rows(
        dataset.rows, dataset.key, [*dataset.features, "label"], strict=True
    )
    output_dfs = split_features_label(dataset.rows, [dataset.key, "split"], "label")
    write_id = uuid.uuid4().hex

    def write_table(write_spec: tuple[str, Table, DataFrame]) -> None:
        table_name, table, df = write_spec
        table.replace(df, stamp=write_id)
        for split in SPLITS:
            table.name_partition(split, f"{table_name}_{split}")

    table_names = (FEATURE_TABLE, LABEL_TABLE)
    map_concurrently(
        warehouse.spark,
        write_table,
        zip(table_names, _split_tables(warehouse), output_dfs),
    )


def load_splits(warehouse: Warehouse, splits: Sequence[str] = SPLITS) -> Dataset:
    """Join the stored features and labels by key, reading only the partitions in `splits`.

    Raises NotFound unless both tables were written by the same `save_splits` call.
    """
    tables = _split_tables(warehouse)
    features_df, labels_df = (
        table.read().where(col("split").isin(*splits)) for table in tables
    )
    if len({table.stamp() for table in tables}) > 1:
        raise NotFound(
            "The stored features and labels are of different writes; store them again"
        )
    key = labels_df.columns[0]
    feature_names = tuple(
        name for name in features_df.columns if name not in (key, "split")
    )
    return Dataset(features_df.join(labels_df, [key, "split"]), key, feature_names)


def split_sizes(warehouse: Warehouse) -> dict[str, int]:
    sizes = dict(warehouse.table(LABEL_TABLE).read().groupBy("split").count().collect())
    return {split: sizes.get(split, 0) for split in SPLITS}


def store_dataset(warehouse: Warehouse, dataset: Dataset) -> None:
    """Save the splits and overwrite the scoring table with the training features."""
    save_splits(warehouse, dataset)
    warehouse.table(SCORING_TABLE).replace(
        warehouse.table(f"{FEATURE_TABLE}_train").read()
    )


def split_and_store_lines(
    warehouse: Warehouse, lines: DataFrame, seed: int = SEED
) -> None:
    """Filter well-formed lines to trainable rows, split them and save them with `store_dataset`."""
    keyed_df = trainable(lines).withColumn(
        "row_key", concat_ws(":", "file_id", "line_no")
    )
    labelled_df = keyed_df.withColumnRenamed("quality", "label")
    store_dataset(warehouse, Dataset.split(labelled_df, "row_key", FILE_FEATURES, seed))


def prepare_dataset(warehouse: Warehouse, source_dir: str, seed: int = SEED) -> None:
    """Build the splits and scoring table from the red and white wine files under `source_dir`."""
    split_and_store_lines(warehouse, load_folder(warehouse, source_dir), seed)
