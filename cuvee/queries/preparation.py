"""Labelling, cleaning and splitting of the graded wine samples."""

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import labels, prepare
from cuvee.operators.splits import stable_split
from cuvee.plans.dataset import SCORING_TABLE, Dataset, load_splits, save_splits
from cuvee.sources.tables import read_table
from cuvee.sources.warehouse import Warehouse
from cuvee.wine import FEATURES, HIGH_QUALITY, SEED, select_training_rows, with_label


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each sample's `quality` with 1 for a high grade and 0 otherwise, including null."""
    samples_df = read_table(spark, data_dir, "wine_samples")
    return prepare.binarize_label(samples_df, "quality", HIGH_QUALITY)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop samples with a null or NaN in any column."""
    return prepare.drop_missing(read_table(spark, data_dir, "wine_samples"))


def preprocess_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples with no missing features, each with its binary label."""
    return select_training_rows(read_table(spark, data_dir, "wine_samples"))


def assert_no_missing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return samples with a missing feature or grade. With `strict`, raise if any exist."""
    samples_df = read_table(spark, data_dir, "wine_samples")
    return prepare.incomplete_rows(
        samples_df, "sample_id", [*FEATURES, "quality"], strict
    )


def split_samples(spark: SparkSession, data_dir: str) -> Dataset:
    """Split the preprocessed samples 60/20/20 into training, validation and test sets."""
    return Dataset.split(preprocess_samples(spark, data_dir), "sample_id", FEATURES)


def create_warehouse_with_splits(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and write the sample splits to it."""
    warehouse = Warehouse.scratch(spark)
    save_splits(warehouse, split_samples(spark, data_dir))
    return warehouse


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples with exact sizes, write the splits and read them back."""
    dataset = load_splits(create_warehouse_with_splits(spark, data_dir))
    return dataset.rows.select("sample_id", "label", "split")


def load_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits and read back only the test set's features and labels."""
    return load_splits(
        create_warehouse_with_splits(spark, data_dir), ["test"]
    ).rows.drop("split")


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split approximately 60/20/20, keeping each sample's assignment stable as the table grows."""
    split_df = stable_split(preprocess_samples(spark, data_dir), "sample_id", SEED)
    return split_df.select("sample_id", "label", "split")


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples, then overwrite the table and its schema with its complete feature rows."""
    table = Warehouse.scratch(spark).table(SCORING_TABLE)
    table.replace(read_table(spark, data_dir, "wine_samples"))
    table.replace(select_training_rows(table.read()).drop("label"))
    return table.read()


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample's latest measurement and latest grade into one labelled row."""
    graded_df = labels.attach_grades(
        read_table(spark, data_dir, "wine_arrivals"),
        read_table(spark, data_dir, "tastings"),
    )
    return with_label(graded_df).select(
        "sample_id", "arrival_id", "tasting_id", *FEATURES, "label"
    )


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that were measured but never graded, or graded but never measured."""
    return labels.unmatched_samples(
        read_table(spark, data_dir, "wine_arrivals"),
        read_table(spark, data_dir, "tastings"),
    )
