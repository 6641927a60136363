"""The project's tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cuvee.wine import MEASUREMENTS

_MEASUREMENTS_DDL = ", ".join(f"{name} double" for name in MEASUREMENTS)

SIGNATURE_TYPE = "array<struct<input_name: string, input_type: string>>"
NODES_TYPE = (
    "array<struct<feature: string, threshold: double, missing_left: boolean, "
    "left_child: int, right_child: int, leaf_value: double>>"
)

SCHEMAS = {
    "wine_files": (
        "file_id bigint, file_name string, colour string, delivered_at timestamp_ntz, "
        "file_text string"
    ),
    "wine_samples": f"sample_id bigint, winery_id bigint, {_MEASUREMENTS_DDL}, is_red int, quality int",
    "wine_arrivals": (
        "arrival_id bigint, sample_id bigint, winery_id bigint, measured_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_MEASUREMENTS_DDL}, is_red int, note string"
    ),
    "tastings": "tasting_id bigint, sample_id bigint, tasted_at timestamp_ntz, quality int",
    "scored_rows": (
        "version_id bigint, row_id bigint, winery_id bigint, lab string, is_red int, label int, "
        "prediction double, scored_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id string, parent_run_id string, experiment_id bigint, run_name string, "
        "run_status string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "params map<string, string>, metrics map<string, double>"
    ),
    "round_losses": "run_id string, round_no int, val_loss double, logged_at timestamp_ntz",
    "registered_models": "model_name string, champion_id bigint, challenger_id bigint",
    "model_versions": (
        "version_id bigint, model_name string, version_no int, learner string, "
        "created_at timestamp_ntz, description string, tags map<string, string>, "
        f"signature {SIGNATURE_TYPE}"
    ),
    "model_trees": f"tree_id bigint, version_id bigint, tree_no int, nodes {NODES_TYPE}",
    "run_models": (
        f"run_id string, learner string, signature {SIGNATURE_TYPE}, output string, "
        f"tree_no int, nodes {NODES_TYPE}"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema to skip inference from footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
