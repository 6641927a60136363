"""Score lab reports as they arrive."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cuvee.operators.scoring import Model, score
from cuvee.sources.warehouse import Warehouse
from cuvee.streaming.copies import deduplicate_stream
from cuvee.streaming.job import StreamJob
from cuvee.tracking.registry import CHAMPION, Registry

REPORT_PREDICTIONS_TABLE = "report_predictions"
CHAMPION_PREDICTIONS_TABLE = "champion_predictions"


def score_reports(warehouse: Warehouse, arrivals: DataFrame, model: Model) -> StreamJob:
    """Write one prediction per report, dropping duplicates no matter how late they arrive."""
    scored = score(arrivals, model).select("arrival_id", "sample_id", "prediction")
    return StreamJob.appending(
        warehouse, REPORT_PREDICTIONS_TABLE, deduplicate_stream(scored, "arrival_id")
    )


def score_with_champion(
    warehouse: Warehouse, arrivals: DataFrame, registry: Registry, model_name: str
) -> StreamJob:
    """Score each micro-batch with the current champion version.

    Promotions take effect without a restart. Batches already written keep their predictions.
    """
    table = warehouse.table(
        CHAMPION_PREDICTIONS_TABLE, partition_by="batch_id"
    ).create_if_absent(
        "arrival_id bigint, version_id bigint, prediction double, batch_id bigint"
    )
    load_model = lru_cache(maxsize=1)(registry.load)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        champion = registry.holder(model_name, CHAMPION)
        version_id = lit(champion.version_id).cast("long").alias("version_id")
        scored = score(batch_df, load_model(champion)).select(
            "arrival_id", version_id, "prediction"
        )
        table.append_once(scored, batch_id)

    return StreamJob.per_batch(
        warehouse, CHAMPION_PREDICTIONS_TABLE, arrivals, write_batch
    )
