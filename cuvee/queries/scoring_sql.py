"""DuckDB SQL equivalents of the queries in `queries.scoring`."""

from cuvee.queries.common_sql import (
    CURRENT_GRADES,
    CURRENT_REPORTS,
    DISTINCT_REPORTS,
    LABEL,
    TRAINING_ROWS,
    alias_id,
    grouped_auc_sql,
    score_rows_sql,
    weekly_ks_distance_sql,
)
from cuvee.wine import MODEL_NAME

_CHAMPION = alias_id("champion")
_CHALLENGER = alias_id("challenger")
_SCORED_SAMPLES = score_rows_sql(_CHAMPION, CURRENT_REPORTS, "sample_id")


def _score_all_reports_sql(version_id: str) -> str:
    return f"""
    SELECT arrival_id, wine_arrivals.sample_id, prediction
    FROM wine_arrivals
    JOIN ({score_rows_sql(version_id, DISTINCT_REPORTS, "arrival_id")}) USING (arrival_id)
    """


CHAMPION_PREDICTIONS = _score_all_reports_sql(_CHAMPION)

FIRST_VERSION_PREDICTIONS = _score_all_reports_sql(
    f"SELECT version_id FROM model_versions WHERE model_name = '{MODEL_NAME}' AND version_no = 1"
)

TWO_MODEL_PREDICTIONS = f"""
SELECT *, (champion_prediction >= 0.5) <> (challenger_prediction >= 0.5) AS disagree
FROM (SELECT arrival_id, sample_id,
             max(prediction) FILTER (version_id = {_CHAMPION}) AS champion_prediction,
             max(prediction) FILTER (version_id = {_CHALLENGER}) AS challenger_prediction
      FROM ({score_rows_sql(f"{_CHAMPION}, {_CHALLENGER}", DISTINCT_REPORTS, "arrival_id")})
      GROUP BY arrival_id, sample_id)
"""

_SCORED_BY_ALL = score_rows_sql(
    "SELECT version_id FROM model_trees", TRAINING_ROWS, "sample_id"
)

VERSION_LEADERBOARD = f"""
SELECT version_id, version_no, learner, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg,
       auc, if(auc IS NULL, NULL, rank() OVER (ORDER BY auc DESC NULLS LAST))::INT AS auc_rank
FROM model_versions SEMI JOIN model_trees USING (version_id)
LEFT JOIN ({grouped_auc_sql("version_id", _SCORED_BY_ALL)}) USING (version_id)
"""

CURRENT_PREDICTIONS = f"""
SELECT sample_id, arrival_id, measured_at, prediction FROM ({_SCORED_SAMPLES})
"""

_GRADED = (
    f"SELECT *, {LABEL} AS label FROM samples JOIN ({CURRENT_GRADES}) USING (sample_id)"
)

CHAMPION_WEEKLY_AUC = f"""
WITH samples AS (
    SELECT *, date_trunc('week', received_at)::DATE AS week_start FROM ({_SCORED_SAMPLES}))
SELECT week_start, n_samples, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT week_start, count(*) AS n_samples FROM samples GROUP BY week_start)
LEFT JOIN ({grouped_auc_sql("week_start", _GRADED)}) USING (week_start)
"""


def _champion_scores_sql(source_sql: str, key: str) -> str:
    scored_sql = score_rows_sql(_CHAMPION, source_sql, key)
    return (
        f"SELECT *, 'prediction' AS feature, prediction AS reading FROM ({scored_sql})"
    )


_SCORE_DISTANCES = weekly_ks_distance_sql(
    _champion_scores_sql("FROM wine_samples", "sample_id"),
    _champion_scores_sql(DISTINCT_REPORTS, "arrival_id"),
)

PREDICTION_DRIFT = f"SELECT * EXCLUDE (feature) FROM ({_SCORE_DISTANCES})"

TOP_SAMPLES_PER_WINERY = f"""
SELECT winery_id,
       (row_number() OVER (PARTITION BY winery_id ORDER BY prediction DESC, sample_id))::INT
           AS place,
       sample_id, prediction
FROM ({_SCORED_SAMPLES}) WHERE winery_id IS NOT NULL QUALIFY place <= 10
"""
