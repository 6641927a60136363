"""DuckDB SQL equivalents of the final output tables of `queries.streams`."""

from cuvee.queries.common_sql import (
    DISTINCT_REPORTS,
    LABEL,
    RUNS_WITH_AUC,
    alias_id,
    is_missing_sql,
    score_rows_sql,
)
from cuvee.wine import FEATURES

_CHAMPION = alias_id("champion")
_CHALLENGER = alias_id("challenger")

REPORT_PREDICTIONS = f"""
SELECT arrival_id, sample_id, prediction
FROM ({score_rows_sql(_CHAMPION, DISTINCT_REPORTS, "arrival_id")})
"""

PREDICTIONS_ACROSS_PROMOTION = f"""
SELECT arrival_id, version_id, prediction
FROM (SELECT arrival_id, if(received_at < '2025-04-14', {_CHAMPION}, {_CHALLENGER}) AS version_id
      FROM wine_arrivals)
JOIN ({score_rows_sql(f"{_CHAMPION}, {_CHALLENGER}", DISTINCT_REPORTS, "arrival_id")})
    USING (arrival_id, version_id)
"""

LABELLED_REPORTS = f"""
SELECT DISTINCT arrival_id, tasting_id, sample_id, {LABEL} AS label
FROM wine_arrivals JOIN tastings USING (sample_id)
WHERE quality IS NOT NULL AND tasted_at BETWEEN measured_at AND measured_at + INTERVAL 720 HOURS
"""

DAILY_MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT measured_at::DATE AS measured_on, '{name}' AS feature, count(*) AS n_rows,
           count(*) FILTER ({is_missing_sql(name)}) AS n_missing
    FROM ({DISTINCT_REPORTS}) GROUP BY measured_on
    """ for name in FEATURES)

SWEEP_LEADERS = f"""
SELECT parent_run_id,
       (row_number() OVER (PARTITION BY parent_run_id
                           ORDER BY auc DESC, start_time DESC, run_id))::INT AS place,
       run_id, auc
FROM ({RUNS_WITH_AUC}) WHERE parent_run_id IS NOT NULL AND auc IS NOT NULL QUALIFY place <= 3
"""
