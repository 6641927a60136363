"""DuckDB reference queries for the `queries.lifecycle` jobs that do not train a model."""

from cuvee.queries.common_sql import (
    CURRENT_GRADES,
    CURRENT_REPORTS,
    DISTINCT_REPORTS,
    LABEL,
    VALID_SCORES,
    alias_id,
    grouped_auc_sql,
    score_rows_sql,
)
from cuvee.queries.evaluation_sql import INCUMBENTS
from cuvee.queries.scoring_sql import VERSION_LEADERBOARD
from cuvee.wine import MODEL_NAME

VALIDATION_REPORT = f"""
WITH candidates AS (SELECT DISTINCT ON (model_name) * FROM model_versions ORDER BY version_no DESC),
counts AS (
    SELECT version_id, count(*) AS n_rows,
           count(*) FILTER (prediction IS NULL OR isnan(prediction)
                            OR prediction NOT BETWEEN 0 AND 1) AS n_bad_scores
    FROM scored_rows GROUP BY version_id),
worst AS (
    SELECT version_id, min(auc) AS min_slice_auc
    FROM ({grouped_auc_sql("version_id, is_red", VALID_SCORES)}) WHERE is_red IN (0, 1)
    GROUP BY version_id)
SELECT model_name, version_id, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_bad_scores, 0) AS n_bad_scores, min_slice_auc,
       coalesce(replace(description, ' ', '') <> '' AND len(signature) > 0, false) AS documented,
       CASE WHEN documented AND n_bad_scores = 0 AND min_slice_auc > 0.5 THEN 'PASSED'
            ELSE 'FAILED' END AS status,
       version_id AS challenger_id
FROM candidates LEFT JOIN counts USING (version_id) LEFT JOIN worst USING (version_id)
"""

PROMOTION = f"""
WITH areas AS MATERIALIZED ({VERSION_LEADERBOARD})
SELECT model_name, incumbent_role, incumbent_id, challenger_id, new.n_pos + new.n_neg AS n_test,
       old.auc AS incumbent_auc, new.auc AS challenger_auc,
       coalesce(new.auc >= old.auc, false) AS promoted,
       if(promoted, challenger_id, {alias_id("champion")}) AS champion_id
FROM ({INCUMBENTS})
JOIN areas old ON old.version_id = incumbent_id
JOIN areas new ON new.version_id = challenger_id
WHERE model_name = '{MODEL_NAME}'
"""

SCORED_REPORTS = f"""
SELECT wine_arrivals.*, prediction FROM wine_arrivals
JOIN ({score_rows_sql(alias_id("champion"), DISTINCT_REPORTS, "arrival_id")}) USING (arrival_id)
"""

_EARLIER_SAMPLES = """
SELECT weeks.week_start, label, prediction
FROM weeks JOIN graded ON graded.week_start < weeks.week_start
"""

PREDICTIONS_AFTER_REVIEW = f"""
WITH samples AS MATERIALIZED (
    SELECT *, date_trunc('week', received_at)::DATE AS week_start FROM ({CURRENT_REPORTS})),
graded AS MATERIALIZED (
    SELECT week_start, prediction, {LABEL} AS label
    FROM ({score_rows_sql(alias_id("champion"), "FROM samples", "sample_id")})
    JOIN ({CURRENT_GRADES}) USING (sample_id)),
weeks AS MATERIALIZED ({grouped_auc_sql("week_start", "FROM graded")}),
fall AS MATERIALIZED (
    SELECT min(week_start) AS fall_week
    FROM weeks JOIN ({grouped_auc_sql("week_start", _EARLIER_SAMPLES)}) earlier USING (week_start)
    WHERE least(weeks.n_pos, weeks.n_neg) >= 30 AND earlier.auc - weeks.auc > 0.005),
previous AS MATERIALIZED (
    SELECT coalesce(arg_max(older.version_id, older.version_no), {alias_id("champion")})
    FROM model_versions older JOIN model_versions judged USING (model_name)
    WHERE judged.version_id = {alias_id("champion")} AND older.version_no < judged.version_no
          AND (FROM fall) IS NOT NULL)
SELECT sample_id, week_start, auc AS week_auc, (FROM fall) AS fall_week, version_id, prediction
FROM ({score_rows_sql("FROM previous", "FROM samples", "sample_id")}) LEFT JOIN weeks USING (week_start)
"""
