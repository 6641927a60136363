"""DuckDB reference queries for `queries.evaluation`."""

from cuvee.queries.common_sql import VALID_SCORES, grouped_auc_sql


def _unpivot_slices_sql(source_sql: str, *slice_cols: str) -> str:
    values = ", ".join(f"{name}::VARCHAR" for name in slice_cols)
    return f"""
    SELECT *, unnest({list(slice_cols)}) AS slice_column, unnest([{values}]) AS slice_value FROM ({source_sql})
    """


VERSION_AUC = grouped_auc_sql("version_id", VALID_SCORES)

SLICED_AUC = grouped_auc_sql(
    "version_id, slice_column, slice_value",
    _unpivot_slices_sql(VALID_SCORES, "is_red", "lab", "winery_id"),
)

ROC_CURVE = f"""
SELECT DISTINCT version_id, prediction AS threshold, (sum(label) OVER down_to)::BIGINT AS tp,
       (sum(1 - label) OVER down_to)::BIGINT AS fp, tp / nullif(sum(label) OVER whole, 0) AS tpr,
       fp / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM ({VALID_SCORES})
WINDOW whole AS (PARTITION BY version_id),
       down_to AS (PARTITION BY version_id ORDER BY prediction DESC)
"""

OPERATING_THRESHOLDS = f"""
SELECT DISTINCT ON (version_id) * FROM ({ROC_CURVE}) WHERE tpr - fpr IS NOT NULL
ORDER BY tpr - fpr DESC, threshold DESC
"""

THRESHOLD_METRICS = f"""
SELECT version_id, threshold_pct,
       count(*) FILTER (is_called AND label = 1) AS tp,
       count(*) FILTER (is_called AND label = 0) AS fp,
       count(*) FILTER (NOT is_called AND label = 1) AS fn,
       count(*) FILTER (NOT is_called AND label = 0) AS tn,
       tp / nullif(tp + fp, 0) AS ppv, tp / nullif(tp + fn, 0) AS recall
FROM (SELECT *, prediction >= threshold_pct::DOUBLE / 100 AS is_called
      FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM ({VALID_SCORES})))
GROUP BY version_id, threshold_pct
"""

CALIBRATION = f"""
SELECT version_id, least(9, floor(10 * prediction))::INT AS bin, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(label) AS positive_share,
       avg((prediction - label) ** 2) AS brier
FROM ({VALID_SCORES}) WHERE prediction BETWEEN 0 AND 1 GROUP BY version_id, bin
"""

INCUMBENTS = """
SELECT model_name, challenger_id,
       CASE WHEN champion_id IS NOT NULL THEN 'champion'
            WHEN baseline_id IS NOT NULL THEN 'baseline' END AS incumbent_role,
       coalesce(champion_id, baseline_id) AS incumbent_id
FROM registered_models
LEFT JOIN (SELECT model_name, arg_max(version_id, version_no) AS baseline_id
           FROM model_versions WHERE tags['baseline'] = 'true' GROUP BY model_name)
    USING (model_name)
WHERE challenger_id IS NOT NULL
"""

PROMOTION_DECISIONS = f"""
WITH areas AS ({VERSION_AUC})
SELECT contests.*, old.auc AS incumbent_auc, new.auc AS challenger_auc,
       coalesce(new.auc >= old.auc, false) AS promote
FROM ({INCUMBENTS}) contests
LEFT JOIN areas old ON old.version_id = incumbent_id
LEFT JOIN areas new ON new.version_id = challenger_id
"""

_PAIRED_SCORES = f"""
WITH scores AS (SELECT DISTINCT ON (version_id, row_id) * FROM ({VALID_SCORES}))
SELECT model_name, new.label, new.is_red, new.lab, old.prediction AS champion,
       new.prediction AS challenger
FROM registered_models
JOIN scores old ON old.version_id = champion_id
JOIN scores new
    ON new.version_id = challenger_id AND new.row_id = old.row_id AND new.label = old.label
"""


def _slice_auc_sql(role: str) -> str:
    scores_sql = f"SELECT *, {role} AS prediction FROM ({_unpivot_slices_sql(_PAIRED_SCORES, 'is_red', 'lab')})"
    return grouped_auc_sql("model_name, slice_column, slice_value", scores_sql)


SLICE_REGRESSIONS = f"""
SELECT old.* EXCLUDE (auc), old.auc AS champion_auc, new.auc AS challenger_auc
FROM ({_slice_auc_sql("champion")}) old
JOIN ({_slice_auc_sql("challenger")}) new
    ON old.model_name = new.model_name AND old.slice_column = new.slice_column
    AND old.slice_value IS NOT DISTINCT FROM new.slice_value
WHERE new.auc < old.auc
"""


def _placement_value_sql(role: str) -> str:
    """Build the SQL expression for a row's DeLong placement value.

    The overall mid-rank minus the within-class mid-rank counts lower-scored opposite-class rows.
    """

    def mid_rank_sql(partition_keys: str) -> str:
        return f"""(rank() OVER (PARTITION BY {partition_keys} ORDER BY {role})
                    + (count(*) OVER (PARTITION BY {partition_keys}, {role}) - 1) / 2)"""

    opposite_class_count = """(count(*) OVER (PARTITION BY model_name)
                 - count(*) OVER (PARTITION BY model_name, label))"""
    fraction_below = f"({mid_rank_sql('model_name')} - {mid_rank_sql('model_name, label')}) / nullif({opposite_class_count}, 0)"
    return f"if(label = 1, {fraction_below}, 1 - {fraction_below})"


PAIRED_AUC_DIFFERENCE = f"""
SELECT model_name, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       avg(under_champion) FILTER (label = 1) AS champion_auc,
       avg(under_challenger) FILTER (label = 1) AS challenger_auc,
       sqrt(var_samp(under_challenger - under_champion) FILTER (label = 1) / n_pos
            + var_samp(under_challenger - under_champion) FILTER (label = 0) / n_neg) AS std_error
FROM (SELECT model_name, label, {_placement_value_sql("champion")} AS under_champion,
             {_placement_value_sql("challenger")} AS under_challenger
      FROM ({_PAIRED_SCORES}))
GROUP BY model_name HAVING n_pos >= 2 AND n_neg >= 2
"""
