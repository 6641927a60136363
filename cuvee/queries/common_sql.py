"""DuckDB SQL fragments shared by the `_sql` modules. They favour readability over performance."""

from cuvee.wine import FEATURES, MODEL_NAME

FEATURE_LIST = ", ".join(FEATURES)
LABEL = "CASE WHEN quality >= 7 THEN 1 ELSE 0 END"


def is_missing_sql(column: str) -> str:
    return f"({column} IS NULL OR isnan({column}::DOUBLE))"


HAS_ALL_FEATURES = " AND ".join(f"NOT {is_missing_sql(name)}" for name in FEATURES)

TRAINING_ROWS = f"""
SELECT sample_id, {FEATURE_LIST}, {LABEL} AS label FROM wine_samples WHERE {HAS_ALL_FEATURES}
"""

VALID_SCORES = f"SELECT * FROM scored_rows WHERE label IN (0, 1) AND NOT {is_missing_sql('prediction')}"

DISTINCT_REPORTS = "SELECT DISTINCT ON (arrival_id) * FROM wine_arrivals"

CURRENT_REPORTS = """
SELECT DISTINCT ON (sample_id) * FROM wine_arrivals
ORDER BY sample_id, measured_at DESC NULLS LAST, arrival_id DESC
"""

CURRENT_GRADES = """
SELECT DISTINCT ON (sample_id) * FROM tastings WHERE quality IS NOT NULL
ORDER BY sample_id, tasted_at DESC, tasting_id DESC
"""

RUNS_WITH_AUC = """
SELECT *, CASE WHEN isfinite(metrics['auc']) THEN metrics['auc'] END AS auc FROM training_runs
"""


def alias_id(alias: str) -> str:
    return (
        f"(SELECT {alias}_id FROM registered_models WHERE model_name = '{MODEL_NAME}')"
    )


def grouped_auc_sql(group_keys: str, scores_sql: str) -> str:
    """Build SQL for `n_pos`, `n_neg` and `auc` per group, using the positives' mid-rank sum."""
    return f"""
    SELECT {group_keys}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
           (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY prediction)
                    + (count(*) OVER (PARTITION BY {group_keys}, prediction) - 1) / 2 AS mid_rank
          FROM ({scores_sql}))
    GROUP BY {group_keys}
    """


def weekly_ks_distance_sql(reference_sql: str, current_sql: str) -> str:
    """Build SQL for the Kolmogorov-Smirnov distance of `reading` per week and feature."""
    return f"""
    WITH new AS (
        SELECT date_trunc('week', measured_at)::DATE AS week_start, feature, reading
        FROM ({current_sql}) WHERE measured_at IS NOT NULL),
    known AS (SELECT feature, reading, count(*) AS n FROM ({reference_sql}) GROUP BY ALL),
    pooled AS (
        SELECT *, 1 AS n_new, 0 AS n_known FROM new
        UNION ALL
        SELECT week_start, feature, reading, 0, n
        FROM known JOIN (SELECT DISTINCT week_start, feature FROM new) USING (feature)),
    gaps AS (
        SELECT *, sum(n_new) OVER upto / sum(n_new) OVER whole
                  - sum(n_known) OVER upto / nullif(sum(n_known) OVER whole, 0) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY week_start, feature),
               upto AS (PARTITION BY week_start, feature ORDER BY reading))
    SELECT week_start, feature, sum(n_new)::BIGINT AS n_new, sum(n_known)::BIGINT AS n_reference,
           max(abs(gap)) AS distance
    FROM gaps GROUP BY week_start, feature
    """


def score_rows_sql(version_ids: str, source_sql: str, key_col: str) -> str:
    """Build SQL that scores the rows of `source_sql` with the given model versions.

    Adds `version_id` and `prediction`. `key_col` must uniquely identify each input row.
    """
    feature_expr = (
        "CASE node.feature "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
        + " END"
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({source_sql}),
    nodes AS MATERIALIZED (
        SELECT tree_id, version_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) - 1 AS spot
        FROM model_trees WHERE version_id IN ({version_ids})),
    walk AS (
        SELECT {key_col}, unnest((SELECT list(tree_id) FROM nodes WHERE spot = 0)) AS tree_id, 0 AS spot
        FROM inputs
        UNION ALL
        SELECT {key_col}, tree_id,
               CASE WHEN CASE WHEN {is_missing_sql(feature_expr)} THEN node.missing_left
                              ELSE {feature_expr} <= node.threshold END
                    THEN node.left_child ELSE node.right_child END
        FROM walk JOIN nodes USING (tree_id, spot) JOIN inputs USING ({key_col})
        WHERE node.feature IS NOT NULL),
    scores AS (
        SELECT {key_col}, version_id,
               CASE learner WHEN 'forest' THEN sum(node.leaf_value) / count(*)
                            ELSE 1 / (1 + exp(-sum(node.leaf_value))) END AS prediction
        FROM walk JOIN nodes USING (tree_id, spot) JOIN model_versions USING (version_id)
        WHERE node.feature IS NULL
        GROUP BY {key_col}, version_id, learner)
    SELECT * FROM inputs JOIN scores USING ({key_col})
    """
