"""DuckDB reference queries for `queries.profiling`."""

from collections.abc import Sequence

from cuvee.queries.common_sql import (
    DISTINCT_REPORTS,
    LABEL,
    grouped_auc_sql,
    weekly_ks_distance_sql,
)
from cuvee.wine import FEATURES, MEASUREMENTS

_LABELLED = f"SELECT *, {LABEL} AS label FROM wine_samples"


def _unpivot_features_sql(
    source_sql: str, feature_cols: Sequence[str], condition: str = "isfinite(reading)"
) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in feature_cols)
    return f"""
    SELECT * FROM (SELECT *, unnest({list(feature_cols)}) AS feature, unnest([{values}]) AS reading
                   FROM ({source_sql}))
    WHERE {condition}
    """


FIRST_SAMPLES = "SELECT * FROM wine_samples ORDER BY sample_id LIMIT 5"

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
           count(*) FILTER (isnan({name}::DOUBLE)) AS n_nan, n_null + n_nan AS n_missing,
           n_missing > 0 AS has_missing
    FROM wine_samples
    """ for name in ("sample_id", "winery_id", *FEATURES, "quality"))

QUALITY_HISTOGRAM = """
SELECT quality, count(*) AS n, n / sum(n) OVER () AS share
FROM wine_samples WHERE quality IS NOT NULL GROUP BY quality
"""

FEATURE_HISTOGRAMS = f"""
WITH readings AS ({_unpivot_features_sql(_LABELLED, MEASUREMENTS)}),
spans AS (SELECT feature, min(reading) AS lo, max(reading) AS hi FROM readings GROUP BY feature),
binned AS (
    SELECT feature, reading,
           CASE WHEN lo = hi THEN 1
                ELSE least(20, floor(20 * (reading - lo) / (hi - lo)) + 1) END::INT AS bin
    FROM readings JOIN spans USING (feature)),
bins AS (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 20)))::INT AS bin FROM spans)
SELECT feature, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lower,
       lo + bin * (hi - lo) / 20 AS bin_upper, count(reading) AS n
FROM bins LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin, lo, hi
"""

_READINGS_WITH_IQR_BOUNDS = f"""
SELECT *, quantile_cont(reading, 0.25) OVER box AS q1, quantile_cont(reading, 0.75) OVER box AS q3,
       CASE WHEN reading < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
            WHEN reading > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM ({_unpivot_features_sql(_LABELLED, MEASUREMENTS)}) WINDOW box AS (PARTITION BY feature, label)
"""

BOX_STATS = f"""
SELECT feature, label, count(*) AS n, q1, quantile_cont(reading, 0.5) AS median, q3,
       min(reading) FILTER (side IS NULL) AS whisker_low,
       max(reading) FILTER (side IS NULL) AS whisker_high, count(side) AS n_outliers
FROM ({_READINGS_WITH_IQR_BOUNDS}) GROUP BY feature, label, q1, q3
"""

BOX_OUTLIERS = f"""
SELECT sample_id, feature, label, reading, side FROM ({_READINGS_WITH_IQR_BOUNDS}) WHERE side IS NOT NULL
"""

_FEATURES_AS_SCORES = f"""
SELECT feature, label, reading AS prediction
FROM ({_unpivot_features_sql(_LABELLED, FEATURES, "NOT isnan(reading)")})
"""

UNIVARIATE_AUC = f"""
SELECT feature, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN ({grouped_auc_sql("feature", _FEATURES_AS_SCORES)}) USING (feature)
"""

CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM ({_LABELLED}) WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)
    """ for a in (*FEATURES, "label") for b in (*FEATURES, "label") if a < b)

WEEKLY_DRIFT = weekly_ks_distance_sql(
    _unpivot_features_sql(_LABELLED, MEASUREMENTS),
    _unpivot_features_sql(DISTINCT_REPORTS, MEASUREMENTS),
)
