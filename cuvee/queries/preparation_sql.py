"""DuckDB reference queries for `queries.preparation`."""

from cuvee.queries.common_sql import (
    CURRENT_GRADES,
    CURRENT_REPORTS,
    FEATURE_LIST,
    HAS_ALL_FEATURES,
    LABEL,
    TRAINING_ROWS,
    is_missing_sql,
)
from cuvee.wine import FEATURES

BINARY_QUALITY = f"SELECT * REPLACE ({LABEL} AS quality) FROM wine_samples"

COMPLETE_SAMPLES = f"""
SELECT * FROM wine_samples
WHERE {HAS_ALL_FEATURES} AND winery_id IS NOT NULL AND quality IS NOT NULL
"""

PREPROCESSED_SAMPLES = TRAINING_ROWS

COMPLETE_FEATURES = f"SELECT * EXCLUDE (label) FROM ({TRAINING_ROWS})"

_MISSING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {is_missing_sql(name)} THEN '{name}' END"
    for name in (*FEATURES, "quality")
)

INCOMPLETE_SAMPLES = f"""
SELECT sample_id, list_count([{_MISSING_COLUMN_EXPRS}])::INT AS n_missing,
       concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS missing_columns
FROM wine_samples WHERE n_missing > 0
"""

LABELLED_SAMPLES = f"""
SELECT sample_id, arrival_id, tasting_id, {FEATURE_LIST}, {LABEL} AS label
FROM ({CURRENT_REPORTS}) JOIN ({CURRENT_GRADES}) USING (sample_id)
"""

UNMATCHED_SAMPLES = """
WITH grades AS (SELECT * FROM tastings WHERE quality IS NOT NULL)
SELECT sample_id, 'label' AS lacks, count(DISTINCT arrival_id) AS n_records,
       min(received_at) AS first_seen
FROM wine_arrivals ANTI JOIN grades USING (sample_id) GROUP BY sample_id
UNION ALL
SELECT sample_id, 'features', count(DISTINCT tasting_id), min(tasted_at)
FROM grades ANTI JOIN wine_arrivals USING (sample_id) GROUP BY sample_id
"""
