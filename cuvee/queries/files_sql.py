"""DuckDB reference queries for `queries.files`."""

from cuvee.wine import FILE_MEASUREMENTS, MEASUREMENTS

_KNOWN_COLUMNS = ", ".join(f"'{name}'" for name in (*FILE_MEASUREMENTS, "quality"))
_HAS_ALL_MEASUREMENTS = " AND ".join(
    f"{name} IS NOT NULL" for name in FILE_MEASUREMENTS
)


def _pivot_sql(columns: tuple[str, ...], pivot_expr: str) -> str:
    return ", ".join(
        f"max(number) FILTER ({pivot_expr} = '{name}') AS {name}" for name in columns
    )


_FIELDS_CTES = r"""
files AS (
    SELECT file_id, (colour = 'red')::INT AS is_red,
           list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM wine_files),
header AS (
    SELECT file_id, field_no, trim(field, ' "') AS raw_name,
           replace(raw_name, ' ', '_') AS column_name,
           count(*) OVER (PARTITION BY file_id, lower(column_name)) > 1 AS collides
    FROM (SELECT file_id, unnest(string_split(lines[1], ';')) AS field,
                 generate_subscripts(string_split(lines[1], ';'), 1)::INT AS field_no
          FROM files)),
lines AS (
    SELECT *, len(string_split(line, ';')) = width AS fits,
           file_id IN (SELECT file_id FROM header WHERE collides) AS in_colliding_file
    FROM (SELECT file_id, is_red, len(string_split(lines[1], ';')) AS width,
                 unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS line_no
          FROM files)),
fields AS (
    SELECT file_id, line_no, field_no, column_name, trim(field, ' "') AS text,
           text IN ('', 'NA', 'NaN') AS is_missing,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(text AS DOUBLE) END AS number,
           NOT is_missing AND number IS NULL AS is_garbled
    FROM (SELECT file_id, line_no, unnest(string_split(line, ';')) AS field,
                 generate_subscripts(string_split(line, ';'), 1) AS field_no
          FROM lines WHERE fits) JOIN header USING (file_id, field_no))
"""

_PARSED_LINES = f"""
WITH {_FIELDS_CTES}
SELECT file_id, {_pivot_sql((*FILE_MEASUREMENTS, "quality"), "column_name")}, is_red,
       in_colliding_file OR NOT fits
           OR count(*) FILTER (is_garbled AND column_name IN ({_KNOWN_COLUMNS})) > 0 AS malformed
FROM lines LEFT JOIN fields USING (file_id, line_no)
GROUP BY file_id, line_no, is_red, fits, in_colliding_file
"""

WELL_FORMED_LINES = (
    f"SELECT * EXCLUDE (malformed) FROM ({_PARSED_LINES}) WHERE NOT malformed"
)

TRAINABLE_LINES = f"""
SELECT * EXCLUDE (quality), CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS quality
FROM ({WELL_FORMED_LINES}) WHERE {_HAS_ALL_MEASUREMENTS}
"""

MALFORMED_LINES = f"""
WITH {_FIELDS_CTES},
garbled AS (
    SELECT file_id, line_no, arg_min(column_name, field_no) AS leftmost
    FROM fields WHERE is_garbled AND column_name IN ({_KNOWN_COLUMNS}) GROUP BY file_id, line_no)
SELECT file_id, file_name, line_no,
       CASE WHEN in_colliding_file THEN 'colliding_names' WHEN NOT fits THEN 'field_count'
            WHEN leftmost IS NOT NULL THEN 'not_a_number' END AS fault,
       CASE WHEN fault = 'not_a_number' THEN leftmost END AS column_name, line AS line_text
FROM lines LEFT JOIN garbled USING (file_id, line_no) JOIN wine_files USING (file_id)
WHERE fault IS NOT NULL
"""

FILE_SCHEMAS = f"""
WITH {_FIELDS_CTES}
SELECT file_id, field_no, raw_name, column_name, collides,
       count(*) FILTER (is_missing) AS n_missing, count(*) FILTER (NOT is_missing) AS n_values,
       CASE WHEN n_values = 0 THEN NULL
            WHEN count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]{{1,18}}')) = n_values
                THEN 'bigint'
            WHEN count(number) = n_values THEN 'double'
            ELSE 'string' END AS inferred_type
FROM header LEFT JOIN fields USING (file_id, field_no, column_name)
GROUP BY file_id, field_no, raw_name, column_name, collides
"""

LOAD_REPORT = f"""
SELECT file_id, count(malformed) AS n_lines, count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (NOT malformed AND NOT kept) AS n_incomplete,
       count(*) FILTER (kept) AS n_kept, count(*) FILTER (kept AND quality >= 7) AS n_high,
       count(*) FILTER (kept AND quality IS NULL) AS n_ungraded
FROM wine_files
LEFT JOIN (SELECT *, NOT malformed AND {_HAS_ALL_MEASUREMENTS} AS kept FROM ({_PARSED_LINES})) USING (file_id)
GROUP BY file_id
"""

CONFORMED_LINES = f"""
WITH {_FIELDS_CTES},
accepted AS (
    SELECT file_id FROM header GROUP BY file_id
    HAVING NOT bool_or(collides) AND list_has_all(list(lower(column_name)), {list(MEASUREMENTS)}))
SELECT file_id, line_no, {_pivot_sql(MEASUREMENTS, "lower(column_name)")}, is_red,
       fits AND count(*) FILTER (is_garbled AND lower(column_name) IN {MEASUREMENTS}) = 0
           AS conforms
FROM lines JOIN accepted USING (file_id) LEFT JOIN fields USING (file_id, line_no)
GROUP BY file_id, line_no, is_red, fits
"""
