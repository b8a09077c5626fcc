"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.codes`."""

FLATTEN_ARRAYS_TO_CSV = """
SELECT c1[1] AS _1, c1[2] AS _2, c1[3] AS _3, c1[4] AS _4, c2 AS _5, c3[1] AS _6 FROM code_rows
"""

SPREAD_ARRAYS_FULL_WIDTH = """
WITH arrays AS (
    SELECT 'c1' AS name, c1 AS codes FROM code_rows UNION ALL SELECT 'c3', c3 FROM code_rows
), positions AS (
    SELECT name, unnest(range(max(len(codes)))) AS i FROM arrays GROUP BY name
)
SELECT name || '_' || i AS column_name, count(codes[i + 1]) AS n_filled,
       sum(codes[i + 1])::BIGINT AS total
FROM arrays JOIN positions USING (name)
GROUP BY name, i
"""

BIND_RECORD_SCHEMA = """
SELECT row_no, c1::BIGINT[] AS c1, c2::DECIMAL(38, 0) AS c2, c3 FROM code_rows
"""

ZIP_BY_POSITION = """
SELECT pos, val1, val2
FROM (SELECT row_number() OVER (ORDER BY label_no) - 1 AS pos, val1 FROM code_labels)
JOIN (SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, c2 AS val2 FROM code_rows) USING (pos)
"""
