"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.products`."""

PIVOT_FIRST_DISCOVERED = """
WITH grid AS (
    SELECT p_col, unnest((SELECT list(DISTINCT attr_id) FROM product_attributes)) AS attr_id
    FROM (SELECT DISTINCT p_col FROM product_attributes)
), firsts AS (
    SELECT p_col, attr_id, arg_min(attr_value, seq_no) AS cell
    FROM product_attributes WHERE attr_value IS NOT NULL GROUP BY ALL
)
SELECT g.p_col, list(f.cell ORDER BY g.attr_id NULLS FIRST) AS cells
FROM grid g
LEFT JOIN firsts f
    ON g.p_col IS NOT DISTINCT FROM f.p_col AND g.attr_id IS NOT DISTINCT FROM f.attr_id
GROUP BY g.p_col
"""

PIVOT_LISTED_ATTRIBUTES = """
SELECT p_col,
       arg_min(attr_value, seq_no) FILTER (attr_id = 1) AS attr_1,
       arg_min(attr_value, seq_no) FILTER (attr_id = 2) AS attr_2,
       arg_min(attr_value, seq_no) FILTER (attr_id = 3) AS attr_3,
       arg_min(attr_value, seq_no) FILTER (attr_id = 10) AS attr_10,
       arg_min(attr_value, seq_no) FILTER (attr_id = 99) AS attr_99,
       arg_min(attr_value, seq_no) FILTER (attr_id = 250) AS attr_250
FROM product_attributes GROUP BY p_col
"""

PIVOT_CELL_CONFLICTS = """
SELECT p_col, attr_id, count(*) AS n_rows, count(DISTINCT attr_value) AS n_values,
       arg_min(attr_value, seq_no) AS kept_value, arg_max(attr_value, seq_no) AS latest_value
FROM product_attributes WHERE attr_value IS NOT NULL
GROUP BY p_col, attr_id HAVING n_values > 1
"""

LABEL_WITH_INLINE_TABLE = """
SELECT seq_no, p_col AS product, attr_id, attr_value, attr_label
FROM product_attributes
LEFT JOIN (VALUES (1, 'colour'), (2, 'size'), (3, 'material'), (99, 'origin'))
    labels(attr_id, attr_label) USING (attr_id)
"""
