"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.exports`."""

_COLUMN_NAMES_CTE = r"""
WITH declared AS (
    SELECT DISTINCT dataset, split_part(trim(entry, ' '), ' ', 1) AS name
    FROM (
        SELECT dataset,
               unnest(string_split(regexp_replace(schema_text, '\([^)]*\)', '', 'g'), ',')) AS entry
        FROM schema_files WHERE schema_kind = 'ddl'
    )
), pieces AS (
    SELECT file_id, unnest(string_split(header_line, ',')) AS name,
           generate_subscripts(string_split(header_line, ','), 1) AS place
    FROM export_headers
), found AS (
    SELECT file_id, name, min(place) AS place FROM pieces WHERE name <> '' GROUP BY ALL
), lacking AS (
    SELECT file_id, name
    FROM export_headers JOIN declared USING (dataset) ANTI JOIN found USING (file_id, name)
), unexpected AS (
    SELECT file_id, name
    FROM export_headers JOIN found USING (file_id) ANTI JOIN declared USING (dataset, name)
    WHERE dataset IN (SELECT dataset FROM declared)
)
"""

MISSING_HEADER_COLUMNS = f"""
{_COLUMN_NAMES_CTE}
SELECT file_id, dataset, name AS column_name FROM lacking JOIN export_headers USING (file_id)
"""

HEADER_DRIFT_SUMMARY = f"""
{_COLUMN_NAMES_CTE}
SELECT dataset, name AS column_name, drift, count(*) AS n_files,
       count(DISTINCT sender_id) AS n_senders,
       min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM (SELECT *, 'missing' AS drift FROM lacking UNION ALL SELECT *, 'unexpected' FROM unexpected)
JOIN export_headers USING (file_id)
GROUP BY dataset, name, drift
"""

SUGGEST_COLUMN_RENAMES = f"""
{_COLUMN_NAMES_CTE}
SELECT dataset, l.name AS declared_name, u.name AS header_name, count(*) AS n_files
FROM (SELECT *, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS folded FROM lacking) l
JOIN (SELECT *, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS folded FROM unexpected) u
    USING (file_id, folded)
JOIN export_headers USING (file_id)
WHERE folded <> ''
GROUP BY ALL
"""

HEADER_CHANGE_LOG = """
WITH files AS (
    SELECT *, list_sort(list_distinct([n FOR n IN string_split(header_line, ',') IF n <> ''])) names
    FROM export_headers WHERE dataset IS NOT NULL AND header_line IS NOT NULL
), paired AS (
    SELECT *, lag(file_id) OVER sent AS previous_file_id, lag(names) OVER sent AS old_names
    FROM files WINDOW sent AS (PARTITION BY dataset, sender_id ORDER BY exported_at, file_id)
)
SELECT file_id, dataset, sender_id, previous_file_id,
       [n FOR n IN names IF NOT list_contains(old_names, n)] AS added,
       [n FOR n IN old_names IF NOT list_contains(names, n)] AS removed
FROM paired WHERE names <> old_names
"""

MERGE_DATASET_HEADERS = f"""
{_COLUMN_NAMES_CTE}, totals AS (
    SELECT dataset, count(header_line) AS all_files FROM export_headers GROUP BY dataset
), merged AS (
    SELECT dataset, name, count(*) AS n_files, min((exported_at, file_id, place)) AS earliest
    FROM export_headers JOIN found USING (file_id) GROUP BY dataset, name
)
SELECT dataset, name AS column_name,
       (row_number() OVER (PARTITION BY dataset ORDER BY earliest) - 1)::INTEGER AS pos,
       n_files, n_files = all_files AS in_all_files
FROM merged JOIN totals USING (dataset)
"""

MATCH_HEADERS_TO_SCHEMAS = f"""
{_COLUMN_NAMES_CTE}, scores AS (
    SELECT file_id, dataset AS best_dataset, count(*) / (n_found + n_declared - count(*)) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY file_id) AS n_found FROM found)
    JOIN (SELECT *, count(*) OVER (PARTITION BY dataset) AS n_declared FROM declared) USING (name)
    GROUP BY file_id, dataset, n_found, n_declared
), best AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY score DESC, best_dataset) = 1
)
SELECT file_id, best_dataset, coalesce(score, 0) AS similarity,
       coalesce(best_dataset = dataset, false) AS as_filed
FROM export_headers LEFT JOIN best USING (file_id)
"""

STREAM_DRIFT_ALERTS = f"""
{_COLUMN_NAMES_CTE}
SELECT file_id, dataset, 'missing_columns' AS reason, list(name ORDER BY name) AS missing
FROM lacking JOIN export_headers USING (file_id) GROUP BY file_id, dataset
UNION ALL
SELECT file_id, dataset, 'unknown_dataset', []
FROM export_headers ANTI JOIN declared USING (dataset)
"""

ALIGN_HEADER_COLUMNS = rf"""
{_COLUMN_NAMES_CTE}, wanted AS (
    SELECT dataset, split_part(trim(entry, ' '), ' ', 1) AS name, min(n) AS n
    FROM schema_files, unnest(string_split(regexp_replace(schema_text, '\([^)]*\)', '', 'g'), ','))
        WITH ORDINALITY e(entry, n)
    WHERE schema_kind = 'ddl' GROUP BY ALL
), spare AS (
    SELECT file_id, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS folded,
           min(place) AS spare_place
    FROM unexpected JOIN found USING (file_id, name) WHERE folded <> '' GROUP BY ALL
)
SELECT file_id, dataset, list((coalesce(place, spare_place) - 1)::INTEGER ORDER BY n) AS positions
FROM (SELECT *, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS folded FROM wanted)
JOIN export_headers USING (dataset)
LEFT JOIN found USING (file_id, name)
LEFT JOIN spare USING (file_id, folded)
GROUP BY file_id, dataset
"""
