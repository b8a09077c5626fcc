"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.messages`."""

_FILES_CTE = r"""
WITH split AS (
    SELECT *, string_split(rtrim(file_text, ':'), ':') AS tokens,
           string_split_regex(file_text, '\r\n|\r|\n') AS pieces
    FROM text_files
), files AS (
    SELECT file_path, modified_at, split_part(file_path, '/', 1) AS folder,
           string_split(rtrim(file_path, '@'), '@')[-1] AS id,
           if(regexp_full_match(file_text, ':+'), NULL, coalesce(tokens[-2], tokens[1])) AS input,
           if(pieces[-1] = '', pieces[:len(pieces) - 1], pieces) AS lines
    FROM split
)
"""

LOAD_DIRECTORY_RECORDS = f"{_FILES_CTE} SELECT id, input FROM files"

STREAM_TEXT_DIRECTORIES = (
    f"{_FILES_CTE} SELECT folder, unnest(lines) AS value FROM files"
)

STREAM_FILE_RECORDS = f"""
{_FILES_CTE}
SELECT id, count(*) AS n_files, max(modified_at) AS last_modified,
       last(input ORDER BY modified_at, file_path) AS latest_input
FROM files GROUP BY id
"""

STREAM_LINE_COUNTS = f"""
{_FILES_CTE}
SELECT folder, time_bucket(INTERVAL 5 SECONDS, modified_at) AS window_start,
       count(*) AS n_files, sum(len(lines))::BIGINT AS n_lines
FROM files GROUP BY folder, window_start
"""
