"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.postings`."""

# A posting's cost. Casting via VARCHAR gives the shortest decimal that round-trips to the double.
COST = """
CASE WHEN cost_amount IS NULL OR isnan(cost_amount) OR abs(cost_amount) < 5e-19 THEN 0
     WHEN abs(cost_amount) < 1e20 THEN cost_amount::VARCHAR::DECIMAL(38, 18) END
"""

UNION_ACCOUNT_CURRENCIES = """
WITH codes AS (
    SELECT acc, posted_at, posting_id, unnest(ccy) AS code, generate_subscripts(ccy, 1) AS place
    FROM postings
), firsts AS (
    SELECT * FROM codes
    QUALIFY row_number() OVER (PARTITION BY acc, code ORDER BY posted_at, posting_id, place) = 1
), merged AS (
    SELECT acc, list(code ORDER BY posted_at, posting_id, place) AS ccy FROM firsts GROUP BY acc
)
SELECT a.acc, coalesce(m.ccy, []) AS ccy
FROM (SELECT DISTINCT acc FROM postings) a LEFT JOIN merged m ON a.acc IS NOT DISTINCT FROM m.acc
"""

COLLECT_CURRENCY_ARRAYS = """
SELECT acc, posted_at::DATE AS posted_day,
       coalesce(list(ccy ORDER BY posted_at, posting_id) FILTER (ccy IS NOT NULL), []) AS ccy_lists
FROM postings GROUP BY acc, posted_day
"""

PAGE_CURRENCY_ARRAYS = """
WITH pages AS (
    SELECT acc, posted_day, number // 100 AS page, list(ccy ORDER BY number) AS ccy_lists
    FROM (SELECT *, posted_at::DATE AS posted_day, row_number()
              OVER (PARTITION BY acc, posted_at::DATE ORDER BY posted_at, posting_id) - 1 AS number
          FROM postings WHERE ccy IS NOT NULL)
    GROUP BY ALL
)
SELECT acc, posted_day, page, ccy_lists,
       [code FOR code, place IN codes IF list_position(codes, code) = place] AS ccy
FROM (SELECT *, flatten(ccy_lists) AS codes FROM pages)
"""

EXPAND_CREDIT_RANGES = """
SELECT posting_id, acc, unnest(generate_series(0, credit))::INTEGER AS credit, date_text
FROM postings
"""

CREDIT_STEP_COUNTS = """
SELECT step::INTEGER AS step, count(DISTINCT posting_id) AS n_postings,
       count(DISTINCT acc) AS n_accounts
FROM (SELECT posting_id, acc, unnest(generate_series(0, credit)) AS step FROM postings)
GROUP BY step
"""

COSTS_TO_DECIMAL = f"""
SELECT posting_id, date_text, coalesce(credit, 0) AS credit, {COST} AS cost FROM postings
"""

ACCOUNT_STATEMENTS_JSON = f"""
SELECT acc, posted_at::DATE AS posted_day, coalesce(sum(cost), 0) AS total_cost,
       list_sort(list_distinct(flatten(list(coalesce(ccy, []))))) AS ccy,
       list(struct_pack(posting_id, cost) ORDER BY posted_at, posting_id) AS entries
FROM (SELECT DISTINCT ON (posting_id) *, {COST} AS cost FROM postings)
GROUP BY acc, posted_day
"""

PAGE_ACCOUNT_STATEMENTS = f"""
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY acc ORDER BY posted_at, posting_id) - 1) // 100 page
    FROM (SELECT DISTINCT ON (posting_id) *, {COST} AS cost FROM postings)
)
SELECT acc, page, min(posted_at) AS first_posted, coalesce(sum(cost), 0) AS page_cost,
       list(struct_pack(posting_id, cost) ORDER BY posted_at, posting_id) AS entries
FROM paged GROUP BY acc, page
"""

DENSE_ROW_INDEX = """
SELECT row_number() OVER (ORDER BY posted_at, posting_id) - 1 AS row_index,
       posting_id, acc, posted_at
FROM postings
"""

PREVIEW_TOP_ROWS = """
SELECT posting_id, acc, credit, date_text FROM postings
ORDER BY credit DESC NULLS LAST, posting_id LIMIT 20
"""

SET_DIFFERENCE_BY_PERIOD = """
SELECT acc, place_id FROM postings WHERE posted_at < TIMESTAMP '2025-04-01'
EXCEPT
SELECT acc, place_id FROM postings WHERE posted_at >= TIMESTAMP '2025-04-01'
"""

HASH_KEY_COLLISIONS = """
WITH pairs AS (
    SELECT DISTINCT acc, date_text, sha256(acc::VARCHAR || date_text) AS db_id
    FROM postings WHERE acc IS NOT NULL AND date_text IS NOT NULL
)
SELECT acc, date_text, db_id, count(*) OVER (PARTITION BY db_id) AS n_pairs,
       sha256(acc::VARCHAR || '|' || date_text) AS safe_id
FROM pairs QUALIFY n_pairs > 1
"""

STREAM_HASH_KEY_UPSERT = """
SELECT sha256(acc::VARCHAR || date_text) AS db_id, posting_id, acc, date_text, credit, posted_at
FROM postings WHERE acc IS NOT NULL AND date_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db_id ORDER BY posted_at DESC, posting_id DESC) = 1
"""

HASH_KEYS_TO_DATABASE = f"SELECT db_id, acc, date_text FROM ({STREAM_HASH_KEY_UPSERT})"

STREAM_DEDUP_POSTINGS = """
SELECT DISTINCT posting_id, acc, date_text, credit, posted_at FROM postings
"""

STREAM_CURRENCY_UNION = """
SELECT acc, list_sort(list_distinct(flatten(list(coalesce(ccy, []))))) AS ccy,
       max(posted_at) AS last_posted
FROM postings GROUP BY acc
"""

ACCOUNT_RUNNING_COSTS = f"""
SELECT acc, posted_at, posting_id, cost,
       coalesce(sum(cost) OVER (PARTITION BY acc ORDER BY posted_at, posting_id), 0) AS balance
FROM (SELECT DISTINCT ON (posting_id) *, {COST} AS cost FROM postings)
"""

ACCOUNT_ACTIVE_RANGES = """
WITH days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY acc ORDER BY day) IS DISTINCT FROM 1 AS opens
    FROM (SELECT DISTINCT acc, posted_at::DATE AS day FROM postings)
)
SELECT acc, min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY acc ORDER BY day) AS run FROM days)
GROUP BY acc, run
"""

HASH_KEY_SPLITS = r"""
WITH spellings AS (
    SELECT DISTINCT acc, date_text,
           try_strptime(trim(date_text, ' '), ['%d/%m/%Y', '%d-%m-%Y'])::DATE AS value_date
    FROM postings WHERE regexp_full_match(date_text, ' *\d\d?[-/]\d\d?[-/]\d{4} *')
)
SELECT *, count(*) OVER (PARTITION BY acc, value_date) AS n_keys,
       sha256(acc::VARCHAR || date_text) AS db_id
FROM spellings WHERE acc IS NOT NULL AND value_date IS NOT NULL QUALIFY n_keys > 1
"""

ASSIGN_ACCOUNT_KEYS = """
SELECT acc, row_number() OVER (ORDER BY min((posted_at, posting_id))) AS account_key
FROM postings GROUP BY acc
"""
