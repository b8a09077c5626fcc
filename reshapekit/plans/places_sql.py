"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.places`."""

from reshapekit.plans.postings_sql import COST

EXPLODE_PLACE_PATHS = """
WITH split AS (
    SELECT place_id,
           CASE WHEN place_path IS NULL OR NOT contains(place_path, '/') THEN [NULL]
                WHEN rtrim(place_path, '/') = '' THEN []
                ELSE string_split(rtrim(place_path, '/'), '/') END AS segments
    FROM places
)
SELECT place_id, (generate_subscripts(segments, 1) - 1)::INTEGER AS pos, unnest(segments) AS segment
FROM split
"""

FLATTEN_PLACE_HIERARCHY = f"""
SELECT p.place_id AS id, p.place_name AS name, parent.place_name AS parent, p.place_depth AS depth
FROM ({EXPLODE_PLACE_PATHS}) s
JOIN places p ON p.place_id = s.place_id
LEFT JOIN places parent ON parent.place_id = p.parent_id
"""

PARENT_NAME_LOOKUP = """
SELECT p.place_id, p.place_name, p.parent_id, parent.place_name AS parent_name,
       parent.place_id IS NOT NULL AS parent_found
FROM places p LEFT JOIN places parent ON parent.place_id = p.parent_id
"""

ANCESTORS_FROM_PATHS = f"""
WITH entries AS (
    SELECT place_id,
           (row_number() OVER (PARTITION BY place_id ORDER BY pos) - 1)::INTEGER AS ancestor_level,
           CASE WHEN regexp_full_match(segment, '[0-9]+')
                THEN TRY_CAST(segment AS BIGINT) END AS ancestor_id
    FROM ({EXPLODE_PLACE_PATHS}) WHERE segment <> ''
)
SELECT e.*, a.place_name AS ancestor_name
FROM entries e LEFT JOIN places a ON a.place_id = e.ancestor_id
"""

PLACE_LEVEL_COLUMNS = f"""
WITH above AS (
    SELECT place_id, list(ancestor_name ORDER BY ancestor_level) AS names
    FROM ({ANCESTORS_FROM_PATHS}) GROUP BY place_id
), chains AS (
    SELECT place_id, list_append(coalesce(names, []), place_name) AS chain
    FROM places LEFT JOIN above USING (place_id)
)
SELECT place_id, chain[1] AS level_0, chain[2] AS level_1, chain[3] AS level_2,
       chain[4] AS level_3, chain[5] AS level_4, len(chain)::INTEGER AS n_levels,
       array_to_string([coalesce(name, '?') FOR name IN chain], ' > ') AS breadcrumb
FROM chains
"""

NEST_PLACE_CHILDREN = """
WITH families AS (
    SELECT parent_id, list(struct_pack(place_id, place_name) ORDER BY place_id) AS children
    FROM places GROUP BY parent_id
)
SELECT p.place_id, p.place_name, coalesce(len(children), 0) AS n_children,
       coalesce(children, []) AS children
FROM places p LEFT JOIN families f ON f.parent_id = p.place_id
"""

PAGE_PLACE_CHILDREN = """
WITH paged AS (
    SELECT parent_id, struct_pack(place_id, place_name) AS child,
           (row_number() OVER (PARTITION BY parent_id ORDER BY place_id) - 1) // 50 AS page
    FROM places WHERE parent_id IN (SELECT place_id FROM places)
)
SELECT parent_id AS place_id, page, list(child ORDER BY child.place_id) AS children
FROM paged GROUP BY parent_id, page
"""

AUDIT_PLACE_HIERARCHY = """
WITH compared AS (
    SELECT p.*, coalesce(p.parent_id, -1) = -1 AS is_root,
           is_root OR parent.place_id IS NOT NULL AS linked,
           if(is_root, '', parent.place_path || '/' || p.parent_id) AS expected_path,
           if(is_root, 0, parent.place_depth::BIGINT + 1) AS expected_depth
    FROM places p LEFT JOIN places parent ON parent.place_id = p.parent_id
)
SELECT place_id, 'missing_parent' AS problem FROM compared WHERE NOT linked
UNION ALL
SELECT place_id, 'own_parent' FROM compared WHERE parent_id = place_id
UNION ALL
SELECT place_id, 'bad_path' FROM compared
WHERE linked AND (place_path IS NULL OR place_path <> expected_path)
UNION ALL
SELECT place_id, 'bad_depth' FROM compared
WHERE linked AND (place_depth IS NULL OR place_depth <> expected_depth)
"""

# Recursively traverse parent links from each place, producing one row per step.
_ANCESTORS_CTE = """
WITH RECURSIVE walks AS (
    SELECT place_id, place_id AS ancestor_id, parent_id AS next_id, 0 AS distance,
           [place_id] AS visited, '' AS path
    FROM places
    UNION ALL
    SELECT w.place_id, p.place_id, p.parent_id, w.distance + 1,
           list_append(w.visited, p.place_id), '/' || p.place_id || w.path
    FROM walks w JOIN places p ON p.place_id = w.next_id
    WHERE NOT list_contains(w.visited, p.place_id)
)
"""

PLACE_ANCESTOR_CLOSURE = (
    f"{_ANCESTORS_CTE} SELECT place_id, ancestor_id, distance FROM walks"
)

REBUILD_PLACE_PATHS = f"""
{_ANCESTORS_CTE}, ends AS (
    SELECT * FROM walks w WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.place_id = w.next_id)
)
SELECT place_id,
       CASE WHEN ancestor_id IS NULL THEN 'cyclic'
            WHEN coalesce(next_id, -1) = -1 THEN 'rooted' ELSE 'orphaned' END AS status,
       ancestor_id AS top_id, path AS new_path, distance AS new_depth
FROM places LEFT JOIN ends USING (place_id)
"""

FIND_PARENT_CYCLES = f"""
{_ANCESTORS_CTE}
SELECT place_id, list_min(visited) AS cycle_id, distance + 1 AS cycle_length
FROM walks WHERE next_id = place_id
"""

SUBTREE_COST_ROLLUP = f"""
{_ANCESTORS_CTE}, own AS (
    SELECT place_id, count(*) AS n_postings, sum({COST}) AS cost
    FROM (SELECT DISTINCT ON (posting_id) * FROM postings) GROUP BY place_id
)
SELECT ancestor_id AS place_id, count(*) AS n_places,
       coalesce(sum(n_postings), 0)::BIGINT AS n_postings, coalesce(sum(cost), 0) AS total_cost
FROM walks LEFT JOIN own USING (place_id)
GROUP BY ancestor_id
"""

# All (place, ancestor) pairs after breaking each cycle at its smallest id.
_ACYCLIC_ANCESTORS_CTE = f"""
{_ANCESTORS_CTE}, tops AS (
    SELECT place_id FROM walks WHERE next_id = place_id AND place_id = list_min(visited)
), opened AS (
    SELECT * FROM walks w WHERE NOT EXISTS (
        SELECT 1 FROM tops t WHERE list_contains(w.visited[:w.distance], t.place_id)
    )
)
"""

PLACE_NESTED_SETS = f"""
{_ACYCLIC_ANCESTORS_CTE}, numbered AS (
    SELECT place_id, arg_max(ancestor_id, distance) AS top_id,
           row_number() OVER (ORDER BY list(ancestor_id ORDER BY distance DESC)) - 1 AS first_number
    FROM opened GROUP BY place_id
)
SELECT n.*, first_number + count(*) - 1 AS last_number
FROM numbered n JOIN opened o ON o.ancestor_id = n.place_id
GROUP BY n.place_id, top_id, first_number
"""

ACCOUNT_COMMON_PLACES = f"""
{_ACYCLIC_ANCESTORS_CTE}, visits AS (
    SELECT acc, place_id, count(*) OVER (PARTITION BY acc) AS n_places
    FROM (SELECT DISTINCT acc, place_id FROM postings JOIN places USING (place_id))
), above AS (
    SELECT acc, n_places, ancestor_id, min(distance) AS distance, count(*) = n_places AS covers
    FROM visits JOIN opened USING (place_id) GROUP BY acc, n_places, ancestor_id
)
SELECT acc, n_places, arg_min(ancestor_id, distance) FILTER (covers) AS ancestor_id,
       (nullif(count(*) FILTER (covers), 0) - 1)::INTEGER AS ancestor_depth
FROM above GROUP BY acc, n_places
"""

REATTACH_ORPHAN_PLACES = f"""
SELECT place_id, parent_id AS lost_parent_id,
       arg_max(ancestor_id, ancestor_level)
           FILTER (ancestor_id <> place_id AND ancestor_id IN (SELECT place_id FROM places))
           AS new_parent_id
FROM places LEFT JOIN ({ANCESTORS_FROM_PATHS}) USING (place_id)
WHERE parent_id <> -1 AND parent_id NOT IN (SELECT place_id FROM places)
GROUP BY place_id, parent_id
"""
