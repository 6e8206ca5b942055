"""Reference DuckDB SQL for the network jobs, using brute-force search over all pairs and paths."""

from reelmart.models.sql import VIEWS, number, upper


def _overlap_sql(
    left_table: str, right_table: str, group_key: str, join_key: str, operator: str
) -> str:
    return f"""
    SELECT x.{group_key} AS a, y.{group_key} AS b, x.size AS size_a, y.size AS size_b, count(*) AS shared
    FROM (SELECT *, count(*) OVER (PARTITION BY {group_key}) AS size FROM {left_table}) x
    JOIN (SELECT *, count(*) OVER (PARTITION BY {group_key}) AS size FROM {right_table}) y USING ({join_key})
    WHERE x.{group_key} {operator} y.{group_key} GROUP BY ALL HAVING count(*) >= 2"""


COSTAR_PAIRS = f"""
WITH {VIEWS}
SELECT a AS actor_a, b AS actor_b, shared AS shared_titles, shared / (size_a + size_b - shared) AS overlap
FROM ({_overlap_sql("acting", "acting", "name", "id", "<")})
"""

ACTOR_DIRECTOR_PAIRS = f"""
WITH {VIEWS}
SELECT a AS director_name, b AS actor_name, shared AS shared_titles, size_a AS director_titles,
    shared / size_a AS director_share
FROM ({_overlap_sql("directing", "acting", "name", "id", "<>")})
"""

SIMILAR_CAST_TITLES = f"""
WITH {VIEWS}
SELECT a AS id_a, b AS id_b, shared AS shared_actors, shared / (size_a + size_b - shared) AS similarity
FROM ({_overlap_sql("acting", "acting", "id", "name", "<")}) WHERE similarity >= 0.5
"""

NAME_SPELLING_VARIANTS = f"""
WITH {VIEWS},
spellings AS (SELECT name, count(DISTINCT id) AS titles, list(DISTINCT person_id) AS numbers FROM people GROUP BY name),
cuts AS (SELECT name, unnest(range(length(name) + 1)) AS cut FROM spellings),
patterns AS (
    SELECT name, left(name, cut) AS head, substring(name, cut + 1) AS tail FROM cuts
    UNION ALL SELECT name, left(name, cut), substring(name, cut + 2) FROM cuts WHERE cut < length(name)
),
pairs AS (
    SELECT DISTINCT x.name AS name_a, y.name AS name_b
    FROM patterns x JOIN patterns y USING (head, tail) WHERE x.name < y.name
)
SELECT name_a, name_b, a.titles AS titles_a, b.titles AS titles_b, list_has_any(a.numbers, b.numbers) AS same_person
FROM pairs JOIN spellings a ON a.name = name_a JOIN spellings b ON b.name = name_b
"""

# Requires ``links (node, hub)``; propagates the minimum node label until convergence.
_CONNECTED_COMPONENTS_CTE = """
labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT links.node, min(hubs.label)
    FROM (SELECT hub, min(label) AS label FROM labels JOIN links USING (node) GROUP BY hub) hubs
    JOIN links USING (hub) JOIN recurring.labels known ON known.node = links.node
    WHERE hubs.label < known.label GROUP BY links.node
)"""

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {VIEWS},
links AS (SELECT DISTINCT name AS node, id AS hub FROM people),
{_CONNECTED_COMPONENTS_CTE},
totals AS (
    SELECT label, count(DISTINCT node) AS component_people, count(DISTINCT hub) AS component_titles
    FROM labels JOIN links USING (node) GROUP BY label
)
SELECT node AS person_name, label AS component, component_people, component_titles FROM labels JOIN totals USING (label)
"""

DUPLICATE_TITLE_CLUSTERS = f"""
WITH RECURSIVE marks AS (
    SELECT id, trim(imdb_id, ' ') AS site, {upper("title")} AS title, type, {number("release_year")} + 0 AS year
    FROM titles_raw WHERE id IS NOT NULL
),
links AS (
    SELECT id AS node, ['id', id] AS hub FROM marks
    UNION ALL SELECT id, ['site', site] FROM marks WHERE site <> ''
    UNION ALL SELECT id, [title, type, year::VARCHAR] FROM marks
    WHERE title <> '' AND type IS NOT NULL AND year IS NOT NULL
),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
"""

ACTOR_INFLUENCE_RANK = f"""
WITH RECURSIVE {VIEWS},
iterations (done, name, titles, score) AS (
    SELECT 0, name, count(*), 1::DOUBLE FROM acting GROUP BY name
    UNION ALL
    SELECT done + 1, name, titles, 0.15 + 0.85 * sum(received)
    FROM (SELECT *, avg(score / titles) OVER (PARTITION BY id) AS received FROM iterations JOIN acting USING (name))
    WHERE done < 20 GROUP BY done, name, titles
)
SELECT name AS actor_name, titles, score AS influence FROM iterations WHERE done = 20
"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {VIEWS},
busiest AS (SELECT name FROM acting GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
reached (name, steps) USING KEY (name) AS (
    SELECT name, 0 FROM busiest
    UNION ALL
    SELECT DISTINCT name, steps + 1
    FROM (SELECT DISTINCT id, steps FROM reached JOIN acting USING (name)) JOIN acting USING (id)
    WHERE name NOT IN (SELECT name FROM recurring.reached)
)
SELECT name AS actor_name, (FROM busiest) AS origin, steps AS separation
FROM (SELECT DISTINCT name FROM acting) LEFT JOIN reached USING (name)
"""

COLLABORATION_COMMUNITIES = f"""
WITH RECURSIVE {VIEWS},
links AS (SELECT DISTINCT name, id FROM people),
iterations (done, name, label) AS (
    SELECT DISTINCT 0, name, name FROM links
    UNION ALL
    SELECT done + 1, name, label
    FROM (
        SELECT done, id, label FROM iterations JOIN links USING (name) GROUP BY done, id, label
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, label) = 1
    ) JOIN links USING (id)
    WHERE done < 10 GROUP BY done, name, label
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, label) = 1
)
SELECT name AS person_name, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM iterations WHERE done = 10
"""
