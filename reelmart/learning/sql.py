"""DuckDB SQL for the genre association rules, the only ML output that plain SQL can reproduce exactly."""

from reelmart.models.sql import VIEWS

GENRE_ASSOCIATION_RULES = f"""
WITH RECURSIVE {VIEWS},
items AS (SELECT DISTINCT id, genre FROM listed),
baskets AS (SELECT count(DISTINCT id) FROM items),
subsets (id, chosen) AS (
    SELECT id, [genre] FROM items
    UNION ALL
    SELECT id, list_append(chosen, genre)
    FROM (FROM subsets QUALIFY 200 * count(*) OVER (PARTITION BY chosen) >= (FROM baskets)) JOIN items USING (id)
    WHERE genre > chosen[-1]
),
frequent AS (SELECT chosen, count(*) AS n FROM subsets GROUP BY chosen HAVING 200 * n >= (FROM baskets)),
rules AS (
    SELECT [genre FOR genre IN chosen IF genre <> consequent] AS given, consequent, n AS titles
    FROM (SELECT *, unnest(chosen) AS consequent FROM frequent)
)
SELECT array_to_string(given, ',') AS antecedent, consequent, titles, titles / premise.n AS confidence,
    titles / premise.n / (conclusion.n / (FROM baskets)) AS lift
FROM rules JOIN frequent premise ON premise.chosen = given JOIN frequent conclusion ON conclusion.chosen = [consequent]
WHERE 2 * titles >= premise.n
"""
