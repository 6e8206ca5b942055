"""DuckDB reference queries for the merge, refresh, diff and history jobs."""

from reelmart.models.sql import (
    BOTH_DAYS_MODELS,
    PERCENTAGES,
    SHARE_METRICS,
    TITLE_TEXT_COLUMNS,
    TITLE_VERSIONS,
    TODAY,
    YESTERDAY,
    clean_list_sql,
    parts,
    upper,
)
from reelmart.plans.sql import LOADED_MODELS
from reelmart.schemas import TITLE_COLUMNS

_MERGE_SOURCES = f"""{BOTH_DAYS_MODELS},
mergeable AS (FROM popularity QUALIFY count(*) OVER (PARTITION BY run_at, id) = 1)"""


def _build_merge_sql(source: str, key: str) -> str:
    return f"""
SELECT * EXCLUDE run_at, run_at AS updated_at FROM {source}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_at DESC) = 1
"""


POPULARITY_FACT_MERGE = f"WITH {_MERGE_SOURCES} {_build_merge_sql('mergeable', 'id')}"

ACTORS_DOMINATING_FACT_MERGE = (
    f"WITH {_MERGE_SOURCES} {_build_merge_sql('actors', 'genre, actor_name')}"
)

CONTENT_TYPE_SHARE_FACT_MERGE = (
    f"WITH {_MERGE_SOURCES} {_build_merge_sql('shares', 'genre')}"
)

POPULARITY_CHANGED_MERGE = f"""
WITH {_MERGE_SOURCES},
first_seen AS (SELECT * EXCLUDE run_at, min(run_at) AS run_at FROM mergeable GROUP BY ALL)
{_build_merge_sql("first_seen", "id")}"""

FACT_LAYER_MERGE = f"WITH {_MERGE_SOURCES}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, stored AS rows_before, keys - offered AS rejected_keys, offered - found AS inserted,
    found AS updated, found - equal AS changed, stored - found AS untouched, stored + offered - found AS rows_after
FROM (
    WITH target AS (SELECT * EXCLUDE run_at FROM {source} WHERE run_at = {YESTERDAY}),
    incoming AS (SELECT * EXCLUDE run_at FROM {source} WHERE run_at = {TODAY})
    SELECT (SELECT count(*) FROM target) AS stored, (SELECT count(*) FROM incoming) AS offered,
        (SELECT count(DISTINCT ({key})) FROM {model} WHERE run_at = {TODAY}) AS keys,
        (SELECT count(*) FROM target JOIN incoming USING ({key})) AS found,
        (SELECT count(*) FROM (FROM target INTERSECT FROM incoming)) AS equal
)"""
    for table, model, source, key in [
        ("popularity_fact", "popularity", "mergeable", "id"),
        ("actors_dominating_fact", "actors", "actors", "genre, actor_name"),
        ("content_type_share_fact", "shares", "shares", "genre"),
    ]
)

ACTORS_RECENT_MERGE = f"""
WITH {BOTH_DAYS_MODELS},
dated AS (
    SELECT genre, {upper("name")} AS actor_name, max(loaded_at) AS loaded_at
    FROM genre_parts JOIN credits USING (run_at, id) WHERE run_at = {YESTERDAY} AND role = 'ACTOR' GROUP BY ALL
),
stored AS (FROM actors JOIN dated USING (genre, actor_name) WHERE run_at = {YESTERDAY})
SELECT s.genre, s.actor_name, coalesce(n.total_performances, s.total_performances) AS total_performances,
    coalesce(n.run_at, s.loaded_at) AS updated_at
FROM stored s LEFT JOIN (FROM actors WHERE run_at = {TODAY}) n
    ON s.genre = n.genre AND s.actor_name = n.actor_name AND s.loaded_at > n.run_at - INTERVAL 24 HOUR
"""

MERGE_KEY_GUARD = f"""
SELECT id, count(*) AS raw_rows, count(*) * count(title) AS source_rows, count(DISTINCT ({TITLE_TEXT_COLUMNS})) AS versions,
    id IN (SELECT id FROM titles_prior GROUP BY id HAVING count(id) = 1 AND count(title) = 1) AS in_target
FROM titles_raw WHERE id IS NOT NULL GROUP BY id HAVING source_rows > 1
"""

POPULARITY_WATERMARK_MERGE = f"""
WITH {TITLE_VERSIONS}
SELECT id, title, type, genres, imdb_score, tmdb_popularity, row_id,
    to_timestamp(ceil(epoch_us(loaded_at) / 86400e6) * 86400) AS updated_at
FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, row_id DESC) = 1
"""

SHARE_WATERMARK_MERGE = f"""
SELECT genre, {SHARE_METRICS}, to_timestamp(ceil(epoch_us(max(loaded_at)) / 86400e6) * 86400) AS updated_at
FROM (SELECT *, unnest({parts("genres")}) AS genre FROM (FROM titles_raw UNION ALL BY NAME FROM title_feed))
WHERE id IS NOT NULL AND title IS NOT NULL AND type IS NOT NULL
GROUP BY genre
"""


def _build_refresh_sql(fact: str, key: str, source: str, source_key: str) -> str:
    return f"""
WITH {BOTH_DAYS_MODELS},
affected AS (
    SELECT DISTINCT {key}, {TODAY} AS refreshed_at FROM {source} GROUP BY {key}, {source_key}
    HAVING count(*) FILTER (run_at = {YESTERDAY}) <> count(*) FILTER (run_at = {TODAY})
)
SELECT {fact}.* EXCLUDE run_at, coalesce(refreshed_at, {YESTERDAY}) AS updated_at
FROM {fact} LEFT JOIN affected USING ({key}) WHERE run_at = {TODAY}
"""


SHARE_AFFECTED_REFRESH = _build_refresh_sql(
    "shares", "genre", "(FROM genre_parts WHERE type IS NOT NULL)", "id, type"
)

ACTORS_AFFECTED_REFRESH = _build_refresh_sql(
    "actors", "genre, actor_name", "performances", "id"
)

STALE_FACT_ROWS = f"""
WITH {BOTH_DAYS_MODELS}
SELECT 'popularity_fact' AS table_name, id AS fact_key, count(*) AS stale_count
FROM popularity GROUP BY id HAVING max(run_at) = {YESTERDAY} AND count(*) = 1
UNION ALL
SELECT 'actors_dominating_fact', genre || '|' || actor_name, max(total_performances)
FROM actors GROUP BY genre, actor_name HAVING max(run_at) = {YESTERDAY}
UNION ALL
SELECT 'content_type_share_fact', genre, max(total_content) FROM shares GROUP BY genre HAVING max(run_at) = {YESTERDAY}
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.v.{column} IS DISTINCT FROM n.v.{column} THEN '{column}' END"
    for column in TITLE_COLUMNS
)

TITLES_SNAPSHOT_DIFF = f"""
WITH
o AS (SELECT id, count(*) AS k, any_value(v) AS v FROM (SELECT DISTINCT {TITLE_TEXT_COLUMNS} FROM titles_prior) v GROUP BY id),
n AS (SELECT id, count(*) AS k, any_value(v) AS v FROM (SELECT DISTINCT {TITLE_TEXT_COLUMNS} FROM titles_raw) v GROUP BY id),
compared AS (
    SELECT id, coalesce(o.k, 0) AS old_versions, coalesce(n.k, 0) AS new_versions,
        concat_ws(',', {_CHANGED_COLUMNS}) AS differing
    FROM o FULL JOIN n USING (id) WHERE id IS NOT NULL
)
SELECT id,
    CASE WHEN old_versions = 0 THEN 'inserted' WHEN new_versions = 0 THEN 'deleted'
        WHEN old_versions > 1 OR new_versions > 1 THEN 'conflict'
        WHEN differing = '' THEN 'same' ELSE 'updated' END AS change_kind,
    CASE WHEN change_kind = 'updated' THEN differing END AS changed_columns, old_versions, new_versions
FROM compared
"""

CREDITS_SNAPSHOT_DIFF = f"""
WITH {BOTH_DAYS_MODELS}
SELECT id, name, role, character, CASE WHEN max(run_at) = {TODAY} THEN 'added' ELSE 'removed' END AS change_kind
FROM staged_credits GROUP BY id, name, role, character HAVING count(*) = 1
"""

_PERIODS = """
counted AS (
    SELECT *, (title, type, genres, age_certification) AS state FROM dated WHERE exported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, exported_at ORDER BY row_id DESC, title DESC, type DESC, genres DESC, age_certification DESC
    ) = 1
),
starts AS (FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY exported_at))
SELECT id, (row_number() OVER timeline)::INTEGER AS version_no, title, type, genres, age_certification,
    exported_at AS valid_from, lead(exported_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY id ORDER BY exported_at)
"""

TITLE_HISTORY = f"WITH {TITLE_VERSIONS}, dated AS (FROM versions), {_PERIODS}"

_BEGINNING_OF_TIME = "TIMESTAMPTZ '1900-01-02 00:00:00+00'"
_CATALOGUE_PERIODS = f"""
WITH {TITLE_VERSIONS},
dated AS (
    SELECT id, title, type, genres, age_certification, row_id, coalesce(exported_at, loaded_at) AS exported_at
    FROM versions
    UNION ALL SELECT id, title, type, {clean_list_sql("genres")}, nullif(trim(age_certification, ' '), ''), NULL, {_BEGINNING_OF_TIME}
    FROM titles_raw WHERE id IS NOT NULL AND title IS NOT NULL
), {_PERIODS}"""

GENRE_SHARE_HISTORY = f"""
WITH listed AS (
    SELECT type, unnest({parts("genres")}) AS genre,
        make_timestamp(epoch_us(greatest(valid_from, (SELECT min(loaded_at) FROM titles_raw))))::DATE AS first_day,
        CASE WHEN valid_to IS NOT NULL THEN greatest(make_timestamp(epoch_us(valid_to))::DATE,
            (SELECT make_timestamp(epoch_us(min(loaded_at)))::DATE FROM titles_raw)) END AS end_day
    FROM ({_CATALOGUE_PERIODS}) WHERE type IS NOT NULL
),
days AS (SELECT DISTINCT genre, unnest([first_day, coalesce(end_day, first_day)]) AS as_of_date FROM listed),
totals AS (
    SELECT days.genre, as_of_date, count(*) FILTER (type = 'MOVIE') AS total_movies,
        count(*) FILTER (type = 'SHOW') AS total_shows, count(type) AS total_content
    FROM days LEFT JOIN listed
        ON days.genre = listed.genre AND first_day <= as_of_date AND (end_day IS NULL OR as_of_date < end_day)
    GROUP BY ALL
)
SELECT *, {PERCENTAGES} FROM totals
QUALIFY [total_movies, total_shows, total_content]
    <> lag([total_movies, total_shows, total_content], 1, [0, 0, 0]) OVER (PARTITION BY genre ORDER BY as_of_date)
"""

CREDITS_AS_OF = f"""
WITH first_sent AS (
    SELECT id, {upper("name")} AS name, role, character, min(coalesce(exported_at, loaded_at)) AS credited_at
    FROM credit_feed
    WHERE id IS NOT NULL AND name IS NOT NULL AND role IN ('ACTOR', 'DIRECTOR')
    GROUP BY ALL
)
SELECT first_sent.*, version_no, title, type, genres, age_certification, nullif(valid_from, {_BEGINNING_OF_TIME}) AS valid_from
FROM first_sent LEFT JOIN ({_CATALOGUE_PERIODS}) periods
    ON first_sent.id = periods.id AND valid_from <= credited_at AND (valid_to IS NULL OR credited_at < valid_to)
"""

LATE_ROWS_REPORT = """
WITH feeds AS (
    SELECT 'title_feed' AS table_name, id, exported_at, loaded_at FROM title_feed
    UNION ALL SELECT 'credit_feed', id, exported_at, loaded_at FROM credit_feed
),
timed AS (
    SELECT table_name, make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        (epoch_us(loaded_at) - epoch_us(exported_at)) / 3600e6 AS hours,
        EXISTS (
            FROM feeds other WHERE other.table_name = own.table_name AND other.id = own.id
                AND other.exported_at > own.exported_at AND other.loaded_at < own.loaded_at
        ) AS overtaken
    FROM feeds own
)
SELECT table_name, load_date, count(*) AS row_count, count(*) - count(hours) AS undated_rows,
    count(*) FILTER (hours > 6) AS late_rows, avg(hours) AS mean_lag_hours, max(hours) AS max_lag_hours,
    count(*) FILTER (overtaken) AS overtaken_rows
FROM timed GROUP BY ALL
"""

TITLE_AVAILABILITY = f"""
WITH {LOADED_MODELS},
exports AS (
    SELECT run_date, run_at, row_number() OVER in_order AS number, lead(run_date) OVER in_order AS next_date
    FROM loads WHERE load_outcome = 'loaded' WINDOW in_order AS (ORDER BY run_date)
),
listed AS (
    SELECT *, number - row_number() OVER (PARTITION BY id ORDER BY number) AS missed
    FROM (SELECT run_at, id, min(title) AS title FROM details GROUP BY ALL) JOIN exports USING (run_at)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY missed))::INTEGER AS spell_no, arg_max(title, number) AS title,
    min(run_date) AS first_listed, max(run_date) AS last_listed, count(*) AS exports,
    arg_max_null(next_date, number) AS removed_on
FROM listed GROUP BY id, missed
"""
