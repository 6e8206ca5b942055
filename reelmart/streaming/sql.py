"""DuckDB batch queries that compute each streaming job's final table from the complete feeds."""

from reelmart.models.sql import (
    MODELS,
    SHARE_METRICS,
    TITLE_VERSIONS,
    TODAY,
    clean_list_sql,
    parts,
    upper,
    whole,
)
from reelmart.sources.sql import PARSED_FILES

STREAM_FILE_INGEST = f"""
WITH {PARSED_FILES},
counts AS (
    SELECT file_id, count(*) AS n, count(DISTINCT id) AS ids
    FROM (SELECT file_id, id FROM title_rows UNION ALL SELECT file_id, id FROM credit_rows) GROUP BY file_id
)
SELECT file_id, source_name, CASE WHEN file_id IN (FROM rejected) THEN 'rejected' ELSE 'loaded' END AS status,
    coalesce(n, 0) AS rows_loaded, coalesce(ids, 0) AS distinct_ids
FROM files LEFT JOIN counts USING (file_id)
"""

_CONVERTIBLE = " AND ".join(
    f"(coalesce(trim({column}, ' '), '') = '' OR {whole(column)} IS NOT NULL)"
    for column in ("release_year", "runtime", "seasons")
)

STREAM_STAGE_TITLES = f"""
SELECT row_id, id, title, type, description, {whole("release_year")} AS release_year,
    nullif(trim(age_certification, ' '), '') AS age_certification, {whole("runtime")} AS runtime_minutes,
    {clean_list_sql("genres")} AS genres, {clean_list_sql("production_countries")} AS production_countries,
    {whole("seasons")} AS seasons, loaded_at
FROM title_feed WHERE id IS NOT NULL AND title IS NOT NULL AND {_CONVERTIBLE}
"""

STREAM_CREDITS_DEDUP = f"""
SELECT id, {upper("name")} AS name, role, character, min(loaded_at) AS first_loaded_at
FROM (SELECT *, false AS exported FROM credit_feed UNION ALL BY NAME SELECT *, true AS exported FROM credits_raw)
WHERE id IS NOT NULL AND name IS NOT NULL AND role IN ('ACTOR', 'DIRECTOR')
GROUP BY ALL HAVING NOT bool_or(exported)
"""

STREAM_POPULARITY_UPSERT = f"""
WITH {TITLE_VERSIONS}
SELECT * EXCLUDE (age_certification, loaded_at) FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
"""

STREAM_CONTENT_TYPE_SHARE = f"""
SELECT genre, {SHARE_METRICS}
FROM (SELECT type, unnest({parts("genres")}) AS genre FROM ({STREAM_POPULARITY_UPSERT}) WHERE type IS NOT NULL)
GROUP BY genre
"""

STREAM_ACTOR_GENRE_COUNTS = f"""
WITH titles AS (SELECT {TODAY} AS run_at, * FROM titles_raw),
credits AS (SELECT {TODAY} AS run_at, * FROM credit_feed),
{MODELS}
SELECT * EXCLUDE run_at FROM actors
"""

STREAM_TITLE_CREDIT_WAIT = """
SELECT id, t.first AS title_loaded_at, c.first AS credit_loaded_at, coalesce(c.n, 0) AS credit_rows,
    CASE WHEN t.first IS NULL THEN 'no_title' WHEN c.first IS NULL THEN 'no_credits'
        WHEN abs(epoch_us(t.first) - epoch_us(c.first)) <= 6 * 3600e6 THEN 'in_time'
        WHEN c.first > t.first THEN 'credits_late' ELSE 'title_late' END AS status
FROM (SELECT id, min(loaded_at) AS first FROM title_feed GROUP BY id) t
FULL JOIN (SELECT id, min(loaded_at) AS first, count(*) AS n FROM credit_feed GROUP BY id) c USING (id)
WHERE id IS NOT NULL
"""

STREAM_QUALITY_WINDOWS = """
SELECT to_timestamp(floor(epoch_us(coalesce(exported_at, loaded_at)) / 3600e6) * 3600) AS window_start,
    count(*) AS row_count, count(*) - count(id) AS null_ids, count(*) - count(name) AS null_names,
    count(*) - count(role) AS null_roles, count(*) FILTER (role NOT IN ('ACTOR', 'DIRECTOR')) AS unlisted_roles,
    count(*) FILTER (id IS NULL OR name IS NULL OR role IS NULL OR role NOT IN ('ACTOR', 'DIRECTOR')) AS bad_rows,
    CASE WHEN bad_rows > 0 THEN 'fail' ELSE 'pass' END AS status
FROM credit_feed GROUP BY window_start
"""

STREAM_FRESHNESS_GAPS = """
WITH loads AS (
    SELECT 'title_feed' AS table_name, loaded_at, count(*) AS n FROM title_feed GROUP BY loaded_at
    UNION ALL SELECT 'credit_feed', loaded_at, count(*) FROM credit_feed GROUP BY loaded_at
)
SELECT table_name, lag(loaded_at) OVER (PARTITION BY table_name ORDER BY loaded_at) AS last_loaded_at,
    loaded_at AS next_loaded_at, (epoch_us(next_loaded_at) - epoch_us(last_loaded_at)) / 3600e6 AS gap_hours,
    CASE WHEN gap_hours > 49 THEN 'error' ELSE 'warn' END AS status, n AS backlog_rows
FROM loads QUALIFY gap_hours > 25
"""
