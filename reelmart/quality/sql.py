"""DuckDB reference queries for the data quality jobs."""

from reelmart.models.sql import (
    TODAYS_MODELS,
    VIEWS,
    entries,
    is_number,
    null_if_out_of_range,
    number,
    parts,
    whole,
)
from reelmart.schemas import CREDIT_COLUMNS, TITLE_COLUMNS
from reelmart.sources.sql import PARSED_FILES

_RELATIONS = {
    "titles_raw": "titles",
    "credits_raw": "credits",
    "show_details_stage": "details",
    "credits_stage": "staged_credits",
    "scores_votes_stage": "scores",
    "popularity_fact": "stored_popularity",
    "actors_dominating_fact": "stored_actors",
    "content_type_share_fact": "stored_shares",
}

# The test definitions are deliberately duplicated here to catch mistakes in their declarations.
_NOT_NULL = {
    "titles_raw": ["id", "title", "type", "release_year"],
    "credits_raw": ["id", "name", "role"],
    "show_details_stage": ["id", "title", "type", "release_year"],
    "credits_stage": ["id", "name", "role"],
    "scores_votes_stage": ["id"],
    "popularity_fact": ["id", "title", "type"],
    "actors_dominating_fact": ["genre", "actor_name", "total_performances"],
    "content_type_share_fact": ["genre", "total_content"],
}
_UNIQUE = [
    ("titles_raw", "id"),
    ("show_details_stage", "id"),
    ("scores_votes_stage", "id"),
    ("popularity_fact", "id"),
    ("content_type_share_fact", "genre"),
]
_ACCEPTED_VALUES = [
    ("titles_raw", "type", "'MOVIE', 'SHOW'"),
    ("show_details_stage", "type", "'MOVIE', 'SHOW'"),
    ("popularity_fact", "type", "'MOVIE', 'SHOW'"),
    ("credits_raw", "role", "'ACTOR', 'DIRECTOR'"),
    ("credits_stage", "role", "'ACTOR', 'DIRECTOR'"),
]
_ACCEPTED_RANGES = [
    ("show_details_stage", "release_year", "BETWEEN 1900 AND 2030"),
    ("popularity_fact", "imdb_score", "BETWEEN 0 AND 10"),
    ("popularity_fact", "tmdb_score", "BETWEEN 0 AND 10"),
    ("actors_dominating_fact", "total_performances", ">= 1"),
    ("content_type_share_fact", "total_content", ">= 1"),
    ("content_type_share_fact", "movie_pct", "BETWEEN 0 AND 100"),
    ("content_type_share_fact", "show_pct", "BETWEEN 0 AND 100"),
]


def _build_failure_queries() -> dict[str, str]:
    """Map each test (table, column and kind as SQL literals) to the query fragment that selects its failures."""
    queries = {}

    def add_failing_rows_query(
        table: str, column: str, kind: str, value: str, condition: str
    ) -> None:
        title_id = "id" if "id" in _NOT_NULL[table] else "NULL"
        query = (
            f"{title_id}, NULL, {value}, 1 FROM {_RELATIONS[table]} WHERE {condition}"
        )
        queries[f"'{table}', '{column}', '{kind}'"] = query

    def add_failing_values_query(
        table: str, column: str, kind: str, condition: str
    ) -> None:
        query = f"NULL, {column}, NULL, count(*) FROM {_RELATIONS[table]} GROUP BY run_at, {column} HAVING {condition}"
        queries[f"'{table}', '{column}', '{kind}'"] = query

    for table, columns in _NOT_NULL.items():
        for column in columns:
            add_failing_rows_query(
                table, column, "not_null", "NULL", f"{column} IS NULL"
            )
    for table, column in _UNIQUE:
        add_failing_values_query(table, column, "unique", f"count({column}) > 1")
    for table, column, values in _ACCEPTED_VALUES:
        add_failing_values_query(
            table, column, "accepted_values", f"{column} NOT IN ({values})"
        )
    for table, column, bounds in _ACCEPTED_RANGES:
        add_failing_rows_query(
            table,
            column,
            "accepted_range",
            f"{column}::DOUBLE",
            f"NOT {column} {bounds}",
        )
    return queries


_FAILURES = " UNION ALL ".join(
    f"SELECT run_at, {test}, {query}"
    for test, query in _build_failure_queries().items()
)
_TESTS = ", ".join(f"({test})" for test in _build_failure_queries())
_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT run_at, '{table}', (SELECT count(*) FROM {relation} t WHERE t.run_at = runs.run_at) FROM runs"
    for table, relation in _RELATIONS.items()
)

# The enclosing query must define the models, ``runs``, and the fact tables as stored after each run.
TEST_RESULTS = f"""
failing (run_at, table_name, column_name, test_name, title_id, text_value, number_value, n_records) AS ({_FAILURES}),
declared (table_name, column_name, test_name) AS (VALUES {_TESTS}),
results AS (
    SELECT run_at, table_name, column_name, test_name,
        CASE WHEN table_name = 'titles_raw' AND column_name = 'title' THEN 'warn' ELSE 'error' END AS severity,
        count(n_records) AS failures,
        CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
    FROM (SELECT *, unnest((SELECT list(run_at) FROM runs)) AS run_at FROM declared)
    LEFT JOIN failing USING (run_at, table_name, column_name, test_name)
    GROUP BY run_at, table_name, column_name, test_name
),
sizes (run_at, table_name, row_count) AS ({_ROW_COUNTS})"""

SOURCE_FRESHNESS = """
WITH newest AS (
    SELECT 'titles_raw' AS table_name, max(loaded_at) AS newest_loaded_at FROM titles_raw
    UNION ALL SELECT 'credits_raw', max(loaded_at) FROM credits_raw
),
checks AS (
    SELECT *, unnest(['2024-01-02 05:00:00+00', '2024-01-03 05:30:00+00', '2024-01-04 05:30:00+00'])::TIMESTAMPTZ
        AS checked_at
    FROM newest
)
SELECT table_name, checked_at, newest_loaded_at,
    (epoch_us(checked_at) - epoch_us(newest_loaded_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 49 THEN 'error' WHEN age_hours > 25 THEN 'warn' ELSE 'pass' END AS status
FROM checks
"""

_TITLE_REASONS = """concat_ws(',',
        CASE WHEN id IS NULL THEN 'id_null' END,
        CASE WHEN count(id) OVER (PARTITION BY id) > 1 THEN 'id_repeated' END,
        CASE WHEN type IS NULL THEN 'type_null' END,
        CASE WHEN type NOT IN ('MOVIE', 'SHOW') THEN 'type_unlisted' END,
        CASE WHEN release_year IS NULL THEN 'release_year_null' END)"""

BAD_ROW_IMPACT = f"""
WITH {TODAYS_MODELS},
marked AS (SELECT id, title, type, genres, {_TITLE_REASONS} AS broken FROM titles_raw),
listed AS (SELECT *, unnest({parts("genres")}) AS genre FROM marked WHERE id IS NOT NULL AND title IS NOT NULL),
counted (table_name, id, genre, actor_name, title_id, broken) AS (
    SELECT 'popularity_fact', id, NULL, NULL, id, other.broken
    FROM marked own JOIN marked other USING (id) WHERE own.title IS NOT NULL
    UNION ALL SELECT 'actors_dominating_fact', NULL, genre, name, id, broken
    FROM listed JOIN staged_credits USING (id) WHERE role = 'ACTOR'
    UNION ALL SELECT 'content_type_share_fact', NULL, genre, NULL, id, broken FROM listed WHERE type IS NOT NULL
)
SELECT * EXCLUDE seen, array_to_string([
    reason FOR reason IN ['id_repeated', 'type_null', 'type_unlisted', 'release_year_null'] IF contains(seen, reason)
], ',') AS reasons
FROM (
    SELECT table_name, id, genre, actor_name, count(*) AS total_count, count(*) FILTER (broken = '') AS clean_count,
        count(DISTINCT title_id) FILTER (broken <> '') AS faulty_titles, string_agg(DISTINCT broken) AS seen
    FROM counted GROUP BY ALL
) WHERE clean_count < total_count
"""

QUARANTINE_BAD_ROWS = f"""
SELECT * FROM (
    SELECT 'titles_raw' AS table_name, id, title AS label, type AS kind, {_TITLE_REASONS} AS reasons
    FROM titles_raw
    UNION ALL
    SELECT 'credits_raw', id, name, role, concat_ws(',',
        CASE WHEN id IS NULL THEN 'id_null' END,
        CASE WHEN name IS NULL THEN 'name_null' END,
        CASE WHEN role IS NULL THEN 'role_null' END,
        CASE WHEN role NOT IN ('ACTOR', 'DIRECTOR') THEN 'role_unlisted' END)
    FROM credits_raw
) WHERE reasons <> ''
"""

DELIVERY_AUDIT = f"""
WITH {PARSED_FILES},
headers AS (
    SELECT *, CASE source_name WHEN 'titles' THEN {list(TITLE_COLUMNS)} ELSE {list(CREDIT_COLUMNS)} END AS expected
    FROM files
)
SELECT file_id, epoch_us(arrived_at) > epoch_us(run_date + INTERVAL 6 HOUR) AS late,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(headers.names, n)]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_sort(list_distinct([n FOR n IN headers.names IF NOT list_contains(expected, n)])), ','), '')
        AS extra_columns,
    count(kind) AS record_count,
    count(*) FILTER (kind = 'blank') AS blank_records, count(*) FILTER (kind = 'unclosed') AS unclosed_records,
    count(*) FILTER (kind = 'short') AS short_records, count(*) FILTER (kind = 'long') AS long_records,
    count(*) FILTER (kind = 'good') AS good_records
FROM headers LEFT JOIN records USING (file_id)
GROUP BY ALL
"""

DELIVERY_VOLUME_CHECK = """
WITH sized AS (
    SELECT file_id, source_name, run_date, count(*) FILTER (trim(record_text, ' ') <> '') AS records
    FROM csv_files LEFT JOIN csv_records USING (file_id) WHERE source_name IN ('titles', 'credits') GROUP BY ALL
)
SELECT own.*, max(earlier.records) AS recent_peak, own.records / nullif(recent_peak, 0) AS peak_share,
    coalesce(peak_share < 0.5, false) AS cut_short
FROM sized own LEFT JOIN sized earlier
    ON earlier.source_name = own.source_name AND own.run_date - earlier.run_date BETWEEN 1 AND 7
GROUP BY own.file_id, own.source_name, own.run_date, own.records
"""

NUMBER_CAST_AUDIT = f"""
WITH cells AS (
    UNPIVOT title_feed ON release_year, runtime, seasons, imdb_votes, imdb_score, tmdb_popularity, tmdb_score
    INTO NAME column_name VALUE raw_value
)
SELECT column_name, raw_value, CASE WHEN {is_number("raw_value")} THEN 'overflow' ELSE 'not_a_number' END AS problem,
    count(*) AS row_count, count(DISTINCT id) AS title_count, min(loaded_at) AS first_loaded_at
FROM cells
WHERE trim(raw_value, ' ') <> '' AND CASE
    WHEN column_name IN ('release_year', 'runtime', 'seasons') THEN {whole("raw_value")} IS NULL
    WHEN column_name = 'imdb_votes' THEN {whole("raw_value", "BIGINT")} IS NULL
    ELSE {number("raw_value")} IS NULL END
GROUP BY ALL
"""

TITLE_CREDIT_GAPS = """
WITH t AS (SELECT id, count(*) AS n, count(title) AS named FROM titles_raw WHERE id IS NOT NULL GROUP BY id),
c AS (SELECT id, count(*) AS n FROM credits_raw WHERE id IS NOT NULL GROUP BY id)
SELECT id,
    CASE WHEN t.n IS NULL THEN 'unknown_title'
        WHEN named = 0 AND c.n > 0 THEN 'title_not_staged'
        WHEN named > 0 AND c.n IS NULL THEN 'no_credits' END AS problem,
    coalesce(t.n, 0) AS title_rows, coalesce(c.n, 0) AS credit_rows
FROM t FULL JOIN c USING (id)
WHERE problem IS NOT NULL
"""

NAME_COLLISIONS = f"""
WITH {VIEWS},
numbered AS (FROM people WHERE role = 'ACTOR' AND person_id IS NOT NULL),
busiest AS (
    SELECT name, person_id AS main_person_id, count(DISTINCT id) AS main_titles FROM numbered GROUP BY name, person_id
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY main_titles DESC, person_id) = 1
)
SELECT name AS actor_name, count(DISTINCT person_id) AS people, count(DISTINCT id) AS titles,
    main_person_id, main_titles
FROM numbered JOIN busiest USING (name)
GROUP BY ALL HAVING count(DISTINCT person_id) > 1
"""

_PROFILED_COLUMNS = {
    "titles_prior": TITLE_COLUMNS,
    "credits_prior": CREDIT_COLUMNS,
    "titles_raw": TITLE_COLUMNS,
    "credits_raw": CREDIT_COLUMNS,
}

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
(WITH cells AS (SELECT "{column}" AS v FROM {table}),
top AS (SELECT v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1)
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(DISTINCT v) AS distinct_count,
    max(length(v))::INTEGER AS max_length, (SELECT v FROM top) AS top_value,
    coalesce((SELECT n FROM top), 0) AS top_count
FROM cells)""" for table, columns in _PROFILED_COLUMNS.items() for column in columns)


def _buckets_sql(titles_table: str, credits_table: str) -> str:
    list_buckets = {
        column: f"unnest(CASE WHEN len({entries(column)}) > 0 THEN {entries(column)} ELSE [NULL] END)"
        for column in ("genres", "production_countries")
    }
    score_buckets = {
        column: f"floor({null_if_out_of_range(number(column), 0, 10)})::INTEGER"
        for column in ("imdb_score", "tmdb_score")
    }
    other_buckets = {
        "type": "type",
        "age_certification": "nullif(trim(age_certification, ' '), '')",
        "release_year": f"{null_if_out_of_range(whole('release_year'), 1900, 2030)} // 10",
    }
    selects = [
        f"SELECT 'titles_raw', '{column}', ({bucket})::VARCHAR FROM {titles_table}"
        for column, bucket in (list_buckets | score_buckets | other_buckets).items()
    ]
    return " UNION ALL ".join(
        [*selects, f"SELECT 'credits_raw', 'role', role FROM {credits_table}"]
    )


EXPORT_DRIFT = f"""
WITH cells (table_name, column_name, bucket, today) AS (
    SELECT *, false FROM ({_buckets_sql("titles_prior", "credits_prior")})
    UNION ALL SELECT *, true FROM ({_buckets_sql("titles_raw", "credits_raw")})
),
mixes AS (
    SELECT table_name, column_name, count(*) FILTER (NOT today) AS old_rows, count(*) FILTER (today) AS new_rows,
        old_rows / nullif(sum(old_rows) OVER whole, 0) AS old_share,
        new_rows / nullif(sum(new_rows) OVER whole, 0) AS new_share
    FROM cells GROUP BY table_name, column_name, bucket WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (old_rows = 0) AS new_buckets,
    count(*) FILTER (new_rows = 0) AS gone_buckets, sum(abs(new_share - old_share)) / 2 AS drift,
    CASE WHEN drift <= 0.05 THEN 'pass' ELSE 'warn' END AS status
FROM mixes GROUP BY table_name, column_name
"""
