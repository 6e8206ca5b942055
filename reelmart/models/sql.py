"""Reference DuckDB SQL for the six models, reused by each package's ``sql`` module.

These queries favour simplicity over scalability, and the tests validate the Spark jobs against
them. Every relation has a ``run_at`` column, so the same query works for any number of days.
"""

YESTERDAY = "TIMESTAMPTZ '2024-01-01 06:00:00+00'"
TODAY = "TIMESTAMPTZ '2024-01-02 05:00:00+00'"

TITLE_TEXT_COLUMNS = """id, title, type, description, release_year, age_certification, runtime, genres,
    production_countries, seasons, imdb_id, imdb_score, imdb_votes, tmdb_popularity, tmdb_score"""


def upper(text: str) -> str:
    """Return SQL that trims and uppercases text. DuckDB does not expand the sharp s to SS as Unicode requires."""
    return f"upper(replace(trim({text}, ' '), 'ß', 'SS'))"


def clean_list_sql(text: str) -> str:
    """Return SQL that strips brackets and quotes from a list string, then trims and uppercases it."""
    return upper(f"""translate({text}, '[]''"', '')""")


def parts(text: str) -> str:
    """Return SQL that splits a list string into trimmed elements, keeping duplicates and empty strings."""
    return f"[trim(part, ' ') FOR part IN string_split({clean_list_sql(text)}, ',')]"


def entries(text: str) -> str:
    """Return SQL that splits a list string into its distinct, non-empty elements."""
    return f"list_distinct([entry FOR entry IN {parts(text)} IF entry <> ''])"


def is_number(text: str) -> str:
    """Return a SQL predicate that checks whether the text is a decimal number."""
    return f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"


def number(text: str) -> str:
    """Return SQL that parses text as a finite double, or null if it is invalid."""
    return f"(CASE WHEN {is_number(text)} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END)"


def whole(text: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses text and rounds it to an integer, or null if it is invalid."""
    return f"TRY_CAST(round({number(text)}) AS {data_type})"


def null_if_out_of_range(value: str, low: int, high: int) -> str:
    """Return SQL that replaces values outside the inclusive range with null."""
    return f"(CASE WHEN {value} BETWEEN {low} AND {high} THEN {value} END)"


PERCENTAGES = """((2000 * total_movies + total_content) // nullif(2 * total_content, 0))::DOUBLE / 10 AS movie_pct,
        ((2000 * total_shows + total_content) // nullif(2 * total_content, 0))::DOUBLE / 10 AS show_pct"""

SHARE_METRICS = f"""count(*) FILTER (type = 'MOVIE') AS total_movies, count(*) FILTER (type = 'SHOW') AS total_shows,
        count(*) AS total_content, {PERCENTAGES}"""

# Requires the ``titles`` and ``credits`` relations.
MODELS = f"""
details AS (
    SELECT run_at, id, title, type, description, {whole("release_year")} AS release_year,
        nullif(trim(age_certification, ' '), '') AS age_certification, {whole("runtime")} AS runtime_minutes,
        {clean_list_sql("genres")} AS genres, {clean_list_sql("production_countries")} AS production_countries,
        {whole("seasons")} AS seasons
    FROM titles WHERE id IS NOT NULL AND title IS NOT NULL
),
scores AS (
    SELECT run_at, id, nullif(imdb_id, '') AS imdb_id, {number("imdb_score")} AS imdb_score,
        {whole("imdb_votes", "BIGINT")} AS imdb_votes, {number("tmdb_popularity")} AS tmdb_popularity,
        {number("tmdb_score")} AS tmdb_score
    FROM titles WHERE id IS NOT NULL
),
staged_credits AS (
    SELECT DISTINCT run_at, id, {upper("name")} AS name, role, character
    FROM credits WHERE id IS NOT NULL AND name IS NOT NULL AND role IN ('ACTOR', 'DIRECTOR')
),
genre_parts AS (SELECT run_at, id, type, unnest({parts("genres")}) AS genre FROM details),
popularity AS (
    SELECT run_at, id, title, type, description, release_year, genres, runtime_minutes, age_certification,
        imdb_id, imdb_score, imdb_votes, tmdb_popularity, tmdb_score
    FROM details LEFT JOIN scores USING (run_at, id)
),
performances AS (
    SELECT run_at, id, genre, name AS actor_name
    FROM genre_parts JOIN staged_credits USING (run_at, id) WHERE role = 'ACTOR'
),
actors AS (SELECT run_at, genre, actor_name, count(*) AS total_performances FROM performances GROUP BY ALL),
shares AS (SELECT run_at, genre, {SHARE_METRICS} FROM genre_parts WHERE type IS NOT NULL GROUP BY run_at, genre)"""

TODAYS_MODELS = f"""
titles AS (SELECT {TODAY} AS run_at, * FROM titles_raw),
credits AS (SELECT {TODAY} AS run_at, * FROM credits_raw),
{MODELS}"""

BOTH_DAYS_MODELS = f"""
titles AS (SELECT {YESTERDAY} AS run_at, * FROM titles_prior UNION ALL SELECT {TODAY}, * FROM titles_raw),
credits AS (SELECT {YESTERDAY} AS run_at, * FROM credits_prior UNION ALL SELECT {TODAY}, * FROM credits_raw),
{MODELS}"""

# Reporting views over today's raw tables.
VIEWS = f"""
named AS (
    SELECT *, {null_if_out_of_range(whole("release_year"), 1900, 2030)} AS year,
        {null_if_out_of_range(number("imdb_score"), 0, 10)} AS imdb, {null_if_out_of_range(number("tmdb_score"), 0, 10)} AS tmdb
    FROM titles_raw WHERE id IS NOT NULL AND title IS NOT NULL
),
listed AS (SELECT *, unnest({entries("genres")}) AS genre FROM named),
people AS (
    SELECT id, {upper("name")} AS name, role, character, person_id
    FROM credits_raw WHERE id IS NOT NULL AND trim(name, ' ') <> '' AND role IN ('ACTOR', 'DIRECTOR')
),
acting AS (SELECT DISTINCT name, id FROM people WHERE role = 'ACTOR'),
directing AS (SELECT DISTINCT name, id FROM people WHERE role = 'DIRECTOR')"""

TITLE_VERSIONS = f"""
versions AS (
    SELECT id, title, type, {clean_list_sql("genres")} AS genres,
        nullif(trim(age_certification, ' '), '') AS age_certification, {number("imdb_score")} AS imdb_score,
        {number("tmdb_popularity")} AS tmdb_popularity, {number("tmdb_score")} AS tmdb_score,
        row_id, exported_at, loaded_at
    FROM title_feed WHERE id IS NOT NULL AND title IS NOT NULL
)"""
