"""Table names, schemas and accepted values for the supplier's data."""

from collections.abc import Iterable

MOVIE, SHOW = "MOVIE", "SHOW"
CONTENT_TYPES = (MOVIE, SHOW)

ACTOR, DIRECTOR = "ACTOR", "DIRECTOR"
ROLES = (ACTOR, DIRECTOR)

# Inclusive bounds for plausible values.
YEAR_RANGE = (1900, 2030)
SCORE_RANGE = (0, 10)

TITLE_COLUMNS = (
    "id",
    "title",
    "type",
    "description",
    "release_year",
    "age_certification",
    "runtime",
    "genres",
    "production_countries",
    "seasons",
    "imdb_id",
    "imdb_score",
    "imdb_votes",
    "tmdb_popularity",
    "tmdb_score",
)
CREDIT_COLUMNS = ("id", "name", "role", "character")

# The daily CSV sources: the columns read from each, and the raw table it is loaded into.
SOURCE_COLUMNS = {"titles": TITLE_COLUMNS, "credits": CREDIT_COLUMNS}
RAW_TABLES = {"titles": "titles_raw", "credits": "credits_raw"}


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema of string columns. Raw data is stored as strings to prevent type drift."""
    return ", ".join(f"{column} string" for column in columns)


_TITLES = build_string_schema(TITLE_COLUMNS)
_CREDITS = f"{build_string_schema(CREDIT_COLUMNS)}, person_id bigint"

INPUT_SCHEMAS = {
    "titles_raw": f"{_TITLES}, loaded_at timestamp",
    "titles_prior": f"{_TITLES}, loaded_at timestamp",
    "credits_raw": f"{_CREDITS}, loaded_at timestamp",
    "credits_prior": f"{_CREDITS}, loaded_at timestamp",
    "title_feed": f"row_id bigint, {_TITLES}, exported_at timestamp, loaded_at timestamp",
    "credit_feed": f"row_id bigint, {_CREDITS}, exported_at timestamp, loaded_at timestamp",
    "csv_files": "file_id bigint, source_name string, run_date date, arrived_at timestamp, header_line string",
    "csv_records": "record_id bigint, file_id bigint, record_text string",
}
