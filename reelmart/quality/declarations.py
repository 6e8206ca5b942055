"""Declarative data tests and the test definitions for the catalogue's eight tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.schemas import CONTENT_TYPES, ROLES, SCORE_RANGE, YEAR_RANGE

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
ACCEPTED_RANGE = "accepted_range"
ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class DataTest:
    """A data quality rule for a single column. Nulls fail only ``not_null`` tests."""

    table: str
    column: str
    kind: str
    values: tuple = ()
    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True
    severity: str = ERROR

    def __post_init__(self):
        if self.kind not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES, ACCEPTED_RANGE):
            raise ValueError(f"unknown kind of test: {self.kind}")
        if self.severity not in (ERROR, WARN):
            raise ValueError(f"unknown severity: {self.severity}")
        if (
            self.kind == ACCEPTED_RANGE
            and self.minimum is None
            and self.maximum is None
        ):
            raise ValueError("a range test needs at least one limit")
        if self.kind == ACCEPTED_VALUES and not self.values:
            raise ValueError("a test of accepted values needs values")

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.kind}"

    @property
    def counts_values(self) -> bool:
        """Whether failures are counted as distinct values rather than rows."""
        return self.kind in (UNIQUE, ACCEPTED_VALUES)

    def suspect(self) -> Column:
        """Return a predicate matching failing rows or, for ``unique``, non-null rows to check for duplicates."""
        value = F.col(self.column)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == UNIQUE:
            return value.isNotNull()
        if self.kind == ACCEPTED_VALUES:
            return ~value.isin(*self.values)
        low = F.lit(self.minimum)
        high = F.lit(self.maximum)
        return (
            (value < low) | (value > high)
            if self.inclusive
            else (value <= low) | (value >= high)
        )


def not_null(table: str, *columns: str, severity: str = ERROR) -> list[DataTest]:
    """Create a not-null test for each column."""
    return [DataTest(table, column, NOT_NULL, severity=severity) for column in columns]


def unique(table: str, column: str, severity: str = ERROR) -> DataTest:
    """Create a test that the column has no duplicate values."""
    return DataTest(table, column, UNIQUE, severity=severity)


def accepted_values(
    table: str, column: str, values: tuple, severity: str = ERROR
) -> DataTest:
    """Create a test that every value exactly matches one of ``values``."""
    return DataTest(
        table, column, ACCEPTED_VALUES, values=tuple(values), severity=severity
    )


def accepted_range(
    table: str,
    column: str,
    minimum: float | None = None,
    maximum: float | None = None,
    inclusive: bool = True,
    severity: str = ERROR,
) -> DataTest:
    """Create a test that every value is within the bounds. Either bound may be omitted, but not both."""
    return DataTest(
        table, column, ACCEPTED_RANGE, (), minimum, maximum, inclusive, severity
    )


CATALOGUE_TESTS = (
    *not_null("titles_raw", "id", "type", "release_year"),
    *not_null("titles_raw", "title", severity=WARN),
    unique("titles_raw", "id"),
    accepted_values("titles_raw", "type", CONTENT_TYPES),
    *not_null("credits_raw", "id", "name", "role"),
    accepted_values("credits_raw", "role", ROLES),
    *not_null("show_details_stage", "id", "title", "type", "release_year"),
    unique("show_details_stage", "id"),
    accepted_values("show_details_stage", "type", CONTENT_TYPES),
    accepted_range("show_details_stage", "release_year", *YEAR_RANGE),
    *not_null("credits_stage", "id", "name", "role"),
    accepted_values("credits_stage", "role", ROLES),
    *not_null("scores_votes_stage", "id"),
    unique("scores_votes_stage", "id"),
    *not_null("popularity_fact", "id", "title", "type"),
    unique("popularity_fact", "id"),
    accepted_values("popularity_fact", "type", CONTENT_TYPES),
    accepted_range("popularity_fact", "imdb_score", *SCORE_RANGE),
    accepted_range("popularity_fact", "tmdb_score", *SCORE_RANGE),
    *not_null("actors_dominating_fact", "genre", "actor_name", "total_performances"),
    accepted_range("actors_dominating_fact", "total_performances", minimum=1),
    *not_null("content_type_share_fact", "genre", "total_content"),
    unique("content_type_share_fact", "genre"),
    accepted_range("content_type_share_fact", "total_content", minimum=1),
    accepted_range("content_type_share_fact", "movie_pct", 0, 100),
    accepted_range("content_type_share_fact", "show_pct", 0, 100),
)


def get_tests_for_table(table: str) -> list[DataTest]:
    """Return the catalogue tests declared for a table."""
    return [test for test in CATALOGUE_TESTS if test.table == table]
