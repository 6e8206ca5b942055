"""String helpers for blank values, names and lists. Trimming removes spaces only, never tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the brackets and quotes in a list string such as ['drama', "war"].
LIST_PUNCTUATION = r"""[\[\]'"]"""


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Null input returns null."""
    return F.trim(text) != ""


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a name for comparison."""
    return F.upper(F.trim(text))


def clean_list(text: Column | str) -> Column:
    """Turn list text such as ``['drama', 'war']`` into ``DRAMA, WAR``."""
    return normalize_name(F.regexp_replace(text, LIST_PUNCTUATION, ""))


def split_list(cleaned_list: Column | str) -> Column:
    """Split a cleaned list string into trimmed entries, keeping empty entries and duplicates."""
    return F.split(F.regexp_replace(cleaned_list, " *+, *+", ","), ",")


def parse_distinct_entries(text: Column | str) -> Column:
    """Parse a raw list string into an array of distinct, non-empty entries."""
    return F.array_remove(F.array_distinct(split_list(clean_list(text))), "")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
