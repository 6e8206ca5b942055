"""Exceptions caused by the input data rather than by the cluster or the code."""


class DataError(Exception):
    """Base class for non-retryable errors caused by data that cannot be processed."""


class MissingSourceFileError(DataError):
    """A source file did not arrive before the timeout."""


class MalformedCsvError(DataError):
    """A source file contains a malformed CSV record."""


class MissingTableError(DataError):
    """A step requires a table that no upstream step has written."""


class NumericConversionError(DataError):
    """A numeric column contains non-numeric text or a value that overflows the target type."""


class DuplicateMergeKeyError(DataError):
    """The merge source has multiple rows for the same key."""


class DataTestError(DataError):
    """At least one error-level data test found failures."""
