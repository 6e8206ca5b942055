"""Column functions for CSV text that detect errors Spark's CSV parser ignores and preserve characters it drops.

A quote opens a quoted field only as the field's first character; elsewhere it is treated as a literal.
All patterns use possessive quantifiers, so they run in linear time and constant stack space for any record length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_OPENING_QUOTE = r'(?<![^,])"'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_LINE = r'(?:[^"\n]++|"")*+'
_UNQUOTED_FIELD = r'(?!")[^,]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"[^,]*+|{_UNQUOTED_FIELD})'
_WELL_FORMED_FIELD = rf'(?:"{_QUOTED_LINE}"[^,]*+|"{_QUOTED_TEXT}"|{_UNQUOTED_FIELD})'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_TEXT}"?)?[^,\n]*+'


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at the beginning of a field ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_runaway_quote(record: Column) -> Column:
    """Check whether a record read from a file appears to result from an unclosed quote.

    An unclosed quote consumes the following lines up to the end of the file or the opening quote of a
    later field. The latter appears as a multiline quoted value whose closing quote does not end the field.
    This is a heuristic; only a :func:`record_checksum` from the supplier can confirm it or rule it out.
    """
    return record.contains('"') & ~record.rlike(
        rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
    )


def record_checksum(record: Column) -> Column:
    """Compute a record's CRC-32, ignoring trailing spaces and carriage returns. A file's checksum is the sum of these."""
    return F.crc32(F.rtrim(record, F.lit(" \r")).cast("binary"))


def text_checksum(text: Column) -> Column:
    """Sum :func:`record_checksum` over the records in ``text``, which usually contains only one."""
    records = F.regexp_extract_all(
        text, F.lit(rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\n|\z)")
    )
    checksum_sum = F.aggregate(
        records,
        F.lit(0).cast("bigint"),
        lambda acc, record: acc + record_checksum(record),
    )
    return F.when(text.contains("\n"), checksum_sum).otherwise(record_checksum(text))


def field_count(record: Column) -> Column:
    """Count a record's fields, including trailing empty ones. Assumes all quotes are closed."""
    without_quoted_text = F.when(
        record.contains('"'),
        F.regexp_replace(record, f'{_OPENING_QUOTE}{_QUOTED_TEXT}"', ""),
    )
    return F.size(F.split(without_quoted_text.otherwise(record), ","))


def split_fields(record: Column) -> Column:
    """Split a record into its raw fields, preserving quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)')
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is unchanged."""
    quoted_text, trailing_text = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text),
    ).otherwise(field)


def header_names(header: Column) -> Column:
    """Parse a header line into lowercase column names."""
    line = F.regexp_replace(header, rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    return F.transform(split_fields(line), lambda field: F.lower(unquote(field)))
