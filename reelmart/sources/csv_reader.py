"""Read CSV files from the landing zone into a declared set of string columns.

Files are read as lines, assembled into records and split into fields. Spark's built-in CSV source is not
used because it accepts unclosed quotes, cannot distinguish too few fields from too many, drops some
characters, and reads a file with quoted line breaks in a single task.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.frames import quoted, create_small_df, union_all
from reelmart.functions.text import has_text
from reelmart.schemas import build_string_schema
from reelmart.session import map_concurrently
from reelmart.sources.csv_lines import (
    BlockSummary,
    assemble_records,
    smallest_block,
    summarise_blocks,
)
from reelmart.sources.csv_syntax import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    has_runaway_quote,
    record_checksum,
    split_fields,
    unquote,
)
from reelmart.sources.landing import Delivery, Landing

# Field values parsed as null: the default NA values of pandas, which suppliers use for their exports.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NO_CONTENT = "no content"
UNCLOSED_QUOTE = "unclosed quote"
TOO_MANY_FIELDS = "more fields than the header"

# Prepended to source column names reserved by raw, audit or quarantine tables, even if already prefixed.
_ESCAPE_PREFIX = "sent_"
_RESERVED_NAME_PATTERN = re.compile(
    rf"({_ESCAPE_PREFIX})*(file_id|loaded_at|fault|checksum|reasons|id_repeated|n_records|failed_test|_.*)"
)


def to_stored_name(name: str) -> str:
    """Convert a CSV header name to its raw table column name, escaping reserved names."""
    return _ESCAPE_PREFIX + name if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def to_source_name(column: str) -> str:
    """Convert a raw table column name back to its CSV header name; the inverse of :func:`to_stored_name`."""
    return (
        column.removeprefix(_ESCAPE_PREFIX)
        if _RESERVED_NAME_PATTERN.fullmatch(column)
        else column
    )


def parse_column_names(header: str) -> list[str]:
    """Parse a header line into stored column names, lowercased like all column names in this library."""
    return [
        to_stored_name(name.lower())
        for name in next(csv.reader([header.removesuffix("\r")]))
    ] or [""]


class _FileInfo(NamedTuple):
    file_id: int
    path: str
    largest_piece: int
    first_piece: str
    header: str
    has_checksum: bool


def _inspect_file(landing: Landing, delivery: Delivery) -> _FileInfo | None:
    """Return the file metadata needed to plan the read, or None if the upload is missing or empty."""
    content_path = landing.content(delivery)
    part_sizes = content_path.file_sizes() if content_path.exists() else {}
    if not any(part_sizes.values()):
        return None
    first_part = min(part_sizes, key=lambda name: (len(name), name))
    header = (
        (content_path if content_path.name == first_part else content_path / first_part)
        .first_line()
        .removeprefix(BYTE_ORDER_MARK)
    )
    return _FileInfo(
        delivery.file_id,
        str(content_path),
        max(part_sizes.values()),
        first_part,
        header,
        delivery.checksum is not None,
    )


def _dispatch_by_header(
    files: Sequence[_FileInfo], build_expr: Callable[[str], Column]
) -> Column:
    """Build a CASE expression that selects, for each row, the expression for its file's header."""
    file_ids_by_header = defaultdict(list)
    for file in files:
        file_ids_by_header[file.header].append(file.file_id)
    case_expr = build_expr(file_ids_by_header.popitem()[0])
    for header, file_ids in file_ids_by_header.items():
        case_expr = F.when(
            F.col("file_id").isin(file_ids), build_expr(header)
        ).otherwise(case_expr)
    return case_expr


def _read_lines(landing: Landing, files: Sequence[_FileInfo]) -> DataFrame:
    """Read each line's ``text`` with a monotonically increasing ``line_no``, its file ID, part file and block offset."""
    reader = landing.spark.read.option("lineSep", "\n")
    if len(files) == 1:
        raw_lines = reader.load(files[0].path, "text").withColumn(
            "file_id", F.lit(files[0].file_id).cast("bigint")
        )
    else:
        paths = [file.path for file in files]
        raw_lines = reader.load(
            paths, "text", "value string, file_id bigint", basePath=str(landing.root)
        )
    return raw_lines.selectExpr(
        "file_id",
        "file_id || '/' || _metadata.file_name AS piece",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS line_no",
        "value AS text",
    )


def _strip_line_ending(header: str) -> Column:
    return (
        F.regexp_replace("record", r"\r\z", "")
        if header.endswith("\r")
        else F.col("record")
    )


def _field_positions(columns: Sequence[str], header: str) -> Column:
    """Return an array with the index of each column's first occurrence in the header, or -1 if it is absent."""
    names = parse_column_names(header)
    return F.expr(
        f"array({', '.join(str(names.index(column)) if column in names else '-1' for column in columns)})"
    )


def _parse_records(
    records: DataFrame,
    files: Sequence[_FileInfo],
    columns: Sequence[str],
    null_tokens: Sequence[str],
) -> DataFrame:
    record = F.col("record")
    # A header containing a line break has consumed data records; keep it so that the parse error is detected.
    in_first_part = F.col("piece").isin(
        [f"{file.file_id}/{file.first_piece}" for file in files]
    )
    is_header = F.col("is_first") & in_first_part & ~record.contains("\n")
    has_checksum = F.col("file_id").isin(
        [file.file_id for file in files if file.has_checksum]
    )
    has_unclosed_quote = F.when(has_checksum, ends_inside_quotes(record)).otherwise(
        has_runaway_quote(record)
    )
    header_field_count = _dispatch_by_header(
        files, lambda header: F.lit(len(parse_column_names(header)))
    )
    parse_error = F.when(has_unclosed_quote, UNCLOSED_QUOTE).when(
        F.size("fields") > header_field_count, TOO_MANY_FIELDS
    )
    positions = _dispatch_by_header(files, partial(_field_positions, columns))
    parsed = (
        records.where(~is_header)
        .select(
            "file_id", _dispatch_by_header(files, _strip_line_ending).alias("record")
        )
        .where(has_text(record))
        .withColumn("fields", F.transform(split_fields(record), unquote))
        .withColumns(
            {
                "positions": positions,
                "fault": parse_error,
                "checksum": record_checksum(record),
            }
        )
    )
    null_tokens_sql = ", ".join(map(repr, null_tokens))
    field_exprs = {
        quoted(column): f"get(fields, positions[{index}])"
        for index, column in enumerate(columns)
    }
    value_exprs = [
        f"if({field} IN ({null_tokens_sql}), NULL, {field}) AS {column}"
        for column, field in field_exprs.items()
    ]
    return parsed.selectExpr("file_id", *value_exprs, "fault", "checksum")


def read_deliveries(
    landing: Landing,
    deliveries: Sequence[Delivery],
    columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
    all_columns: bool = False,
) -> DataFrame:
    """Return one row per non-blank record, with ``file_id``, the declared ``columns``, ``fault`` and ``checksum``.

    Fields are mapped to columns using each file's own header, so files may have reordered, missing or
    extra columns. Set ``all_columns`` to keep the extra ones. ``fault`` is null for a well-formed record.
    A file found to be invalid before parsing yields a single row with the reason in ``fault``.
    """
    file_info_by_delivery = map_concurrently(
        landing.spark, partial(_inspect_file, landing), deliveries
    )
    files = [file for file in file_info_by_delivery.values() if file]
    if all_columns:
        header_columns = (
            name
            for file in files
            for name in parse_column_names(file.header)
            if name.strip(" ")
        )
        columns = list(dict.fromkeys([*columns, *header_columns]))
    dfs, file_errors = [], [
        (delivery.file_id, NO_CONTENT)
        for delivery, file in file_info_by_delivery.items()
        if not file
    ]
    if files:
        lines = _read_lines(landing, files)
        # Skip the summary when every part file fits in one block, as no record can cross a block boundary.
        may_span_blocks = max(file.largest_piece for file in files) > smallest_block(
            landing.spark
        )
        summary = summarise_blocks(lines) if may_span_blocks else BlockSummary()
        file_errors += [(file_id, UNCLOSED_QUOTE) for file_id in summary.unclosed]
        dfs.append(
            _parse_records(
                assemble_records(lines, summary), files, columns, null_tokens
            )
        )
    if file_errors:
        error_rows = [
            (file_id, *[None] * len(columns), error, 0)
            for file_id, error in file_errors
        ]
        schema = f"file_id bigint, {build_string_schema(map(quoted, columns))}, fault string, checksum bigint"
        dfs.append(create_small_df(landing.spark, error_rows, schema))
    return union_all(dfs)
