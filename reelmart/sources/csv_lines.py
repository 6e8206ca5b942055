"""Assemble CSV lines into records in parallel, with at most one shuffle.

Spark's ``multiLine`` option reads each file in a single task, because a reader that starts mid-file
cannot know whether it is inside quotes. This module reads files as splittable text instead. Each line,
and hence each block of lines, preserves, toggles or sets the quote state. A summary with one row per
block therefore identifies the lines that continue a record from an earlier block, and any unclosed quotes.
"""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.frames import create_small_df
from reelmart.sources.csv_syntax import ends_inside_quotes

_BLOCK_KEY = ["file_id", "piece", "offset"]
_CARRY_SCHEMA = "file_id bigint, piece string, offset bigint, carried_until bigint, carried_to bigint"
_LAST_LINE = 2**63 - 1


class BlockSummary(NamedTuple):
    """Line ranges that continue an earlier block's record (``carries``), and IDs of files with ``unclosed`` quotes."""

    carries: tuple[tuple, ...] = ()
    unclosed: frozenset[int] = frozenset()
    # The first line number of each part file; only set when every line is a complete record.
    first_lines: list[int] | None = None


def smallest_block(spark: SparkSession) -> int:
    """Return the minimum split size in bytes. Spark never splits a file of this size or smaller."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def _with_quote_transition(lines: DataFrame) -> DataFrame:
    """Add each line's quote state transition.

    ``fixes`` holds the end state if it is independent of the start state. Otherwise the line either
    preserves the state or toggles it, as indicated by ``flips``.
    """
    line = F.col("text")
    with_quote_flags = lines.withColumns(
        {
            "opens": ends_inside_quotes(line),
            "closes": ~ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    return with_quote_flags.selectExpr(
        "*",
        "if(opens != closes, int(opens), NULL) AS fixes",
        "int(opens AND closes) AS flips",
    )


def summarise_blocks(lines: DataFrame) -> BlockSummary:
    """Track the quote state across block boundaries. Collects one row per input split to the driver."""
    # Pin this setting: splits otherwise depend on cluster size, and the next scan must see the same ones.
    spark = lines.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    blocks = (
        _with_quote_transition(lines)
        .groupBy(_BLOCK_KEY)
        .agg(
            F.expr("min(line_no) AS first_line"),
            F.expr("bool_or(opens) AS opens"),
            F.expr("min(if(closes, line_no, NULL)) AS first_close"),
            F.expr(
                "max(if(isnotnull(fixes), struct(line_no, fixes), NULL)) AS last_fix"
            ),
            F.expr("collect_list(if(flips = 1, line_no, NULL)) AS flips"),
        )
    )
    trailing_toggle_count = F.expr(
        "size(filter(flips, flip -> flip > coalesce(last_fix.line_no, -1)))"
    )
    blocks = sorted(blocks.withColumn("flips", trailing_toggle_count).collect())
    if not any(block.opens for block in blocks):
        return BlockSummary(
            first_lines=[block.first_line for block in blocks if not block.offset]
        )

    continuations, unclosed_file_ids = [], set()
    for (file_id, _), part_blocks in groupby(blocks, lambda block: block[:2]):
        in_quotes = record_block_offset = 0
        for block in part_blocks:
            has_closing_quote = block.first_close is not None
            if in_quotes:
                continuations.append(
                    (
                        *block[:3],
                        block.first_close if has_closing_quote else _LAST_LINE,
                        record_block_offset,
                    )
                )
            if has_closing_quote or not in_quotes:
                record_block_offset = block.offset
            in_quotes = (
                (block.last_fix.fixes if block.last_fix else in_quotes) + block.flips
            ) % 2
        if in_quotes:
            unclosed_file_ids.add(file_id)
    return BlockSummary(tuple(continuations), frozenset(unclosed_file_ids))


def assemble_records(lines: DataFrame, summary: BlockSummary) -> DataFrame:
    """Return each ``record`` with its ``file_id``, its part file (``piece``) and whether it ``is_first`` in that part.

    ``lines`` must come directly from a text scan, with each line's ``text``, monotonically increasing
    ``line_no`` and block ``offset``. A task holds one block plus the rest of its last record. Files that
    the summary marks as unclosed are dropped, so an unclosed quote never pulls the rest of a file into one task.
    """
    if summary.first_lines is not None:
        is_first = F.col("line_no").isin(summary.first_lines).alias("is_first")
        return lines.select("file_id", "piece", F.col("text").alias("record"), is_first)

    lines = lines.where(~F.col("file_id").isin(list(summary.unclosed))).withColumn(
        "chunk", F.col("offset")
    )
    if summary.carries:
        continuations = F.broadcast(
            create_small_df(lines.sparkSession, summary.carries, _CARRY_SCHEMA)
        )
        chunk = F.expr("if(line_no <= carried_until, carried_to, offset)")
        lines = lines.join(continuations, _BLOCK_KEY, "left").withColumn("chunk", chunk)

    # A line starts in the most recently set quote state, inverted once for each toggle since.
    chunk_window = Window.partitionBy("file_id", "piece", "chunk").orderBy(
        "offset", "line_no"
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    with_toggle_counts = _with_quote_transition(lines).withColumn(
        "flipped", F.coalesce(F.sum("flips").over(preceding_window), F.lit(0))
    )
    base_state = F.coalesce(
        F.last(F.expr("fixes - flipped"), ignorenulls=True).over(preceding_window),
        F.lit(0),
    )
    with_record_starts = with_toggle_counts.withColumn(
        "starts_record", (base_state + F.col("flipped")) % 2 == 0
    )
    with_record_numbers = with_record_starts.withColumn(
        "record_no", F.count_if("starts_record").over(chunk_window)
    )
    record = F.expr(
        r"array_join(sort_array(collect_list(struct(offset, line_no, text))).text, '\n') AS record"
    )
    records = with_record_numbers.groupBy("file_id", "piece", "chunk", "record_no").agg(
        record
    )
    return records.selectExpr(
        "file_id", "piece", "record", "chunk = 0 AND record_no = 1 AS is_first"
    )
