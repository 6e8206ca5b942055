"""Helpers to read a corpus, process texts in size-bounded batches, and filter rows while avoiding text shuffles."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelmart.llm.arrays import bytes_to_ragged
from reelmart.storage.scratch import materialize_with_count

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}

BATCH_BYTES = 2**20
# Per-row overhead added to the text size, so that large batches of empty texts are also split.
ROW_BYTES = 64
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def fingerprint() -> Column:
    """Return a hash of the text, used to distinguish rows with null or duplicate ids."""
    return F.xxhash64(sanitize_text()).alias("fingerprint")


def bounded_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about one megabyte of ``text`` each."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(bytes_to_ragged(batch["text"]).sizes + ROW_BYTES) // BATCH_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict[str, Any]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch from :func:`bounded_batches`. It must return a dict of output columns."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in bounded_batches(batches)
        ),
        schema,
    )


def apply_text_udf(func: Callable[[str], Any], return_type: pa.DataType) -> Column:
    """Apply ``func`` to one ``text`` value at a time using an Arrow UDF."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return F.arrow_udf(apply_to_batch, from_arrow_type(return_type))(sanitize_text())


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame of join keys and broadcast it if small enough. Otherwise the join shuffles."""
    materialized, count = materialize_with_count(keys)
    return F.broadcast(materialized) if count <= MAX_BROADCAST_KEYS else materialized


def drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id`` and ``fingerprint``, preserving all columns."""
    keys = prepare_join_keys(
        rejected.select(F.struct("doc_id", "fingerprint").alias("key")).distinct()
    )
    return docs.join(
        keys, F.struct(doc_id(), fingerprint()) == keys["key"], "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts first. All rows with a null id are kept.

    Finding duplicates shuffles only the ids, and most corpora have no duplicates.
    """
    counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = prepare_join_keys(counts.where(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", sanitize_text(), F.struct("*").alias("row"))
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", "text").alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
