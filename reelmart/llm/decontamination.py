"""Detect benchmark contamination in training text using BM25 retrieval followed by n-gram overlap verification.

The index terms are the items' phrases (word n-grams). Each document is a single query, so matches may be
spread across it. Each item's retrieval threshold is the minimum phrase weight that could pass verification,
so retrieval prunes candidates without changing the result. The index is broadcast to avoid shuffling texts.

Each leak is then scored with unigram BM25, with the item split into parts of up to ``PART_WORDS`` words.
Document passages are twice as long and overlap by half, so a quoted part fits entirely within one of them.
A part's score is normalised by its self-score, making items comparable regardless of length and term rarity.
"""

import math
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    Ragged,
    bytes_to_ragged,
    mark_run_starts,
    build_normalization_table,
    lists_to_ragged,
    sizes_to_offsets,
    concat_ranges,
    shingles,
    hash_words,
)
from reelmart.llm.corpus import (
    bounded_batches,
    doc_id,
    fingerprint,
    map_text_batches,
    sanitize_text,
    drop_rejected_docs,
)
from reelmart.llm.wand import BlockMaxIndex
from reelmart.operators.skew import lookup_join
from reelmart.storage.scratch import materialize_as_parquet

PART_WORDS = 64
# Standard BM25 constants for term saturation and length normalisation.
K1, B = 1.2, 0.75
# Larger benchmarks are split into multiple index shards, each requiring its own pass over the texts.
SHARD_WORDS = 2_000_000

_NORMALIZATION_TABLE = build_normalization_table(ASCII_NON_ALPHANUMERIC)
# Normalisation is quadratic in the number of consecutive combining marks. As in Unicode's stream-safe
# text format, insert a combining grapheme joiner after every 30 marks.
_MARKS = r"[\pM\x{FF9E}\x{FF9F}]{30}"
_BROKEN_MARKS = "\\0\u034f"
_LEAK_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "fingerprint", "item_id"), pa.int64())
    | dict.fromkeys(("score", "question_overlap", "answer_overlap"), pa.float64())
)


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash the alphanumeric tokens of each text after NFKC normalisation and case folding."""
    stream_safe = pc.replace_substring_regex(texts, _MARKS, _BROKEN_MARKS).to_pylist()
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in stream_safe],
        pa.large_string(),
    )
    words, _ = hash_words(
        bytes_to_ragged(
            pc.replace_substring_regex(normalized, r"[^\x00-\x7f\pL\pM\pN]", " ")
        ),
        _NORMALIZATION_TABLE,
    )
    return Ragged(words.values.view(np.int64), words.offsets)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text`` into ``question`` and ``answer``, keeping its ``item_id``.

    The answer is the words after the last question mark, or the last quarter of the words if there is none.
    """
    words = F.split(sanitize_text(), r"\s+")
    question_mark_positions = F.transform(
        words, lambda word, index: F.when(word.contains("?"), index + 1)
    )
    question_length = F.coalesce(
        F.array_max(question_mark_positions), F.ceil(F.size(words) * 0.75).cast("int")
    )
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize distinct items into ``item`` (surrogate key), ``item_id``, ``words`` and ``asked`` (question word count)."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        words = hash_normalized_words(batch["text"])
        question_words = hash_normalized_words(batch["question"])
        return {
            "item_id": batch["item_id"],
            "words": words.to_arrow(),
            "asked": question_words.sizes,
        }

    text = F.concat_ws(" ", sanitize_text("question"), sanitize_text("answer")).alias(
        "text"
    )
    texts = items.select(
        F.col("item_id").cast("long"), sanitize_text("question"), text
    ).distinct()
    tokenized = map_text_batches(
        texts, tokenize_batch, "item_id long, words array<long>, asked long"
    )
    return tokenized.withColumn("item", F.monotonically_increasing_id())


def _split_into_parts(items: DataFrame) -> DataFrame:
    num_parts = f"int(ceil(size(words) / {PART_WORDS}))"
    start, end = (
        f"int(bigint({part}) * size(words) DIV {num_parts})"
        for part in ("at", "at + 1")
    )
    parts = f"transform(sequence(0, {num_parts} - 1), at -> slice(words, {start} + 1, {end} - {start}))"
    return items.selectExpr("item", f"posexplode({parts}) AS (part, words)")


def _add_bm25_weights(parts: DataFrame, num_parts: int, words: int) -> DataFrame:
    """Return each part's ``terms`` and BM25 ``weights``, normalised to sum to 1.

    Statistics are computed over all parts, and ``words`` is their total word count.
    """
    postings = parts.select(
        "item",
        "part",
        F.size("words").alias("length"),
        F.explode("words").alias("term"),
    )
    postings = postings.groupBy(*postings.columns).agg(F.count("*").alias("tf"))
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("df"))
    idf = f"ln(1 + ({num_parts} - df + 0.5D) / (df + 0.5D))"
    saturation = f"tf * {K1 + 1}D / (tf + {K1}D * ({1 - B}D + {B}D * length / {words / num_parts}D))"
    scored = lookup_join(postings, doc_freqs, ["term"]).withColumn(
        "weight", F.expr(f"{idf} * {saturation}")
    )
    part_weights = scored.groupBy("item", "part").agg(
        F.collect_list(F.struct("term", "weight")).alias("own"),
        F.sum("weight").alias("total"),
    )
    return part_weights.selectExpr(
        "item",
        "own.term AS terms",
        "transform(own.weight, weight -> weight / total) AS weights",
    )


def _hash_batch_ngrams(words: Ragged, n: int) -> Ragged:
    return shingles(Ragged(words.values.view(np.uint64), words.offsets), n)


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    return _hash_batch_ngrams(Ragged(words, np.array([0, len(words)])), n).values


class _TextIndex:
    """Index over the words of one text, reused across item lookups."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._sorted_runs = cache(lambda n: np.sort(_hash_ngrams(words, n)))

    def holds(self, ngrams: np.ndarray, n: int) -> np.ndarray:
        """Return a boolean mask of the hashed n-grams that occur in the text."""
        text_ngrams = self._sorted_runs(n)
        return text_ngrams.take(text_ngrams.searchsorted(ngrams), mode="clip") == ngrams

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted, distinct (word, passage) pairs. Passage ``i`` covers blocks ``i - 1`` and ``i``."""
        block_ids = np.arange(len(self.words)) // PART_WORDS
        words = np.tile(self.words, 2)
        passages = np.append(block_ids, block_ids + 1)
        order = np.lexsort((passages, words))
        order = order[mark_run_starts(words[order]) | mark_run_starts(passages[order])]
        return words[order], passages[order]

    def score(self, terms: np.ndarray, weights: np.ndarray) -> float:
        """Return the highest total weight of matching terms in any passage."""
        words, passages = self._postings
        starts = words.searchsorted(terms)
        counts = words.searchsorted(terms, "right") - starts
        return float(
            np.bincount(
                passages[concat_ranges(starts, counts)], np.repeat(weights, counts)
            ).max(initial=0)
        )


class _LeakCriteria(NamedTuple):
    """Overlap thresholds for classifying an item as leaked."""

    min_overlap: float
    phrase: int
    long_run: int

    def fewest_words(
        self, item_lengths: np.ndarray, question_lengths: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the number of matched words each item needs to pass :meth:`verify`."""
        question_basis = np.where(question_lengths > 0, question_lengths, item_lengths)
        answer_basis = np.where(
            item_lengths - question_lengths > 2 * self.phrase,
            item_lengths - question_lengths,
            item_lengths,
        )
        min_words = np.minimum(
            self.min_overlap * np.minimum(question_basis, answer_basis), self.long_run
        )
        return np.maximum(min_words, np.minimum(item_lengths, 2 * self.phrase))

    def verify(
        self,
        words: np.ndarray,
        phrases: np.ndarray,
        question_length: int,
        text_index: _TextIndex,
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the text leaks the item, otherwise None."""
        matched = (
            np.convolve(text_index.holds(phrases, self.phrase), np.ones(self.phrase))
            > 0
        )
        min_matched_words = 2 * self.phrase
        if matched.sum() < min(len(matched), min_matched_words):
            return None
        question_mask = matched[:question_length]
        answer_mask = matched[question_length:]
        overlaps = [
            mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)
        ]
        leaked = (
            max(overlaps[0] or 0, matched.mean()) >= self.min_overlap
            or (
                len(answer_mask) > min_matched_words
                and answer_mask.sum() >= min_matched_words
                and overlaps[1] >= self.min_overlap
            )
            or (
                matched.sum() >= self.long_run
                and text_index.holds(
                    _hash_ngrams(words, self.long_run), self.long_run
                ).any()
            )
        )
        return overlaps if leaked else None


def _build_phrase_index(phrases: Ragged, min_matches: np.ndarray) -> BlockMaxIndex:
    """Build a BM25 index that retrieves an item whenever a text has ``min_matches`` of its phrases, counting repeats."""
    item_indices = phrases.owners
    sorted_phrases = Ragged(
        phrases.values[np.lexsort((phrases.values, item_indices))], phrases.offsets
    )
    is_first = mark_run_starts(sorted_phrases.values) | mark_run_starts(item_indices)
    terms = sorted_phrases.where(is_first)
    item_indices = item_indices[is_first]
    tf = np.diff(np.flatnonzero(is_first), append=len(is_first))
    _, term_ids, doc_freqs = np.unique(
        terms.values, return_inverse=True, return_counts=True
    )
    length_norm = K1 * (1 - B + B * phrases.sizes / phrases.sizes.mean())
    weights = (
        np.log1p((len(min_matches) - doc_freqs + 0.5) / (doc_freqs + 0.5))[term_ids]
        * tf
        * (K1 + 1)
        / (tf + length_norm[item_indices])
    )

    # The ``min_matches`` lowest-weight occurrences give a lower bound on the score of any qualifying text.
    order = np.lexsort((weights / tf, item_indices))
    preceding_counts = sizes_to_offsets(tf[order])[:-1] - phrases.offsets[item_indices]
    thresholds = np.bincount(
        item_indices,
        (weights / tf)[order]
        * np.clip(min_matches[item_indices] - preceding_counts, 0, tf[order]),
    )
    # Cap normalised weights at 1, since a phrase with that weight already meets the threshold on its own.
    return BlockMaxIndex(terms, np.minimum(weights / thresholds[item_indices], 1), 1)


class _LeakDetector:
    """Searches batches of texts for leaks against one shard of the benchmark index."""

    def __init__(self, items: pa.Table, parts: pa.Table, rule: _LeakCriteria):
        self.rule = rule
        # Sort by length: items of similar length have similar weights, which keeps the block-max bounds tight.
        items = items.take(pc.sort_indices(pc.list_value_length(items["words"])))
        self.ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.words = lists_to_ragged(items["words"])
        self.phrases = _hash_batch_ngrams(self.words, rule.phrase)
        min_matches = np.ceil(
            np.floor(rule.fewest_words(self.words.sizes, self.asked)) / rule.phrase
        )
        self.index = _build_phrase_index(self.phrases, min_matches)

        part_to_item = pc.index_in(parts["item"], items["item"]).to_numpy()
        self.parts = Ragged(
            np.argsort(part_to_item), sizes_to_offsets(np.bincount(part_to_item))
        )
        self.terms = lists_to_ragged(parts["terms"])
        self.weights = lists_to_ragged(parts["weights"])

    def _retrieve(self, phrases: Ragged) -> Iterator[tuple[int, list[int]]]:
        """Yield the row index and candidate items for each text that has candidates."""
        term_ids = self.index.encode(phrases.values)
        indexed_terms = Ragged(term_ids, phrases.offsets).where(term_ids >= 0)
        for row, hits in groupby(
            self.index.search(indexed_terms.owners, indexed_terms.values),
            lambda hit: hit[0],
        ):
            yield row, [item for _, item, _ in hits]

    def _score(self, item: int, text_index: _TextIndex) -> float:
        return max(
            text_index.score(self.terms.row(part), self.weights.row(part))
            for part in self.parts.row(item)
        )

    def leaks(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        words = hash_normalized_words(batch["text"])
        phrases = _hash_batch_ngrams(words, self.rule.phrase)
        for row, candidates in self._retrieve(phrases):
            text_index = _TextIndex(words.row(row))
            keys = batch["doc_id"][row].as_py(), batch["fingerprint"][row].as_py()
            for item in candidates:
                if overlaps := self.rule.verify(
                    self.words.row(item),
                    self.phrases.row(item),
                    self.asked[item],
                    text_index,
                ):
                    yield *keys, self.ids[item], round(
                        self._score(item, text_index), 9
                    ), *overlaps


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_overlap: float = 0.5,
    phrase: int = 4,
    shard_words: int = SHARD_WORDS,
    long_run: int = 13,
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item (``item_id``, ``question``, ``answer``) that it leaks.

    An item word is matched if it is part of an n-gram of ``phrase`` words that also occurs in the document.
    An item is leaked if at least ``2 * phrase`` words, or all of its words, are matched and they cover:

    * ``min_overlap`` of the question, or of the question and answer combined, or
    * ``min_overlap`` and at least ``2 * phrase`` words of an answer longer than ``2 * phrase`` words, or
    * any ``long_run`` consecutive words that are also consecutive in the document.

    The result is equivalent to checking every item against every document. Columns: ``doc_id``,
    ``fingerprint``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``. The score is
    the maximum over all passages and item parts, and does not affect whether an item counts as leaked.

    Null texts, questions and answers are treated as empty, and an empty question or answer has null overlap.
    Items shorter than ``phrase`` words are skipped, as they could match by chance. Items are deduplicated.
    Null and duplicate ids in either input are passed through. ``shard_words`` limits the broadcast size
    and does not affect the result.
    """
    if not (0 < min_overlap <= 1 and 0 < phrase <= long_run):
        raise ValueError(
            "min_overlap must be above 0 and at most 1, and phrase positive and at most long_run"
        )
    spark = docs.sparkSession
    empty_df = spark.createDataFrame(_LEAK_SCHEMA.empty_table())
    items = materialize_as_parquet(
        _tokenize_items(items).where(F.size("words") >= phrase)
    )
    num_parts, num_words = (
        _split_into_parts(items).agg(F.count("*"), F.sum(F.size("words"))).first()
    )
    if not num_parts:
        return empty_df
    parts = materialize_as_parquet(
        _add_bm25_weights(_split_into_parts(items), num_parts, num_words)
    )
    num_shards = math.ceil(num_words / shard_words)

    def search_shard(shard: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        tables = [df.where(in_shard).toArrow() for df in (items, parts)]
        if not len(tables[0]):
            return empty_df
        broadcast_tables = spark.sparkContext.broadcast(tables)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            detector = _LeakDetector(
                *broadcast_tables.value, _LeakCriteria(min_overlap, phrase, long_run)
            )
            for batch in bounded_batches(batches):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(detector.leaks(batch)), pa.struct(_LEAK_SCHEMA))
                )

        return docs.select(doc_id(), fingerprint(), sanitize_text()).mapInArrow(
            scan_partition, empty_df.schema
        )

    return union_all([search_shard(shard) for shard in range(num_shards)])


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **settings: Any
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked ``item_ids``, and maximum score and overlaps.

    See :func:`find_leaks` for settings and edge cases. Clean rows have empty ``item_ids`` and metrics of 0.
    """
    metric_cols = _LEAK_SCHEMA.names[3:]
    leaks_by_doc = find_leaks(docs, items, **settings).groupBy(
        F.struct("doc_id", "fingerprint").alias("key")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leak_summary = leaks_by_doc.agg(
        item_ids, *(F.max(name).alias(name) for name in metric_cols)
    )
    joined_df = lookup_join(
        docs.select(F.struct(doc_id(), fingerprint()).alias("key")),
        leak_summary,
        ["key"],
        "left",
    )
    return joined_df.select(
        "key.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in metric_cols),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings: Any) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    return drop_rejected_docs(docs, find_leaks(docs, items, **settings))
