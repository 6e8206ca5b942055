"""Complement naive Bayes classifier that predicts a genre from a description (Rennie et al., ICML 2003).

The model is a table with one row per word, so it scales to any number of words and genres. Unlike
standard naive Bayes, the complement variant is not biased towards frequent genres.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.skew import lookup_join
from reelmart.storage.scratch import materialize_as_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These tune scoring performance without affecting results: the amount of text that shares one copy of
# the word weights, the fixed overhead per title, and the number of sums a task computes per batch.
CHARACTERS_PER_BLOCK = 4_000_000
CHARACTERS_PER_TITLE = 32
SUMS_PER_STEP = 250_000

_WORD_LIST = (
    r"array_distinct(regexp_extract_all(lower(description), r'[\p{L}\p{M}\p{N}]+', 0))"
)
_WORDS = f"explode({_WORD_LIST}) AS word"


def fit_word_weights(train_df: DataFrame) -> DataFrame:
    """Fit per-genre ``weights`` for each ``word`` from rows with a ``description`` and a ``genres`` array.

    The rarer a word is in all other genres, the higher its weight for a genre. The weight is the genre's
    ``base``, which applies to every word, plus a ``gain`` for words that occur in that genre.
    """
    # Split each title's unit weight evenly across its genres, since each explains only some of its words.
    occurrences_df = train_df.selectExpr("genres", _WORDS).selectExpr(
        "word", "explode(genres) genre", "1 / size(genres) vote"
    )
    counts_df = materialize_as_parquet(
        occurrences_df.groupBy("word", "genre").agg(F.sum("vote").alias("votes"))
    )
    total_count, vocab_size = counts_df.agg(
        F.coalesce(F.sum("votes"), F.lit(0.0)), F.count_distinct("word")
    ).first()
    base_weights_df = counts_df.groupBy("genre").agg(
        F.log(total_count + vocab_size - F.sum("votes")).alias("base")
    )
    by_word = lookup_join(counts_df, base_weights_df, ["genre"]).groupBy("word")
    word_stats_df = by_word.agg(
        F.sum("votes").alias("votes"),
        F.expr("collect_list(struct(genre, base, votes)) AS own"),
    )
    gain_expr = "ln(votes + 1) - ln(votes - one.votes + 1)"
    return word_stats_df.selectExpr(
        "word",
        f"transform(own, one -> struct(one.genre, one.base, {gain_expr} AS gain)) AS weights",
    )


def _score_block(titles: pa.Table, model: pa.Table) -> pa.Table:
    """Return the top-scoring ``genre`` for each ``id`` in a block, given its ``words`` and their model rows."""
    ids = pc.unique(titles["id"])
    weights = pc.list_flatten(model["weights"]).combine_chunks()
    if not len(weights):
        return pa.table({"id": ids[:0], "genre": weights.field("genre")})
    genres = pc.unique(weights.field("genre")).sort()
    genre_idx = pc.index_in(weights.field("genre"), genres).to_numpy()
    gains = weights.field("gain").to_numpy()
    base_weights = np.zeros(len(genres))
    base_weights[genre_idx] = weights.field("base").to_numpy()
    weight_counts = pc.list_value_length(model["weights"]).to_numpy()
    weight_ends = np.cumsum(weight_counts)

    title_idx = pc.index_in(titles["id"], ids).take(
        pc.list_parent_indices(titles["words"])
    )
    word_idx = pc.index_in(pc.list_flatten(titles["words"]), model["word"])
    known_words = (
        pa.table({"owner": title_idx, "word": word_idx}).drop_null().sort_by("owner")
    )
    scored_idx, word_counts = np.unique(
        known_words["owner"].to_numpy(), return_counts=True
    )
    word_idx = known_words["word"].to_numpy()
    offsets = np.append(0, np.cumsum(word_counts))

    batch_ids = (
        np.cumsum(np.add.reduceat(weight_counts[word_idx], offsets[:-1]) + len(genres))
        // SUMS_PER_STEP
    )
    top_genre_idx = []
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(scored_idx)]
    ):
        batch_words = word_idx[offsets[start] : offsets[end]]
        num_cells = (end - start) * len(genres)
        genres_per_word = weight_counts[batch_words]
        weight_idx = np.repeat(
            weight_ends[batch_words] - np.cumsum(genres_per_word), genres_per_word
        ) + np.arange(genres_per_word.sum())
        cell_idx = (
            np.arange(0, num_cells, len(genres))
            .repeat(word_counts[start:end])
            .repeat(genres_per_word)
            + genre_idx[weight_idx]
        )
        scores = (
            np.bincount(cell_idx, gains[weight_idx], num_cells)
            + np.outer(word_counts[start:end], base_weights).ravel()
        )
        masked_scores = np.where(
            np.bincount(cell_idx, minlength=num_cells), scores.round(9), -np.inf
        )
        top_genre_idx.append(masked_scores.reshape(-1, len(genres)).argmax(axis=1))
    return pa.table(
        {
            "id": ids.take(scored_idx),
            "genre": genres.take(np.concatenate(top_genre_idx)),
        }
    )


def predict_top_genres(descriptions_df: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top-scoring ``genre`` for each ``id`` whose description has an in-vocabulary word.

    Only genres that share a word with the description are candidates.

    Common words have a weight for nearly every genre, so titles are scored in blocks. A word's weights
    are then shuffled once per block that uses it rather than once per title.
    """
    total_chars = (
        descriptions_df.agg(
            F.sum(F.length("description") + CHARACTERS_PER_TITLE)
        ).first()[0]
        or 0
    )
    block_expr = (
        f"pmod(xxhash64(id), {total_chars // CHARACTERS_PER_BLOCK + 1}) AS block"
    )
    titles_df = descriptions_df.where(F.isnotnull("description")).selectExpr(
        block_expr, "id", f"{_WORD_LIST} AS words"
    )
    block_weights_df = (
        descriptions_df.selectExpr(block_expr, _WORDS).distinct().join(model, "word")
    )
    schema = (
        StructType()
        .add("id", descriptions_df.schema["id"].dataType)
        .add("genre", "string")
    )
    return (
        titles_df.groupBy("block")
        .cogroup(block_weights_df.groupBy("block"))
        .applyInArrow(_score_block, schema)
    )
