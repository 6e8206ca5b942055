"""Quality filters that reject documents whose statistics are outliers for their language and source.

Uses only DataFrame expressions. Text is read once and never shuffled or exploded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import doc_id, prepare_join_keys, sanitize_text
from reelmart.llm.mcd import RobustScatter, chi_square_quantile
from reelmart.storage.scratch import materialize_as_parquet

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Each statistic is variance-stabilized and scaled by its sampling noise in a text of 50 words, 300 characters
# and 6 lines, assuming words repeat as whole lines. Differences below that noise never flag an outlier.
FEATURE_EXPRS = (
    "ln(word_chars / n_words) / 0.07D",
    "asin(sqrt(n_symbols / word_chars)) / 0.03D",
    "asin(sqrt(n_capitals / word_chars)) / 0.03D",
    "asin(sqrt(n_repeat_words / n_words)) / 0.2D",
    "asin(sqrt(n_dup_lines / n_lines)) / 0.2D",
)
SCOPE_LEVELS = ("source", "language", "corpus")

# Trigrams are sorted as integers, with the hash in the high bits and the position in the low bits.
# Only adjacent entries with the same hash are compared as strings.
_TRIGRAM_HASHES_SQL = """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
    (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 31) + at))"""
_REPEAT_CANDIDATES_SQL = """sort_array(transform(
    transform(
        filter(hashed, (key, at) -> shiftright(key, 31) IN
            (shiftright(get(hashed, at - 1), 31), shiftright(get(hashed, at + 1), 31))),
        key -> int(key & 2147483647)),
    at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at AS start)))"""
_REPEAT_WORDS_SQL = """size(array_distinct(flatten(transform(
    filter(suspects, (one, at) -> one.phrase IN (get(suspects, at - 1).phrase, get(suspects, at + 1).phrase)),
    one -> array(one.start, one.start + 1, one.start + 2)))))"""


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and ``COUNT_COLUMNS`` for its full text (0 for null text).

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts duplicates
    of earlier lines, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    whitespace = r"\x20\x09-\x0D"
    tokenized = docs.select(doc_id(), "lang", "source", sanitize_text()).select(
        "*",
        F.array_remove(F.split("text", f"[{whitespace}]+"), "").alias("words"),
        F.filter(
            F.split("text", "\n"), lambda line: line.rlike(f"[^{whitespace}]")
        ).alias("lines"),
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, '[{SYMBOLS}]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _REPEAT_WORDS_SQL,
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    }
    with_trigrams = tokenized.withColumn(
        "hashed", F.expr(_TRIGRAM_HASHES_SQL)
    ).withColumn("suspects", F.expr(_REPEAT_CANDIDATES_SQL))
    return with_trigrams.selectExpr(
        "doc_id",
        "lang",
        "source",
        *(f"bigint({count_exprs[name]}) AS {name}" for name in COUNT_COLUMNS),
    )


def _build_scopes_sql() -> str:
    """Build SQL for a row's group key at each of the ``SCOPE_LEVELS``. A null language or source is its own group."""
    language_sql = "isnull(lang), lang"
    return f"array(xxhash64(0, {language_sql}, isnull(source), source), xxhash64(1, {language_sql}), 0L)"


def _with_scope(points: DataFrame, min_group_size: int) -> DataFrame:
    """Assign each row passing the base rules the narrowest ``scope`` with enough passing rows, and its ``level``."""
    scope_sizes = (
        points.where("NOT base_failed")
        .select(F.explode("scopes").alias("scope"))
        .groupBy("scope")
        .count()
    )
    eligible_scopes = prepare_join_keys(
        scope_sizes.where(F.col("count") >= min_group_size).select("scope")
    )
    for level in (0, 1):
        points = points.join(
            eligible_scopes.toDF(f"large{level}"),
            F.expr(f"scopes[{level}] = large{level}"),
            "left",
        )
    level = "CASE WHEN base_failed THEN NULL WHEN isnotnull(large0) THEN 0 WHEN isnotnull(large1) THEN 1 ELSE 2 END"
    return points.withColumn("level", F.expr(level)).withColumn(
        "scope", F.get("scopes", "level")
    )


def detect_outliers(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    false_positive_rate: float = 1e-4,
    min_group_size: int = 100,
) -> DataFrame:
    """Flag documents that fail the base rules or are statistical outliers.

    Returns each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, Mahalanobis ``distance``
    and ``compared_with``.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    of them are repeated; null or empty text always fails. The remaining documents are used to fit a robust
    mean and covariance per language and source, based on the most concentrated ``support`` fraction.
    Documents are rejected beyond the distance that Gaussian data exceeds with probability
    ``false_positive_rate``. Groups smaller than ``min_group_size`` fall back to their language, then the corpus.

    Null languages and sources form their own groups. Ids are passed through and rows are not
    deduplicated; tied rows get the same result.
    """
    if not 0.5 <= support < 1 or min_words < 1:
        raise ValueError(
            "support must be at least 0.5 and below 1, and min_words positive"
        )
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    text_stats = materialize_as_parquet(compute_text_statistics(docs)).withColumn(
        "base_failed", base_failed
    )
    features = (
        f"if(base_failed, NULL, {term}) AS x{axis}"
        for axis, term in enumerate(FEATURE_EXPRS)
    )
    points = text_stats.selectExpr("*", f"{_build_scopes_sql()} AS scopes", *features)
    scoped = _with_scope(points, min_group_size)

    used_scopes = prepare_join_keys(
        scoped.where("NOT base_failed").select("scope").distinct()
    )
    scope_members = points.where("NOT base_failed").select(
        F.explode("scopes").alias("scope"), points.colRegex("`x[0-9]+`")
    )
    estimator = RobustScatter(len(FEATURE_EXPRS))
    estimates = estimator.fit(
        materialize_as_parquet(scope_members.join(used_scopes, "scope", "left_semi")),
        support,
    )

    scored = scoped.join(estimates, "scope", "left").withColumn(
        "squared", F.expr(estimator.squared_distance())
    )
    cutoff = chi_square_quantile(1 - false_positive_rate, len(FEATURE_EXPRS))
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & (F.col("squared") <= cutoff)).alias("kept"),
        F.sqrt("squared").alias("distance"),
        F.get(F.lit(list(SCOPE_LEVELS)), "level").alias("compared_with"),
    )
