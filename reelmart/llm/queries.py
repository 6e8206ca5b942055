"""Queries that run each operator on a data directory's full ``documents`` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.chunking import remove_repeated_chunks
from reelmart.llm.classifier import DEFAULT_MIN_SCORE, featurize, fit_quality_model
from reelmart.llm.corpus import read_corpus_table, sanitize_text
from reelmart.llm.decontamination import build_contamination_report, split_items
from reelmart.llm.jaccard import JaccardJoin
from reelmart.llm.licenses import find_notices
from reelmart.llm.outliers import COUNT_COLUMNS, detect_outliers
from reelmart.llm.packing import tokenize_and_split, pack_pieces
from reelmart.llm.secrets import KINDS, RULES, find_secrets
from reelmart.llm.sharding import assign_shards, record_bytes
from reelmart.llm.suffixes import remove_repeated_substrings

SHARDS = 8
# License notices whose exact matches are also counted separately.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for plaintext and encoded credentials.

    ``spans`` lists the full matches as ``kind:start:end``, so an assignment starts at its key. The per-rule counts
    and ``base_sha256``, a digest of the span list, cover plaintext matches only. ``n_decoded`` counts the rest.
    """

    def to_sortable_span(finding: Column) -> Column:
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end).alias(
            "span"
        )
        return F.struct(
            finding.match_start,
            F.array_position(F.lit(list(KINDS)), finding.kind),
            finding.end,
            span,
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_by_kind(*RULES)))
        .cast("long")
        .alias("n_decoded"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at Jaccard similarity >= 0.9 over three-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), width=3, threshold=0.9
    ).components()


def outlier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source."""
    flagged_df = detect_outliers(_read_documents(spark, data_dir))
    return flagged_df.select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "distance", "compared_with"
    )


def _build_removal_report(deduped_df: DataFrame, *more: Column) -> DataFrame:
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *more,
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller id, and report the removals."""
    return _build_removal_report(
        remove_repeated_substrings(_read_documents(spark, data_dir), min_length=50)
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages whose content-defined chunks occur in an earlier document; return the remaining ``text``."""
    deduped_df = remove_repeated_chunks(_read_documents(spark, data_dir))
    return _build_removal_report(deduped_df, F.col("kept").cast("string").alias("text"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into eight shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    checksum = F.crc32(sanitize_text().cast("binary")).alias("text_crc32")
    sized_df = _read_documents(spark, data_dir).select(
        "doc_id", record_bytes().alias("size"), checksum
    )
    sharded_df = assign_shards(sized_df, SHARDS, F.col("size"))
    return sharded_df.selectExpr(
        *sized_df.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for exact and fuzzy matches of license notices.

    ``labels``, ``score`` (the highest match score, or 0) and ``spans`` cover all matches. The ``base`` and
    ``word`` columns cover exact matches of ``BASE_NOTICES``.
    """

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{notices_col}.label")), ",")

    exact_matches = F.filter(
        "notices", lambda hit: (hit.edits == 0) & hit.notice.isin(*BASE_NOTICES)
    )
    spans = F.transform(
        "notices", lambda hit: F.concat_ws(":", hit.label, hit.start, hit.end)
    )
    notices_df = find_notices(_read_documents(spark, data_dir)).withColumn(
        "base", exact_matches
    )
    return notices_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive ids in ``labels``, excluding the 20% holdout set. Negative labels are never used."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where((F.col("quality") == 1) & ~_is_held_out())
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a positive-unlabelled classifier trained on the rows that are not ``held_out``."""
    features_df = featurize(_read_documents(spark, data_dir))
    model = fit_quality_model(
        features_df.where(~_is_held_out()), read_trusted_ids(spark, data_dir)
    )
    scored_df = features_df.select(
        "doc_id", _is_held_out().alias("held_out"), model.score()
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DEFAULT_MIN_SCORE).cast("int")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum instead of its token ids."""
    pieces_df = (
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
    return pack_pieces(pieces_df).select(*columns)


def vector_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences, returning one row per piece."""
    return build_packing_plan(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items of the ``benchmark`` table, if any, contaminate each document."""
    benchmark_items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return build_contamination_report(_read_documents(spark, data_dir), benchmark_items)
