"""Helpers for building small synthetic corpora and edge-case rows that every operator must handle."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "a", "it")
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "dor",
    "é",
    "ni",
    "pal",
    "ost",
    "ung",
    "ße",
    "qui",
    "br",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size count digest fingerprint shard slot score kept spans words features weight cell block "
    "start length part rank first scope"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0]
        for word in words(rng, count)
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    """Generate synthetic spam in one of three styles: symbol-heavy, all caps or pipe-delimited."""
    tokens = words(rng, count)
    return rng.choice(
        ["$$$ ".join(tokens), "!! ".join(tokens).upper(), "| ".join(tokens)]
    )


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
