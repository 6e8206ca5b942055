import math
import random
import unicodedata
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.arrays import lists_to_ragged
from reelmart.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    split_items,
)
from reelmart.llm.wand import BlockMaxIndex
from tests.llm.support import documents, make_numbered_documents, prose, words

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr("reelmart.llm.wand.MAXIMA_PER_STEP", 1000)
    rng = np.random.default_rng(1)
    entries = [np.unique(rng.zipf(1.3, rng.integers(1, 30)) % 300) for _ in range(103)]
    weights = [rng.dirichlet(np.ones(len(terms))) for terms in entries]
    queries = lists_to_ragged(
        pa.array([rng.zipf(1.2, rng.integers(0, 200)) % 400 for _ in range(100)])
    )
    index = BlockMaxIndex(
        lists_to_ragged(pa.array(entries)), np.concatenate(weights), threshold
    )
    term_ids = index.encode(queries.values)
    hits = index.search(queries.owners[term_ids >= 0], term_ids[term_ids >= 0])
    actual = {(query_id, entry_id): score for query_id, entry_id, score in hits}
    scores = {
        (query_id, entry_id): weights[entry_id][
            np.isin(terms, queries.row(query_id))
        ].sum()
        for query_id in range(100)
        for entry_id, terms in enumerate(entries)
    }
    assert actual and actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= threshold}
    )


def test_scores_match_normalised_bm25(spark):
    rng = random.Random(2)
    items = [
        [word.casefold() for word in words(rng, rng.randint(20, 60))] for _ in range(30)
    ]
    doc_freq = Counter(word for item in items for word in set(item))
    avg_length = np.mean(list(map(len, items)))

    def bm25(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        return sum(
            math.log(1 + (30.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for word, term_freq in Counter(item).items()
            if word in query
        )

    items_df = spark.createDataFrame(
        [(i, " ".join(item), None) for i, item in enumerate(items)], ITEM_SCHEMA
    )
    leaks = find_leaks(
        make_numbered_documents(spark, [" ".join(item[4:]) for item in items]),
        items_df,
        shard_words=500,
    ).collect()
    expected = {
        (i, i): bm25(item[4:], item) / bm25(item, item) for i, item in enumerate(items)
    }
    assert {(row.doc_id, row.item_id): row.score for row in leaks} == pytest.approx(
        expected
    )


def test_detects_quotes_at_every_offset_without_false_positives(spark):
    rng = random.Random(3)
    items = [
        (item_id, prose(rng, size), prose(rng, 8))
        for item_id, size in enumerate([56, 12, 400, *range(15, 40)])
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    cases = [
        (
            f"{prose(rng, offset)} {item_texts[0]} {prose(rng, offset % 3 * 40)}",
            (0, 1, 1),
        )
        for offset in range(200)
    ]
    cases += [
        (
            f"{prose(rng, 100_000)} “{item_texts[1].upper().replace(' ', ' — ')}”",
            (1, 1, 1),
        ),
        (f"{items[2][1]} {prose(rng, 500)} {items[2][2]}", (2, 1, 1)),
        (items[9][1], (9, 1, 0)),
        (items[9][2], None),
        (" ".join(sorted(item_texts[9].split())), None),
    ]
    cases += [(prose(rng, 300), None) for _ in range(200)]
    leaks_df = find_leaks(
        make_numbered_documents(spark, [text for text, _ in cases]),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    actual = leaks_df.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    ).collect()
    assert sorted(actual) == [
        (doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak
    ]


def test_detects_full_question_regardless_of_answer_length(spark):
    rng = random.Random(7)
    items = [
        (item_id, prose(rng, 15) + "?", prose(rng, size))
        for item_id, size in enumerate([5, 30, 40, 49, 100, 400])
    ]
    docs_df = make_numbered_documents(
        spark,
        [f"{prose(rng, 90)} {question} {prose(rng, 90)}" for _, question, _ in items],
    )
    leaks_df = find_leaks(docs_df, spark.createDataFrame(items, ITEM_SCHEMA)).select(
        "doc_id", "item_id", "question_overlap"
    )
    assert sorted(leaks_df.collect()) == [(i, i, 1) for i in range(len(items))]


def test_detects_long_contiguous_match_or_most_of_long_answer(spark):
    rng = random.Random(9)
    question, answer = words(rng, 388), words(rng, 12)
    cases = [
        (question[100:240], True),
        (question[50:63], True),
        (question[-7:] + answer[:6], True),
        (answer, True),
        (answer[2:10], True),
        (question[50:62], False),
        ([*question[50:60], "gap", *question[57:67]], False),
        (answer[:7], False),
    ]
    docs_df = make_numbered_documents(
        spark,
        [
            f"{prose(rng, 90)} start {' '.join(quote)} end {prose(rng, 90)}"
            for quote, _ in cases
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        spark.createDataFrame([(1, " ".join(question), " ".join(answer))], ITEM_SCHEMA),
    )
    assert sorted(row.doc_id for row in leaks_df.collect()) == [
        i for i, (_, is_leak) in enumerate(cases) if is_leak
    ]


def ngrams(tokens, n):
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def is_contaminated(tokens, question, answer, min_overlap=0.5, phrase=4):
    item = question + answer
    doc_ngrams = set(ngrams(tokens, phrase))
    covered = {
        i + j
        for i, ngram in enumerate(ngrams(item, phrase))
        if ngram in doc_ngrams
        for j in range(phrase)
    }
    question_matches = sum(pos < len(question) for pos in covered)
    overlap = max(question_matches / max(len(question), 1), len(covered) / len(item))
    if len(answer) > 2 * phrase and len(covered) - question_matches >= 2 * phrase:
        overlap = max(overlap, (len(covered) - question_matches) / len(answer))
    if len(covered) < min(len(item), 2 * phrase):
        return False
    return overlap >= min_overlap or not set(ngrams(tokens, 13)).isdisjoint(
        ngrams(item, 13)
    )


@pytest.mark.parametrize(
    "rule", [{}, {"min_overlap": 0.2, "phrase": 3}, {"min_overlap": 0.9, "phrase": 7}]
)
def test_retrieval_matches_brute_force(spark, rule):
    rng = random.Random(8)
    template = words(rng, 9)
    items = [
        (words(rng, q_len), words(rng, a_len))
        for q_len in (0, 4, 15, 16, 40, 150)
        for a_len in (4, 12, 40, 130)
    ]
    items += [(template + words(rng, size), words(rng, 30)) for size in (3, 9, 10, 30)]
    items += [(words(rng, 2) * 10, words(rng, 50)), (["the"] * 12, words(rng, 30))]
    texts = []
    for question, answer in items:
        item = question + answer
        quotes = [
            [question],
            [question[: len(question) // 2]],
            [answer],
            [item[-len(item) // 2 :]],
        ]
        quotes += [
            ngrams(question, 4)[::8],
            ngrams(answer, 4)[::8],
            ngrams(item, 7)[::7],
            ngrams(item, 13)[1:2],
        ]
        texts += [
            [word for span in spans for word in (*span, *words(rng, 30))]
            for spans in quotes
        ]
    items_df = spark.createDataFrame(
        [(i, *map(" ".join, item)) for i, item in enumerate(items)], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        make_numbered_documents(spark, map(" ".join, texts)),
        items_df,
        shard_words=1500,
        **rule,
    )
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if is_contaminated(text, *item, **rule)
    ]
    assert (
        expected and sorted(leaks_df.select("doc_id", "item_id").collect()) == expected
    )


def test_reports_every_item_in_full_benchmark_dump(spark):
    rng = random.Random(5)
    items = [(item_id, prose(rng, 30), prose(rng, 10)) for item_id in range(3000)]
    dump = "\n".join(f"{question} {answer}" for _, question, answer in items)
    report_df = build_contamination_report(
        make_numbered_documents(spark, [dump]),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    assert report_df.first().item_ids == list(range(3000))


def test_detects_quote_after_long_run_of_combining_marks(spark):
    question = prose(random.Random(6), 30)
    # The text is intentionally garbled.
    docs_df = make_numbered_documents(
        spark,
        ["a" + "\u0316\u0301" * 500_000 + f" {unicodedata.normalize('NFD', question)}"],
    )
    assert (
        find_leaks(docs_df, spark.createDataFrame([(1, question, None)], ITEM_SCHEMA))
        .first()
        .question_overlap
        == 1
    )


def test_splits_text_column_into_question_and_answer(spark):
    rows = [(1, "Who? Or what? This one."), (2, "a b c d"), (3, None)]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    assert split_items(benchmark_df).collect() == [
        (1, "Who? Or what?", "This one."),
        (2, "a b c", "d"),
        (3, "", ""),
    ]


def test_handles_edge_case_rows(spark):
    leak = prose(random.Random(4), 30)
    items_df = spark.createDataFrame(
        [(1, leak, None)] * 2 + [(None, None, leak), (2, None, None), (3, "ok", "")],
        ITEM_SCHEMA,
    )
    docs_df = documents(
        spark,
        [
            (None, leak),
            (None, "ok"),
            (1, leak),
            (1, leak),
            (1, "ok"),
            (2, None),
            (3, ""),
        ],
    )
    report_df = (
        build_contamination_report(docs_df, items_df)
        .orderBy("doc_id", "contaminated")
        .select("doc_id", "item_ids")
    )
    assert report_df.collect() == [
        (None, []),
        (None, [1]),
        (1, []),
        (1, [1]),
        (1, [1]),
        (2, []),
        (3, []),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert clean_df.orderBy("doc_id").select("doc_id", "text").collect() == [
        (None, "ok"),
        (1, "ok"),
        (2, None),
        (3, ""),
    ]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 7
    assert build_contamination_report(documents(spark, []), items_df).collect() == []
