import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from reelmart.llm.arrays import lists_to_ragged
from reelmart.llm.jaccard import JaccardJoin, drop_near_duplicates
from reelmart.llm.skipping import SkipIndex, self_join
from reelmart.llm.stars import find_connected_components
from tests.llm.support import collect_by_id, documents, make_numbered_documents, words


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low < high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def make_near_duplicate_corpus(seed):
    """Generate near-duplicate clusters, a chain of incremental edits, texts of only frequent tokens, and edge cases."""
    rng = random.Random(seed)
    texts = []
    for length, num_copies in ((12, 6), (40, 10), (150, 60), (3000, 3)):
        base = words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(num_copies)
        ]
    texts.append(words(rng, 100))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [rng.choices("ab", k=rng.randint(1, 30)) for _ in range(40)] + [
        words(rng, 60) for _ in range(20)
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \t",
        "One\x0bTWO",
        "one two",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_self_join_with_skipping_matches_brute_force(threshold):
    rng = random.Random(1)
    bases = [set(rng.sample(range(80), rng.randint(2, 50))) for _ in range(8)]
    sets = [
        rng.choice(bases) ^ set(rng.sample(range(80), rng.randint(0, 4))) | {99}
        for _ in range(200)
    ]
    actual = {
        i: set(matches.tolist())
        for i, matches, _ in self_join(lists_to_ragged(pa.array(sets)), threshold)
    }
    assert actual == {
        i: {
            j
            for j, right in enumerate(sets)
            if len(left & right) >= threshold * len(left | right)
        }
        for i, left in enumerate(sets)
    }


def test_near_duplicates_reuse_results_without_probing_index(monkeypatch):
    probe_calls, original_probe = [], SkipIndex.probe
    monkeypatch.setattr(
        SkipIndex, "probe", lambda *args: probe_calls.append(1) or original_probe(*args)
    )
    sets = lists_to_ragged(pa.array([[*range(100), 1000 + i] for i in range(50)]))
    assert [len(matches) for _, matches, _ in self_join(sets, Fraction(9, 10))] == [
        50
    ] * 50
    assert len(probe_calls) == 2


@pytest.mark.parametrize("width, percent, tile", [(3, 90, 2**19), (5, 80, 2**11)])
def test_components_and_pairs_match_brute_force(spark, width, percent, tile):
    rows = make_near_duplicate_corpus(width)
    sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= percent * len(sets[left] | sets[right])
    }
    labels = reference_connected_components(sets, edges)
    join = JaccardJoin(documents(spark, rows), width, percent / 100, tile)
    assert sorted(join.components().collect()) == [
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)
    ]

    canonical_ids = reference_connected_components(
        sets, [pair for pair, similarity in edges.items() if similarity == 1]
    )
    assert {
        doc_id: row.set_id for doc_id, row in collect_by_id(join.members).items()
    } == canonical_ids
    canonical_pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    ]
    assert sorted(map(tuple, join.pairs().collect())) == canonical_pairs


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(map(str, range(*span))) for span in ((9,), (10,), (20, 28), (20, 29))
    ]
    rows_by_id = collect_by_id(
        JaccardJoin(make_numbered_documents(spark, texts), 1, 0.9).components()
    )
    assert [rows_by_id[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_connects_large_near_duplicate_cluster_without_all_pairs_comparison(spark):
    template = " ".join(words(random.Random(2), 40))
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    assert JaccardJoin(docs_df).components().groupBy(
        "component_id"
    ).count().collect() == [(0, 30_000)]


def test_templated_pages_are_compared_only_with_viable_candidates(spark, monkeypatch):
    def make_page(doc_id, num_shared, num_unique):
        return " ".join(
            [
                *(f"w{i}" for i in range(num_shared)),
                *(f"{doc_id}-{i}" for i in range(num_unique)),
            ]
        )

    # Two pages with five unique words each are exactly at the threshold, as are a page with ten and the bare template.
    word_counts = [
        (40, 0),
        (39, 1),
        (40, 4),
        (40, 5),
        (40, 5),
        (38, 5),
        *((40, 6 + i % 9) for i in range(900)),
    ]
    texts = [make_page(doc_id, *counts) for doc_id, counts in enumerate(word_counts)]
    sets = [set(text.split()) for text in texts]
    doc_ids = range(len(sets))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]

    join = JaccardJoin(make_numbered_documents(spark, texts), 1, 0.8, 2**13)
    tile_row_counts = []
    original_per_tile = join._per_tile
    monkeypatch.setattr(
        join,
        "_per_tile",
        lambda df, *args: tile_row_counts.append(df.count())
        or original_per_tile(df, *args),
    )
    assert dict(
        join.components().select("doc_id", "component_id").collect()
    ) == reference_connected_components(doc_ids, edges)
    assert sorted(join.pairs().select("set_id", "other_id").collect()) == edges
    assert max(tile_row_counts) < 4 * len(texts)


def test_long_shuffled_chain_converges_to_single_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, parent long",
    )
    assert sorted(find_connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 200)
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark,
        [(None, "a b"), (1, "a b")] * 2 + [(2, "A b"), (3, "y"), (3, "x"), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "a b"), (None, "a b"), (1, "a b"), (3, "x"), (4, None)]
    assert (
        deduplicated_df.orderBy("doc_id").select("doc_id", "text").collect() == expected
    )
    assert JaccardJoin(documents(spark, [])).components().collect() == []
