import random
from unittest.mock import Mock

import pytest

from reelmart.llm.licenses import NOTICES, NoticeFinder, find_notices
from tests.llm.support import documents, prose, words

FINDER = NoticeFinder(NOTICES, 9, 3)


def find_notice_matches(text):
    return [
        (label, text[start:end], word_index, edits)
        for label, _, start, end, word_index, edits, _ in FINDER.scan(text)[1]
    ]


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_finds_spans_despite_case_comment_markers_and_typos():
    assert find_notice_matches("é😀 x. ALL  rights\n# reserved!") == [
        ("reserved", "ALL  rights\n# reserved", 2, 0)
    ]
    assert find_notice_matches("the GNU Generel Public Licence v3") == [
        ("gpl", "Generel Public Licence", 2, 2)
    ]
    assert find_notice_matches("CC BY-NC") == [
        ("cc-by", "CC BY", 0, 0),
        ("cc-by-nc", "CC BY-NC", 0, 0),
    ]
    assert find_notice_matches("cc by cc_by") == [
        ("cc-by", "cc by", 0, 0),
        ("cc-by", "cc_by", 2, 0),
    ]
    assert find_notice_matches("acc by, cc bye, cc be, écc by, submit license") == []


def test_short_notices_allow_one_edit_outside_short_words():
    # The misspellings are intentional test data.
    assert find_notice_matches("Released under the MIT Licence.") == [
        ("mit", "MIT Licence", 3, 1)
    ]
    for text in ("MIT lcense", "MIT-licensed", "MITLicense", "MIT icense"):
        assert find_notice_matches(f"a {text} b") == [("mit", text, 1, 1)]
    for text in ("BSD 2-Clase", "BSD 3-clauses", "BSD3-Clause"):
        assert find_notice_matches(text) == [("bsd", text, 0, 1)]
    assert find_notice_matches("BSD 3-Clause") == [("bsd", "BSD 3-Clause", 0, 0)]
    assert (
        find_notice_matches(
            "it license, kit license, omit license, mitt license, BSD 4-Clause, LSD 2 clause, MIT lisence"
        )
        == []
    )


@pytest.mark.parametrize(
    "notice", ["all rights reserved", "permission is hereby granted free of charge"]
)
def test_seed_filtering_matches_brute_force(notice):
    rng = random.Random(1)
    finder = NoticeFinder({notice: "label"}, 9, 3)
    max_edits = min(len(notice) // 9, 3)
    for _ in range(150):
        # Intentionally corrupt the notice with random edits.
        corrupted = notice
        for _ in range(rng.randint(0, max_edits + 1)):
            pos = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:pos]
                + rng.choice(["", "x", "e", " ", "é"])
                + corrupted[pos + rng.randint(0, 1) :]
            )
        tokens = [
            *words(rng, rng.randint(0, 2)),
            *corrupted.split(),
            *words(rng, rng.randint(0, 2)),
        ]
        spans = (
            " ".join(tokens[start:end])
            for end in range(len(tokens) + 1)
            for start in range(end)
        )
        min_distance = min(
            (
                distance(notice, span)
                for span in spans
                if abs(len(span) - len(notice)) <= max_edits
            ),
            default=99,
        )
        assert [hit[5] for hit in finder.scan(" ".join(tokens))[1]] == (
            [min_distance] if min_distance <= max_edits else []
        ), tokens


def test_repeated_seeds_are_verified_once_per_window_without_losing_matches(
    monkeypatch,
):
    verify_spy = Mock(wraps=FINDER._verify)
    monkeypatch.setattr(FINDER, "_verify", verify_spy)
    matches = find_notice_matches("license " * 5000 + "all rihts reserved " * 5000)
    assert matches == [
        ("reserved", "all rihts reserved", word_index, 1)
        for word_index in range(5000, 20_000, 3)
    ]
    assert verify_spy.call_count < 100


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(2), 200_000) + " cc by"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, " - "),
            (None, "cc by"),
            (3, long_text),
            (4, "a b"),
            (4, "a b"),
        ],
    )
    actual = [
        (row.n_words, [hit.word for hit in row.notices])
        for row in find_notices(docs_df).orderBy("doc_id").collect()
    ]
    assert actual == [
        (2, [0]),
        (0, []),
        (0, []),
        (200_002, [200_000]),
        (2, []),
        (2, []),
    ]
    assert find_notices(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        find_notices(docs_df, {"--": "none"})
