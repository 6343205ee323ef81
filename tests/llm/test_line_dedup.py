from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.helpers import to_multiset, prose
from wickline.llm.line_dedup import drop_repeated_lines, is_within_edit_distance


def levenshtein(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for left_char in left:
        row = [prev_row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_full_levenshtein(left, right, edits):
    assert is_within_edit_distance(left, right, edits) == (
        levenshtein(left, right) <= edits
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_drops_line_iff_within_edit_distance_of_earlier_line(documents, edits):
    rng, alphabet = random.Random(edits), "abcé😀 "
    lines = ["".join(rng.choices(alphabet, k=rng.randint(0, 16))) for _ in range(150)]
    for _ in range(300):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, edits + 1)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = [lines[start : start + 5] for start in range(0, len(lines), 5)]

    seen, expected = [], Counter()
    for doc_id, doc_lines in enumerate(texts):
        retained_lines = []
        for line in doc_lines:
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= edits
            )
            if not line.strip() or all(
                levenshtein(line, other) > edits for other in candidates
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        expected[
            doc_id, "\n".join(retained_lines), len(doc_lines) - len(retained_lines)
        ] += 1
    assert (
        to_multiset(
            drop_repeated_lines(documents(enumerate(map("\n".join, texts))), edits)
        )
        == expected
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_by_words_also_drops_word_level_near_duplicates_with_enough_words(
    documents, edits
):
    rng = random.Random(edits)
    vocabulary = prose(edits, 12).split()
    tokenized_lines = [
        rng.choices(vocabulary, k=rng.randint(4, 7 * edits)) for _ in range(25)
    ]
    for _ in range(100):
        line = rng.choice(tokenized_lines)
        for _ in range(rng.randint(1, edits + 1)):
            pos = rng.randint(0, len(line))
            inserted = rng.choices(vocabulary, k=rng.randint(0, 1))
            line = line[:pos] + inserted + line[pos + rng.randint(0, 1) :]
        tokenized_lines.append(line)
    lines = ["Yes", "No", *map(" ".join, filter(None, tokenized_lines))]
    rng.shuffle(lines)

    def is_near_duplicate(left: str, right: str) -> bool:
        left_words = left.split()
        right_words = right.split()
        word_match = (
            min(len(left_words), len(right_words)) >= 5 * edits
            and levenshtein(left_words, right_words) <= edits
        )
        return word_match or is_within_edit_distance(left, right, edits)

    expected_removed = [
        any(is_near_duplicate(line, other) for other in lines[:i])
        for i, line in enumerate(lines)
    ]
    result_df = drop_repeated_lines(documents(enumerate(lines)), edits, by_words=True)
    assert to_multiset(result_df, "doc_id", "n_lines_removed") == Counter(
        enumerate(expected_removed)
    )


def test_corpus_of_null_and_blank_texts_is_unchanged(documents):
    result_df = drop_repeated_lines(documents([(1, None), (2, " ")]), by_words=True)
    assert to_multiset(result_df) == Counter([(1, None, 0), (2, " ", 0)])


def test_handles_nulls_blank_lines_duplicate_rows_skew_and_long_lines(documents):
    long_line = prose(0, 60_000)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "first\n\n \nfirst\n\nfrist\n", "first\n\n \n\nfrist\n", 1),
        (4, "a repeated row", "a repeated row", 0),
        (4, "a repeated row", "", 1),
        (None, "a repeated rowx\nnameless", "nameless", 1),
        (5, long_line, long_line, 0),
        (6, f"{long_line[:200_000]}#{long_line[200_000:]}\nafter it", "after it", 1),
        (7, f"#{long_line}#", f"#{long_line}#", 0),
        (8, "=" * 5000, "=" * 5000, 0),
        (9, "=" * 5001, "", 1),
        (10, "Copyright 一", "Copyright 一", 0),
        *(
            (doc_id, f"Copyright {chr(0x4E00 + doc_id % 150)}", "", 1)
            for doc_id in range(100, 400)
        ),
    ]
    result_df = drop_repeated_lines(documents(case[:2] for case in cases))
    assert to_multiset(result_df) == Counter(
        (doc_id, text, removed) for doc_id, _, text, removed in cases
    )


def test_can_filter_on_deduplicated_text_with_many_lines(documents):
    text = "\n".join(f"{i} {i} {i}" for i in range(100_000))
    result_df = drop_repeated_lines(documents([(1, f"{text}\n0 0 0")])).where(
        "text LIKE '%9'"
    )
    assert to_multiset(result_df) == {(1, text, 1): 1}


def test_long_single_character_runs_avoid_candidate_pair_explosion(documents):
    run = "=" * 150_000
    texts = [2 * run, f"{run}={run}", f"{run}#{run}", f"#{run}{run}#"]
    result_df = drop_repeated_lines(documents(enumerate(texts)))
    assert to_multiset(result_df, "doc_id", "n_lines_removed") == Counter(
        [(0, 0), (1, 1), (2, 1), (3, 0)]
    )
