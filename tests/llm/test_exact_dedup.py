from __future__ import annotations

import random
from collections import Counter, defaultdict

from tests.llm.helpers import to_multiset, prose
from wickline.llm.exact_dedup import mark_exact_duplicates


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    expected = Counter()
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        expected.update(
            (*row, members[0][0], len(members), rank == 0)
            for rank, row in enumerate(members)
        )
    return expected


def test_groups_match_reference_at_every_digit_boundary(documents):
    rng = random.Random(0)
    texts = [
        "a" * length + suffix
        for length in range(40)
        for suffix in ("", " ", "b", "\x00")
    ]
    texts += [
        "".join(rng.choices("aé \n\xa0😀", k=rng.randint(0, 5))) for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    assert to_multiset(
        mark_exact_duplicates(documents(rows), first_digit_bytes=1)
    ) == reference_exact_dedup(rows)


def test_handles_nulls_ties_duplicate_rows_skew_and_long_texts(documents):
    long_text = prose(0, 150_000)
    rows = list(
        enumerate(
            [
                None,
                "",
                " \t\r\n\x0b\x0c",
                long_text,
                long_text + " ",
                long_text + ".",
                long_text[:-1] + "!",
            ]
        )
    )
    rows += [(8, "twice"), (8, "twice"), (8, "same id"), (9, "unnamed")]
    rows += [(None, "twice"), (None, "un named"), (None, "z")]
    rows += [(doc_id, "a third of all rows") for doc_id in range(100, 400)]
    assert to_multiset(mark_exact_duplicates(documents(rows))) == reference_exact_dedup(
        rows
    )


def test_ignores_only_specified_characters(documents):
    marked_df = mark_exact_duplicates(
        documents(enumerate(["a b", "ab", "a-b"])), ignored="-"
    )
    assert dict(marked_df.select("doc_id", "keep_id").collect()) == {0: 0, 1: 2, 2: 2}
