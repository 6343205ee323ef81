from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.helpers import to_multiset, prose, random_words
from wickline.llm.jaccard import JaccardJoin, SimilarityConfig


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate near-duplicate clusters by applying word edits to earlier texts. Some clusters share a passage."""
    rng = random.Random(seed)
    passage, texts = random_words(rng, 25), []
    for _ in range(14):
        cluster = [random_words(rng, rng.randint(1, 70)) + passage * rng.randint(0, 1)]
        for _ in range(rng.randint(0, 30)):
            words = list(rng.choice(cluster))
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
            cluster.append(words)
        texts += map(" ".join, cluster)
    return texts + [
        " ".join(rng.choices("aAb", k=rng.randint(0, 12))) for _ in range(120)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(2, 0.6, orders=1),
        SimilarityConfig(3, 0.9, orders=5),
    ],
)
def test_pairs_and_components_match_brute_force(documents, similarity):
    texts = make_near_duplicate_texts(similarity.shingle_words)
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    scores = {
        (a, b): Fraction(len(x & y), len(x | y) or 1)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    }
    edges = [
        pair
        for pair, score in scores.items()
        if score >= Fraction(str(similarity.threshold))
    ]
    roots = list(range(len(texts)))
    while unmerged := [pair for pair in edges if roots[pair[0]] != roots[pair[1]]]:
        for a, b in unmerged:
            roots[a] = roots[b] = min(roots[a], roots[b])

    join = JaccardJoin(documents(enumerate(texts)), similarity)
    expected = Counter(
        (n, len(shingle_sets[n]), root, roots.count(root), n == root)
        for n, root in enumerate(roots)
    )
    assert to_multiset(join.groups()) == expected
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert to_multiset(join.copies()) == Counter(enumerate(canonical_ids))
    expected_pairs = [
        (a, b, float(scores[a, b]))
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert to_multiset(join.pairs()) == Counter(expected_pairs)


def test_handles_inclusive_threshold_and_edge_case_rows(documents):
    base = random_words(random.Random(0), 14)
    long_text = prose(1, 120_000)
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base[:12])),
        (3, " ".join(base[3:])),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    rows += [
        (7, "Two\tWORDS"),
        (8, "two words"),
        (8, "two words"),
        (None, "two words"),
        (9, "É"),
        (10, "é"),
    ]
    rows += [
        (11, long_text + " tail"),
        (12, long_text),
        (None, "nameless"),
        (1, "another text under a used id"),
    ]
    join = JaccardJoin(documents(rows))
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 7),
        (8, 7),
        (None, 7),
        (9, 9),
        (10, 10),
    ]
    expected += [(11, 11), (12, 11), (None, None), (1, 1)]
    assert to_multiset(join.groups(), "doc_id", "component_id") == Counter(expected)
    retained_rows = [
        row for row in rows if row[0] not in (2, 12) and row[1] != "two words"
    ]
    assert to_multiset(join.representatives()) == Counter(retained_rows)


def test_candidate_count_stays_linear_for_near_duplicates_and_shared_passages(
    documents, monkeypatch
):
    rng, candidate_counts = random.Random(2), []
    base = random_words(rng, 150)
    passage = random_words(rng, 85)
    near_duplicates = [
        [*base[: i % 150], f"changed{i}", *base[i % 150 + 1 :]] for i in range(900)
    ]
    passage_docs = [passage + random_words(rng, 15) for _ in range(900)]
    original_verified = JaccardJoin._verified

    def verified_spy(self, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verified(self, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    groups_df = JaccardJoin(
        documents(enumerate(map(" ".join, near_duplicates + passage_docs)))
    ).groups()
    assert to_multiset(groups_df, "component_size") == {(900,): 900, (1,): 900}
    assert sum(candidate_counts) < 5 * len(near_duplicates)
