import random
from fractions import Fraction
from itertools import combinations

import pytest

from hireloom.llm import near_dedup
from hireloom.llm.near_dedup import SimilarityRule
from tests.llm.corpus import edited, generate_words


def brute_force_near_dedup(rows, rule):
    shingles = {}
    for doc_id, text in rows:
        words, n = (text or "").encode().lower().split(), rule.shingle_words
        starts = range(max(len(words) - n + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + n]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and len(left & right) >= Fraction(str(rule.threshold)) * len(
            left | right
        ):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc: min_root if root == max_root else root
                for doc, root in components.items()
            }
    return sorted(
        (doc, len(shingles[doc]), root, doc == root) for doc, root in components.items()
    )


def generate_near_duplicates(rng):
    """Generate copies just above and below the threshold, an edit chain and shared boilerplate."""
    edit_words = generate_words(rng, 3_000, 10**9)
    texts = []
    for num_copies, max_edits in ((2, 6), (3, 9), (6, 9), (40, 8), (150, 14)):
        original = generate_words(rng, 120)
        texts += [
            edited(rng, original, rng.randint(1, max_edits), edit_words)
            for _ in range(num_copies)
        ]
    for _ in range(40):
        texts.append(edited(rng, texts[-1], 2, edit_words))
    boilerplate = generate_words(rng, 100)
    texts += [boilerplate + generate_words(rng, rng.randrange(40)) for _ in range(60)]
    texts += [generate_words(rng, rng.randrange(9), 3) for _ in range(80)] + [
        texts[0]
    ] * 180
    return list(
        zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts), strict=True)
    )


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="sketch_size"):
        SimilarityRule(threshold=0.1, sketch_size=16)
