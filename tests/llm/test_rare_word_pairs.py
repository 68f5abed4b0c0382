"""Rare-word candidates against all pairs of made-up texts."""

import itertools
import random
from collections import Counter

from autotrove.llm.near_duplicates import _pairs_by_rare_words


def test_no_passing_pair_is_lost(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for size in (5, 9, 40, 200):
        base = [rng.choice(vocabulary[:30] if size == 40 else vocabulary) for _ in range(size)]
        for changes in [0, 0, 1, 2, 3, *range(size // 20, size // 4, max(1, size // 40))]:
            text = list(base)
            for _ in range(changes):
                at = rng.randrange(len(text))
                text[at:at + 1] = rng.choice([[], [rng.choice(vocabulary)], [text[at], "new"]])
            texts.append(text or ["w1"])
    # A very long text of one word has counts beyond what a profile holds.
    texts += [["same"] * 30_000, ["same"] * 25_000, ["same"] * 100]
    rows = [(i, i % 7, " ".join(t)) for i, t in enumerate(texts)]
    found = {tuple(r) for r in _pairs_by_rare_words(spark.createDataFrame(rows, "id long, component long, text string")).collect()}
    bags = [Counter(t) for t in texts]
    passing = set()
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = (bags[a] & bags[b]).total()
        if a % 7 != b % 7 and shared >= 0.8 * (len(texts[a]) + len(texts[b]) - shared):
            passing.add((a, b))
    assert len(passing) > 50 and passing <= found
    assert len(found) < len(texts) * (len(texts) - 1) / 4
