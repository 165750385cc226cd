"""Which shingles count as frequent moves work between steps, never results."""

from __future__ import annotations

import random

import numpy as np

from decanter.llm import similar_documents as S
from decanter.llm.hashing import word_hashes


def test_groups_do_not_depend_on_the_frequent_shingles(spark, monkeypatch):
    # Made-up texts: families of copies that differ in a few words.
    draw = random.Random(5)
    texts = []
    for family in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([6, 30, 90]))]
        for edits in (0, 0, 1, 2, 3):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    every = np.unique(np.concatenate([S.shingles(words) for words in word_hashes([t.encode() for t in texts])]))
    found = []
    for frequent in (every[:0], every[::2], every):
        monkeypatch.setattr(S, "_frequent_shingles", lambda texts, frequent=frequent: frequent)
        found.append(sorted(S.similar_documents(docs).collect()))
    assert found[0] == found[1] == found[2]

    sets = [set(S.shingles(words).tolist()) for words in word_hashes([t.encode() for t in texts])]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [r.component_id for r in found[0]] == group
