"""Vector clusters, byte-pair tokens and ranked documents against plain versions, on small tables built here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from decanter.llm import ranking
from decanter.llm.centroids import build_tree, cluster_vectors, nearest_centroids
from decanter.llm.ranking import rank_documents
from decanter.llm.tokens import add_token_digest, decode_tokens, encode_texts, read_vocabulary

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors on a coarse grid, so that ties are common, with unusable ones between."""
    rng = random.Random(4)
    made = [(i, [rng.randrange(-6, 6) / 8 + 1 / 1024 for _ in range(4)], "x") for i in range(400)]
    made += [(400 + i, made[7][1], None) for i in range(150)] + made[:3]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [1.0, float("inf"), 0.0, 0.0]]
    return made + [(900 + i, v, "x") for i, v in enumerate(odd)]


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        joined = [(nearest(v)[1], v) for _, v in kept]
        for c in range(len(centroids)):
            own = [v for n, v in joined if n == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[c]
    return sorted((i, *reversed(nearest(v)), centroids[nearest(v)[1]]) for i, v in kept)


@pytest.mark.parametrize("clusters", [3, 20])
def test_clusters_equal_plain_version(spark, vectors, clusters):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(table, clusters=clusters, rounds=3, length=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == plain_clusters(vectors, clusters, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for c in {r.cluster for r in found}:
        assert {r.cluster_inertia for r in found if r.cluster == c} == {sum(r.distance for r in found if r.cluster == c)}


def test_few_and_no_vectors(spark, vectors):
    table = spark.createDataFrame(vectors[:2], "vec_id long, embedding array<float>, cluster string")
    assert [r.distance for r in cluster_vectors(table, length=4).collect()] == [0, 0]
    assert cluster_vectors(table.limit(0), length=4).collect() == []


def test_tree_finds_the_nearest_centroid_and_smaller_numbers_first():
    rng = np.random.default_rng(1)
    for scale in (3, 1 << 20):
        centroids, points = rng.integers(-scale, scale, (50, 3)), rng.integers(-scale, scale, (3000, 3))
        every = ((points[:, None] - centroids) ** 2).sum(2)
        nearest, distance = nearest_centroids(points, centroids, build_tree(centroids))
        assert (nearest == every.argmin(1)).all() and (distance == every.min(1)).all()


def odd_texts():
    rng = random.Random(5)
    signs = [" ", "  ", "\n", "a", "'s", "don't", "é", "é", "中文", "12", "½", "!?", "<|endoftext|>", "<|end", "\x1c", "\x85", "　",
             "՘", "\U00010940", "\U0001F600", "\x00", "the", "The"]
    made = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(2000)]
    made += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(500)]
    return [*made, "", None, "ab" * 50_000, "x " * 50_000, *made[:20]]


def test_tokens_equal_the_public_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, pairs = tokenizers.Tokenizer.from_file(path), read_vocabulary(path)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "tokens long, text string")
    coded = add_token_digest(encode_texts(docs, pairs, tokens="ids"), "ids", "digest")
    found = decode_tokens(coded, pairs, "ids", "decoded").collect()
    assert len(found) == len(texts)
    for row in found:
        ids = reference.encode(texts[row.tokens] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == reference.decode(ids, skip_special_tokens=False) == (row.text or "")
        assert row.digest == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()


def test_any_tokens_decode_like_the_public_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, pairs, rng = tokenizers.Tokenizer.from_file(path), read_vocabulary(path), random.Random(6)
    rows = [([rng.randrange(50_300) for _ in range(rng.randrange(9))],) for _ in range(2000)]
    found = decode_tokens(spark.createDataFrame([*rows, (None,)], "tokens array<int>"), pairs).collect()
    assert [r.text for r in found] == [reference.decode(r[0], skip_special_tokens=False) for r in rows] + [None]


def plain_ranking(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, words = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranking_equals_plain_version(spark, monkeypatch):
    """Made-up texts: common and rare words, many copies, repeated rows and texts without words."""
    monkeypatch.setattr(ranking, "HEAD_ROWS", 20)
    rng = random.Random(7)

    def text(words):
        return " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" if rng.random() < 0.8 else rng.choice(["Über", "THE", "中文", "x-y"]) for _ in range(words))

    texts = [text(rng.choice([1, 4, 30, 300])) for _ in range(300)]
    docs = list(enumerate([*texts, *[texts[9]] * 60, None, "", "?! _", text(20_000)]))
    docs += [*docs[:5], (None, texts[3])]
    items = [(i, text(12)) for i in range(30)] + [(90, texts[9]), (91, "none-such"), (92, None), (93, ""), (94, "..."), (None, "the")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items + items[:2]], "item_id long, text string, rank int")
    found = rank_documents(table, asked)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    plain = sorted(plain_ranking(docs, [i for i in items if i[0] is not None], 10)) + plain_ranking(docs, items[-1:], 10)
    assert sorted(map(tuple, found.collect()), key=key) == plain
    monkeypatch.setattr(ranking, "PART_CHARS", 300)
    assert sorted(map(tuple, rank_documents(table, asked).collect()), key=key) == plain
    assert rank_documents(table.limit(0), asked).collect() == rank_documents(table, asked.limit(0)).collect() == []
