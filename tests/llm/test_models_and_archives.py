"""Language and toxicity models, nearest neighbours and archives on small tables built here."""

import hashlib
import random

import numpy as np

from decanter.llm import toxicity
from decanter.llm.archives import decode_record, encode_record, read_archives, write_archives
from decanter.llm.language import identify_languages, train_languages
from decanter.llm.neighbours import nearest_neighbours
from decanter.llm.toxicity import score_toxicity, train_toxicity

SYLLABLES = {"en": ["the", "ing", "th", "er", "on"], "de": ["sch", "ü", "ein", "ich", "ß"], "fr": ["eau", "é", "que", "oi", "ou"]}


def invented(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    known = [(invented(rng, lang), lang) for lang in SYLLABLES for _ in range(20)] + [(None, "en"), ("x", None)]
    model = train_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = [(invented(rng, lang), lang) for lang in SYLLABLES for _ in range(10)]
    asked += [(None, "und"), ("", "und"), ("12 .,", "und"), (invented(rng, "de", 400_000), "de")]
    found = identify_languages(spark.createDataFrame(asked, "text string, score string"), model).collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in asked]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame([("a",)], "text string"), nothing).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark):
    """The insult is the only invented sign of toxic texts."""
    rng = random.Random(2)

    def text(toxic):
        words = invented(rng, "en", 60).split()
        return " ".join(words[:20] + ["Numbskull"] * toxic + words[20:])

    known = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(None, 0), ("x", None)]
    model = train_toxicity(spark.createDataFrame(known, "text string, toxic int"))
    asked = [(text(i % 2), i % 2) for i in range(40)] + [(None, 0), ("", 0), (text(1) + " on" * 600_000, 1)]
    found = score_toxicity(spark.createDataFrame(asked, "text string, toxic int"), model).collect()
    assert [r.predicted for r in found] == [toxic for _, toxic in asked]
    nothing = train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert score_toxicity(spark.createDataFrame([("a",)], "text string"), nothing).first().score == 0


def test_copies_and_missing_texts_do_not_sway_toxicity(spark, monkeypatch):
    """The texts are made up for the test."""
    rng = random.Random(6)
    known = [(invented(rng, "en") + " numbskull" * (i % 2), i % 2) for i in range(300)]
    extra = [(None, 0), ("", 0), (" \n", 1)] * 200 + known[:1] * 500
    plain, swamped = (train_toxicity(spark.createDataFrame(rows, "text string, toxic int")) for rows in (known, known + extra))
    assert np.array_equal(plain.grams, swamped.grams)
    assert np.allclose(plain.weights, swamped.weights) and np.isclose(plain.intercept, swamped.intercept)

    learned = []
    fit = toxicity._fit_logistic
    monkeypatch.setattr(toxicity, "_fit_logistic", lambda found, *rest: learned.append(len(found)) or fit(found, *rest))
    monkeypatch.setattr(toxicity, "TRAINING_DOCS", 150)
    train_toxicity(spark.createDataFrame(known + extra, "text string, toxic int"))
    assert 0 < learned[0] <= 150


def test_neighbours_reach_the_recall_of_nine_tenths(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1200, 16)).astype(float)
    points[700:900] = points[3]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] + [1.0] * 15), (5400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    assert {r.query_id for r in found} == set(range(0, 1200, 100))
    hits = 0
    for q in range(0, 1200, 100):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1200), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 120


def test_few_vectors_of_a_length_are_all_compared(spark):
    rng = np.random.default_rng(5)
    groups = {size: rng.normal(size=(size, length)) for length, size in enumerate((1, 5, 30, 60, 200), start=20)}
    rows = [(1000 * size + i, p.tolist()) for size, points in groups.items() for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 1000 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {1000 * size: [1000 * size + int(i) for i in np.argsort(((p - p[0]) ** 2).sum(1))[1:11]]
                     for size, p in groups.items() if size > 1}


def test_every_query_gets_as_many_neighbours_as_asked(spark):
    points = np.random.default_rng(6).normal(size=(600, 16))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=590).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {q: 590 for q in range(0, 600, 100)}


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>" * 30] * 5 + ["same"] * 3 + [None, "", "<b>" * 400_000]
    rows = [(10 - i, f"http://x/{i}\r\nWARC-Type: none", h) for i, h in enumerate(html)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "new"))
    found = {r.record_id: r for r in read_archives(spark, str(tmp_path / "new")).collect()}
    for key, _, text in rows:
        payload, r = (text or "").encode(), found[f"<urn:page:{key}>"]
        first = 6 if key > 6 else None
        assert r.problem is None and r.payload_bytes == len(payload)
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert r.payload == (None if first else payload)


def test_damaged_records_are_named():
    """The damage is made up for the test."""
    sound = encode_record(1, "http://x", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert decode_record(sound)["problem"] is None
    assert "digest" in decode_record(sound.replace(b"abc", b"abd"))["problem"]
    assert "length" in decode_record(sound[:-5])["problem"]
    assert decode_record(b"")["problem"] == "not a WARC record"
