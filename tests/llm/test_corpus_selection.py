"""Sharding, mixing, URL rules, near copies and benchmark passages on small tables built here."""

import hashlib
import itertools
import random
import re

import pytest
from decanter.llm.components import connected_components
from decanter.llm.contamination import mark_contamination
from decanter.llm.jobs import mix_sources
from decanter.llm.mixing import plan_mix, training_order
from decanter.llm.sharding import assign_shards
from decanter.llm.similar_documents import similar_documents
from decanter.llm.similar_lines import drop_repeated_lines
from decanter.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string, shard string, score double"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, words):
    return " ".join(rng.choice(["the", "of", "And"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}é" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, edited copies, repeated rows, nulls and one long text."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([1, 3, 5, 9, 40, 200])) for _ in range(60)]
    for base in texts[:30]:
        words = base.split()
        for _ in range(2):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[5]] * 6 + [None, "", " \n\t ", "\n", prose(rng, 30_000), "Ünï", "a b c d"]
    made = [(i, t, rng.choice(["a", "b", "ü", None]), "old", 0.5) for i, t in enumerate(texts)]
    return made + made[:2]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_shards_fit_the_limit_and_keep_every_row(docs, rows):
    found = assign_shards(docs, 3_000).select("text", "shard", "shard_bytes", "shard_docs").collect()
    assert len(found) == len(rows)
    for shard, members in itertools.groupby(sorted(found, key=lambda r: r.shard), key=lambda r: r.shard):
        members = list(members)
        size = sum(len((m.text or "").encode()) for m in members)
        assert (size, len(members)) == (members[0].shard_bytes, members[0].shard_docs)
        assert size <= 3_000 or len({m.text for m in members}) == 1
    names = sorted({r.shard for r in found})
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_mix_meets_each_target(docs, rows):
    found = plan_mix(docs, cycle=(3.0, 1.0, 2.0)).collect()
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)
    sources = {r.source: (r.source_size, r.target) for r in found}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in sources.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in found if r.source == source) - target) < 1
    assert all(r.taken <= 2 * r["size"] for r in found)


def test_mix_with_one_full_pass_loses_no_document(docs):
    planned = plan_mix(docs, cycle=(3.0, 1.0), budget=1.25, min_epochs=1)
    ordered = training_order(planned)
    assert ordered.columns == docs.columns
    assert ordered.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_only_sources_below_their_weight_repeat(spark):
    rows = [(i, "ten words " * 5, source) for i, source in enumerate("a" * 10 + "b" * 50 + "c" * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def targets(budget, **bounds):
        return {r.source: round(r.target, 6) for r in plan_mix(docs, cycle=(3.0, 1.0, 2.0), budget=budget, **bounds).collect()}

    assert targets(1.25, min_epochs=1) == {"a": 200, "b": 500, "c": 175}
    assert targets(1.0, min_epochs=1) == {"a": 100, "b": 500, "c": 100}
    assert targets(3.0) == {"a": 200, "b": 1000, "c": 200}
    assert targets(0.6) == {"a": 200, "b": 73.333333, "c": 146.666667}


def test_weights_that_rise_place_documents_late(spark):
    docs = spark.createDataFrame([(i, "four words of text", "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 0.1, 2.0), ("b", 2.0, 0.1)], "source string, start_weight double, end_weight double")
    means = {r[0]: r[1] for r in plan_mix(docs, weights, budget=1.0, max_epochs=1).selectExpr("source", "positions[0] p")
             .groupBy("source").avg("p").collect()}
    assert means["a"] > means["b"]


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, "four words of text", "ab"[i % 2], i, i, i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start_weight long, end_weight long, source_key long, weight long")
    found = plan_mix(docs, cycle=((1.0, 3.0), 2.0)).select(*docs.columns)
    assert sorted(map(tuple, found.collect())) == rows


def test_the_mix_job_returns_documents_in_training_order(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = mix_sources(spark, str(tmp_path)).collect()
    times = [r.positions[0] if r.positions else 2.0 for r in found]
    assert times == sorted(times) and len(found) == len(rows)
    constant = plan_mix(docs, cycle=(3.0, 1.0, 2.0)).collect()
    assert {(r.source_size, r.target) for r in found} == {(r.source_size, r.target) for r in constant}
    assert sum(r.taken for r in found) == sum(r.taken for r in constant)
    assert sorted(r.positions for r in found) != sorted(r.positions for r in constant)


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://A.Example.ORG/en/12?q", "http://notexample.org/en/1", "https://org", "x.org/en/1", None, "",
            "http://org/#a://b", "ftp://example.org/en/1#x", "http://example.org./en/1"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    rule = ("example.org/en/1", "block")
    assert found == {0: rule, 1: ("org/", "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: ("org/", "allow"), 7: rule, 8: (None, "allow")}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(rows):
    """``doc_id, n_shingles, component_id`` by comparing all pairs."""
    sets = [(r[0], shingle_set(r[1])) for r in rows]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets, 2) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    group, before = {i: i for i, _ in sets}, None
    while group != before:  # spread the smallest id until nothing changes
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sorted((i, len(s), group[i]) for i, s in sets)


def test_similar_documents_match_brute_force(docs, rows):
    assert sorted(map(tuple, similar_documents(docs).collect())) == linked_groups(rows)


def test_edited_copies_that_mostly_do_not_link(spark):
    rng = random.Random(5)
    rows = []
    for family in range(2):
        base = prose(rng, 300).split()
        for i in range(140):
            words = list(base)
            for place in rng.sample(range(300), rng.choice([2, 3, 4, 4, 5, 5, 6, 7, 8])):
                words[place] = f"edit{rng.random()}"
            rows.append((1000 * family + i, " ".join(words)))
    expected = linked_groups(rows)
    assert 20 < len({c for _, _, c in expected}) < len(rows)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_benchmark_passages_match_brute_force(spark, docs, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    long = next(r[1] for r in rows if len(words(r[1])) == 200).split()
    items = [(1, " ".join(long[20:45])), (2, " ".join(long[30:39] + ["other"] + long[50:61])), (10, "a-b  C"), (3, None), (4, "--"), (1, "a b c d")]
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = []
    for key, text, *_ in rows:
        own, hit, ids = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= names
        expected.append((key, len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(), bool(hit)))
    found = mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect())) == sorted(expected)


def test_repeated_lines_go_but_the_earliest(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [f"{line}\nshort line", f"{line} eleven\nshort line\nkept here now", f"{line.replace('four', 'FIVE')}\nx", None, "",
             f"{line.replace('two', 'a').replace('six', 'b')}"]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: texts[0], 1: "kept here now", 2: "x", 3: None, 4: "", 5: texts[5]}


def test_short_lines_repeat_like_long_ones(spark):
    def repeats(a, b):
        a, b = sorted((a.lower().split(), b.lower().split()), key=len)
        if len(a) == len(b):
            return a == b or len(a) > 1 and sum(x != y for x, y in zip(a, b)) == 1
        return bool(a) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))

    rng = random.Random(5)
    lines = [" ".join(rng.choices([f"w{i}" for i in range(12)], k=rng.choice([0, 1, 2, 3, 4, 5, 9, 10]))) for _ in range(150)]
    nine = "a b c d e f g h i"
    lines += ["Menu", "menu ", "", "", nine, f"{nine} j", "- ", "-"]
    expected = [line for i, line in enumerate(lines) if not any(repeats(line, other) for other in lines[:i] if line.strip())]
    texts = ["\n".join(lines[i:i + 20]) for i in range(0, len(lines), 20)]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [line for r in found if r.n_removed < r.n_lines for line in r.text.split("\n")] == expected
    assert sum(r.n_removed for r in found) == len(lines) - len(expected)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for found in (assign_shards(none, 100), plan_mix(none), similar_documents(none), mark_contamination(none, bench), drop_repeated_lines(none)):
        assert found.count() == 0
    assert mark_contamination(docs, bench).where("contaminated").count() == 0
