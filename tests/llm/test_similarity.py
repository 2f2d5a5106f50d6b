"""Joins and searches against plain restatements, on small invented rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm import jaccard_join, vector_search
from streamtally.llm.benchmark_overlap import Items, overlaps, without_overlaps
from streamtally.llm.jaccard_join import linked_documents, one_of_each_group
from streamtally.llm.repeated_passages import COVER, PERIOD, without_repeated_passages
from streamtally.llm.vector_search import Best, nearest, scaled_vectors
from streamtally.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, extra string, first long"


def invented(seed, n, words):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(words)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with near copies, shared passages, repeats and odd ones; made up for these tests."""
    rng = random.Random(7)
    texts = invented(1, 12, 120)
    shared = invented(2, 1, 70)[0]
    for base in texts[:6]:
        for edits in (0, 1, 2, 4, 9):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(words))
    texts += [f"{a}\n{shared}\t{b}" for a, b in zip(invented(3, 4, 40), invented(4, 4, 33), strict=True)]
    texts += [None, "", " \n ", "one", "one", "two words", "TWO words", "é è é è", "a " * 3000, "b " * 60 + "a " * 200]
    return [(i, t, "x", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("percent", [90, 80, 70])
@pytest.mark.parametrize("size", [1, 2, 4, 5, 7, 10, 19, 40, 190, 900, 4000])
def test_sets_at_the_very_limit_share_a_signature(size, percent):
    rng = np.random.default_rng(size)
    for _ in range(5 if size > 500 else 40):
        whole = rng.integers(0, 1 << 63, size).astype(np.uint64)
        other = whole.copy()
        changed = size * (100 - percent) // (100 + percent)  # as many as the similarity allows
        other[:changed] = rng.integers(0, 1 << 63, changed).astype(np.uint64)
        for near in (other, whole[size * (100 - percent) // 100 :]):
            values = np.concatenate((np.sort(whole), np.sort(near)))
            found, whose = jaccard_join.signatures(values, np.array([0, size, len(values)]), percent)
            assert len(np.intersect1d(found[whose == 0], found[whose == 1]))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1000), (5, 80, 1000), (5, 80, 2)])
def test_links_and_components_equal_those_of_all_pairs(spark, rows, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    monkeypatch.setattr(jaccard_join, "BLOCK_BITMAPS", block)
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in linked:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in linked_documents(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), root[i], links[i]) for i in sets}
    if size == 5:
        kept = one_of_each_group(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i in root if root[i] == i}


def test_every_shift_is_a_difference_of_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_go_from_later_documents_only(spark, rows):
    first, words = {}, {i: WORD.findall(t or "") for i, t, *_ in rows}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    got = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = [w for k, w in enumerate(own) if k not in gone]
        assert (WORD.findall(got[i].text or ""), got[i].words_before, got[i].words_removed) == (kept, len(own), len(gone))
        if not gone:
            assert got[i].text == rows[i][1]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_benchmark_items_are_found_with_few_edits_and_case_changes(spark):
    items = invented(5, 3, 40)
    around = invented(6, 6, 50)
    changed = items[1].replace("w1", "v1", 1).replace("w2", "ww2", 1)
    rows = [
        (1, f"{around[0]} {items[0]} {around[1]}"),
        (2, f"{around[2]} {changed.upper()}"),
        (3, around[3]),
        (4, f"{around[4]} {items[2][:60]} {around[5]}"),
        (5, None),
        (6, ""),
        (None, items[0]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in overlaps(docs, benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1)}
    assert rows[0][1][got[1, 0].start : got[1, 0].end] == items[0]
    assert 0 < got[2, 1].edits <= 2
    assert {r.doc_id for r in without_overlaps(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_short_benchmark_items_are_found(spark):
    items = ["Who wrote Faust?", "What is the capital of Peru?", " 2+2=?\n", "Lima", "été", "日本", "Lima", " \n", ""]
    texts = [
        "Say: who wrote Faust? Goethe.",
        "what is the capitol of Peru?",
        "So 2+2=? It is 4",
        "“Lima” or lima",
        "Limabean, alima, li ma",
        "Un été.",
        "répété étés",
        "私は日本人",
        "Li",
        "ma",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in overlaps(docs, benchmark).collect())
    quoted = [(3, item, start, start + 4, 0) for item in (3, 6) for start in (3, 14)]
    assert got == [(0, 0, 5, 21, 0), (1, 1, 0, 28, 1), (2, 2, 3, 8, 0), *quoted, (5, 4, 3, 8, 0), (7, 5, 6, 12, 0)]
    assert {r.doc_id for r in without_overlaps(docs, benchmark).collect()} == {4, 6, 8, 9, 10}


def least_edits(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for c in item:
        last, row[0] = row[0], row[0] + 1
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_overlaps_equal_aligning_everything():
    # Invented items, some with blanks to fill in, one of blanks only.
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    items = [" ".join(word() for _ in range(rng.randrange(8, 16))) + rng.choice(["", " " + "_" * 20, "_" * 30 + " end"]) for _ in range(12)] + ["_" * 50]
    texts = ["_" * 400, "_" * 15 + " a", "-" * 300]
    for item in items:
        for edits in (0, 1, 2, 3, 5, 8):
            letters = list(item)
            for _ in range(edits):
                at = rng.randrange(len(letters))
                letters[at : at + 1] = rng.choice([[], ["x"], [letters[at], "y"]])
            texts.append(f"{word()} {word()} {''.join(letters)} {word()} ____________ {word()}")
    found = {(t, i) for t, i, *_ in Items(np.arange(len(items)), items, 4).passages(pa.array(texts))}
    want = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if least_edits(item, text) <= len(item) * 4 // 100}
    assert found == want


def test_a_long_blank_gives_no_candidates():
    items = Items(np.arange(10), [f"the capital of country {i} is called " + "_" * 25 for i in range(10)], 4)
    blank = np.frombuffer(b"_" * 1_000_000, np.uint8)
    assert list(items.candidates(blank, np.array([0, len(blank)]))) == []


def test_nearest_vectors_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 24)).astype(np.float32))]
    vectors += [(300 + i, vectors[3][1]) for i in range(30)]  # ties
    odd = [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24)]
    scaled = scaled_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    whole = np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    got = nearest(scaled, scaled.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 330, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(330) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == expected
    assert nearest(scaled.limit(0), scaled.limit(0), 5).count() == 0


def test_large_components_keep_exact_scores_and_lengths_do_not_mix(spark):
    # 4e7 scaled by 64 is above 32 bits, and products of 3e8 are above 53.
    vectors = {1: [4e7, 1.0], 2: [4e7, 2.0], 3: [3e8, 1.0], 4: [1.0, 1.0], 5: [1e18, 0.0], 6: [1.0, 1.0, 1.0], 7: [2.0, 0.0, 0.0], 8: []}
    scaled = scaled_vectors(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    got = nearest(scaled, scaled, 9).collect()
    want = {}
    for a, x in vectors.items():
        for b, y in vectors.items():
            if a != b and len(x) == len(y):
                want[a, b] = min(2**63 - 2, sum(int(64 * p) * int(64 * q) for p, q in zip(x, y, strict=True)))
    assert {(r.query_id, r.vec_id): r.score for r in got} == want
    for q in {a for a, _ in want}:
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == sorted((b for a, b in want if a == q), key=lambda b: (-want[q, b], b))


def test_bounds_spare_most_products_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(20, 8)), 8, axis=1)
    vectors = np.floor(64 * (centres[rng.integers(20, size=6000)] + 0.1 * rng.normal(size=(6000, 64))))
    multiplied = []
    exact = vector_search.exact_products
    monkeypatch.setattr(vector_search, "exact_products", lambda *a: multiplied.append(len(a[2])) or exact(*a))
    best = Best(np.arange(200), vectors[:200], 5)
    for start in range(0, 6000, 500):
        best.add(np.arange(start, start + 500), vectors[start : start + 500])
    scores = (vectors[:200] @ vectors.T).astype(int)
    scores[np.arange(200), np.arange(200)] = -(2**62)
    assert (best.scores == -np.sort(-scores, axis=1)[:, :5]).all()
    assert sum(multiplied) < 0.3 * 200 * 6000
