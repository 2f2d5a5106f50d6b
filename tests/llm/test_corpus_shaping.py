"""Fill-in-the-middle texts, source mixtures and the filter audit against plain restatements."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.llm.fill_in_middle import LineSkipList, Marks, document_fill_in_middle, restored, with_fill_in_middle
from streamtally.llm.filter_audit import document_filter_audit, filter_interactions
from streamtally.llm.source_mixture import document_mixture, mixed_texts, mixture, source_targets, with_word_counts

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def data_folder(spark, tmp_path, rows, labels=()):
    """A folder with the given documents and labels."""
    spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


# -- fill in the middle ---------------------------------------------------------------------------
@given(st.text(alphabet="a\n\r é🙂", max_size=80))
def test_every_line_is_found_through_the_lanes(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    found = LineSkipList(text.encode())
    assert len(found) == len(lines)
    for i in range(len(lines) + 1):
        before = "".join(lines[:i])
        assert found.before(i) == (len(before), len(before.encode()))


def expected_middle(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (doc_id, len(lines), "plain", None, None, sha(text), sha(text))
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, len(lines), form, len(prefix), len(middle), sha(output), sha(text))


def test_documents_are_cut_and_restored(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab é\n\n🙂<P>SM") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "\n", "\n" * 70_000, "x" * 300_000, "one <M> two", "<", "end <P\n>"]
    folder = data_folder(spark, tmp_path, [(i - 3, t, None) for i, t in enumerate(texts)])
    got = [tuple(r) for r in document_fill_in_middle(spark, folder).collect()]
    assert sorted(got) == sorted(expected_middle(i - 3, t) for i, t in enumerate(texts))
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_shares_marks_and_clashing_columns(spark):
    marks = Marks("[[pre", "[[suf", "[[mid")
    docs = spark.createDataFrame([(i, f"a{i}\nb\nc", "mine", 1) for i in range(400)] + [(None, "a\nb", "", 2)], "doc_id long, text string, form string, output int")
    out = with_fill_in_middle(docs, percent=60, spm_percent=100, marks=marks)
    assert out.columns == ["doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars", "output"]
    assert out.where(restored(F.col("output"), F.col("form"), marks) != F.col("text")).count() == 0
    forms = Counter(r.form for r in out.collect())
    assert set(forms) == {"plain", "spm"} and 200 < forms["spm"] < 280
    assert with_fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("marks", [("", "b", "c"), ("a", "a", "b"), ("<<", "x", "y"), ("ab", "bc", "d"), ("abc", "b", "d")])
def test_marks_that_could_be_mixed_up_are_refused(marks):
    with pytest.raises(ValueError):
        Marks(*marks)


# -- source mixture -------------------------------------------------------------------------------
def expected_targets(sizes: dict, weights: dict, most=3):
    """Share out all words by weight, then the excess over each cap, until none is above."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        total = sum(weights[s] for s in free)
        above = {s for s in free if left * weights[s] / total > most * sizes[s]}
        for s in above or free:
            target[s] = float(most * sizes[s]) if above else left * weights[s] / total
        left -= sum(target[s] for s in above)
        free = free - above if above else set()
    return target


@pytest.mark.parametrize("seed", range(6))
def test_excess_of_small_sources_goes_to_the_others(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 4)) for s in "abcdefgh"} | {"": 0, None: 77}
    weights = {s: rng.choice([1.0, 2.0, 5.0]) for s in sizes}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, source_weight double")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    want = expected_targets(sizes, weights)
    assert got.keys() == want.keys()
    assert all(got[s] == pytest.approx(want[s]) for s in want)


def test_each_source_gives_its_target(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "wort " * int(10 ** rng.uniform(0, 3)), rng.choice(["big", "big", "big", "b", "", None])) for i in range(900)]
    rows += [(900, None, "big"), (901, " \t\n", "none"), (902, "one\x0btwo\x1cthree four", "few"), (903, "five", "few")]
    folder = data_folder(spark, tmp_path, rows, [(i, i % 2, 0) for i in range(0, 900, 3)])
    got = {r.doc_id: r for r in document_mixture(spark, folder).collect()}
    assert got == {r.doc_id: r for r in document_mixture(spark, folder).collect()}
    size = {i: len(re.findall(WORD, t or "")) for i, t, _ in rows}
    assert {i: r["size"] for i, r in got.items()} == size
    sizes = defaultdict(int)
    for i, _, s in rows:
        sizes[s] += size[i]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = expected_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    taken = defaultdict(int)
    for i, _, s in rows:
        assert (got[i].source_size, got[i].target) == (sizes[s], pytest.approx(target[s]))
        assert 0 <= got[i].taken <= 3 * size[i]
        if sizes[s]:
            assert got[i].taken >= target[s] // sizes[s] * size[i]
        taken[s] += got[i].taken
    assert all(abs(taken[s] - target[s]) <= 0.5001 for s in sizes)


def test_heavy_documents_are_drawn_more_often_and_ties_are_cut_in_order(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'s' source", "10L size", "if(id % 2 = 0, 3.0, 1.0) weight")
    weights = spark.createDataFrame([("s", 1.0)], "source string, source_weight double")
    drawn = mixture(docs, weights, share=0.25).where("taken > 0").groupBy((F.col("doc_id") % 2).alias("odd")).count()
    count = {r.odd: r["count"] for r in drawn.collect()}
    assert count[0] + count[1] == 1000
    # For weights 3 and 1, drawing a quarter takes 1 - x**3 and 1 - x of each half, where x**3 + x = 1.5.
    assert abs(count[0] / 2000 - 0.362) < 0.05 and abs(count[1] / 2000 - 0.138) < 0.05
    same = spark.createDataFrame([(7, "s", 4, None)] * 5, "doc_id long, source string, size long, weight double")
    assert sorted(r.taken for r in mixture(same, weights, share=0.5).collect()) == [0, 0, 2, 4, 4]
    assert mixture(docs.limit(0), weights).count() == 0


def test_mixed_texts_repeat_and_cut_documents(spark):
    texts = {1: "a b  c\nd", 2: " é f ", 3: None, 4: "g"}
    docs = spark.createDataFrame([(i, "s", t) for i, t in texts.items()], "doc_id long, source string, text string")
    mix = spark.createDataFrame([(1, 2, 3, 11), (2, 0, 1, 1), (3, 2, 0, 0), (4, 0, 0, 0)], "doc_id long, copies long, part_words long, taken long")
    got = sorted(tuple(r) for r in mixed_texts(docs, mix).collect())
    assert got == [(1, 1, "a b  c\nd"), (1, 2, "a b  c\nd"), (1, 3, "a b  c"), (2, 1, " é")]
    counted = with_word_counts(docs.withColumn("size", F.lit("old")))
    assert sorted(tuple(r) for r in counted.collect()) == [(1, "s", 4), (2, "s", 2), (3, "s", 0), (4, "s", 1)]


# -- filter audit ---------------------------------------------------------------------------------
def brute_failures(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall(WORD, text)
        yield i, source or "", {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }


def brute_audit(failed, labels):
    out = {}
    for part in {s for _, s, _ in failed}:
        docs = [(i, f) for i, s, f in failed if s == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                shapley[letter] += len(gone)
                fails = [f for _, f in docs if f[letter]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(sum(f.values()) == 1 for f in fails),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_audit_equals_running_all_orders(spark, tmp_path):
    rng = random.Random(2)

    def text():
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 5) for _ in range(rng.choice([20, 49, 50, 51, 80]))]
        words += rng.choice([[], ["#"], ["LOUD"] * 3, ["é 🙂"]])
        return " ".join(words)

    texts = [text() for _ in range(60)] + [None, "", "", "A" + "b" * 19, "A" + "b" * 18]
    rows = [(i, rng.choice(texts), rng.choice(["x", "y", "", None])) for i in range(300)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)}
    folder = data_folder(spark, tmp_path, rows, [(i, *v) for i, v in labels.items()])
    got = document_filter_audit(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == brute_audit(list(brute_failures(rows)), labels)
    assert len(got) == 3 * 120 * 5


def test_audit_of_other_filters_and_of_nothing(spark):
    rows = spark.createDataFrame([("p", True, None), ("p", True, True), ("p", False, False), (None, None, True)], "part string, x boolean, y boolean")
    got = {tuple(r) for r in filter_interactions(rows, "part", "xy").collect()}
    assert got == {
        ("p", "xy", 1, 1, 2, 0, 1, 3), ("p", "xy", 2, 1, 0, 1, 0, 1), ("p", "yx", 1, 2, 1, 0, 0, 1), ("p", "yx", 2, 1, 1, 1, 1, 3),
        (None, "xy", 1, 1, 0, 0, 0, 0), (None, "xy", 2, 0, 1, 0, 1, 2), (None, "yx", 1, 0, 1, 0, 1, 2), (None, "yx", 2, 0, 0, 0, 0, 0),
    }
    assert filter_interactions(rows.limit(0), "part", "xy").count() == 0
