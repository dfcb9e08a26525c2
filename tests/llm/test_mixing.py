"""Mixing sources to target weights against a plain version, on small made-up rows."""

import random
from collections import Counter, defaultdict

import pytest

from centsible.llm import mixing

DOCS = "doc_id long, text string, source string, size string"


def documents(spark, rows):
    """Documents with an extra column whose name the result uses too."""
    return spark.createDataFrame([(i, t, s, "extra") for i, t, s in rows], DOCS)


def plain_targets(sizes, weights, most=3):
    """Share by weight again and again, until no source is above its limit."""
    left, target, open_ = sum(sizes.values()), {}, {s for s in sizes if weights.get(s)}
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return {s: 0.0 for s in sizes} | target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return {s: 0.0 for s in sizes} | target


def mixed(spark, rows, weights, **options):
    table = spark.createDataFrame([("b" if s is None else "a" + s, w) for s, w in weights.items()], "source_key string, weight long")
    return [r.asDict() for r in mixing.mix(mixing.sized_documents(documents(spark, rows)), table, **options).collect()]


def test_sources_give_their_exact_budgets(spark):
    rng = random.Random(5)
    # One source holds most words, some are far smaller than their share, one has no words, one no name.
    words = {"big": 40, "mid": 12, "small": 2, "tiny": 1, "é": 5, "\U0001f642": 3, None: 4, "void": 0}
    rows = [(i, " \t".join(["w"] * rng.randint(0, 2 * n)), s) for i, (s, n) in enumerate((s, n) for s, n in words.items() for _ in range(60))]
    weights = {s: 1 + i % 3 for i, s in enumerate(words)}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want = plain_targets(sizes, weights)
    got = mixed(spark, rows, weights)
    taken = defaultdict(int)
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]]) and r["taken"] == r["copies"] * r["size"] + r["part"] <= 3 * r["size"]
    assert len(got) == len(rows)
    assert {s: taken[s] for s in words} == {s: round(want[s]) for s in words}
    # At most one document of a source is cut.
    cut = Counter(r["source"] for r in got if 0 < r["part"] < r["size"])
    assert max(cut.values(), default=0) <= 1


def test_same_rows_give_the_same_mix(spark):
    rows = [(i, "a b c " * (i % 7), "xyz"[i % 3]) for i in range(200)]
    weights = {"x": 1, "y": 5, "z": 2}
    key = lambda r: (r["doc_id"], r["taken"])
    first = sorted(mixed(spark, rows, weights), key=key)
    assert sorted(mixed(spark, rows[::-1], weights), key=key) == first
    assert sorted(mixed(spark, rows, weights, seed=1), key=key) != first


def test_odd_rows(spark):
    rows = [(None, "no id", "s"), (1, None, "s"), (2, "", None), (3, "same", "s"), (3, "same", "s"), (4, "x " * 50_000, "t"), (5, "free", "u")]
    got = mixed(spark, rows, {"s": 1, "t": 1})
    assert len(got) == len(rows)
    by = {(r["doc_id"], r["source"]): r for r in got}
    assert by[1, "s"]["taken"] == by[2, None]["taken"] == 0
    assert by[5, "u"]["taken"] == 0 and by[5, "u"]["target"] == 0  # a source without a weight
    assert by[3, "s"]["taken"] == 3  # a small source is read three times, never more
    assert mixed(spark, [], {"s": 1}) == []


def test_weights_follow_code_points(spark, tmp_path):
    sources = ["b", "a", "Z", "é", "\U0001f642", "￮", None]
    documents(spark, [(i, "w " * 100, s) for i, s in enumerate(sources)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["source"]: r["target"] for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    order = sorted([s for s in sources if s is not None]) + [None]
    want = plain_targets({s: 100 for s in order}, {s: 1 + i % 3 for i, s in enumerate(order)})
    assert got == pytest.approx(want)
