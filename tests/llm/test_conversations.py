"""Repair of chat transcripts against brute force, on small made-up turns."""

import hashlib
import itertools
import random
import re

from centsible.llm import conversations as repair

TURNS = "conv_id long, turn long, role string, text string, edit string"


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every edit of every turn; ``turns`` are (role, text, fault)."""
    ways = {"": (0, "", ())}  # initials so far, shortened to what the grammar can tell apart
    short = lambda roles: roles if len(roles) < 2 else ("x" + "ua"[: 1 + (roles[-1] == "a")])

    def add(best, roles, way):
        if re.fullmatch("s?(ua)*u?", roles.replace("x", "")) and (short(roles) not in best or way[:2] < best[short(roles)][:2]):
            best[short(roles)] = way

    def insert(ways):
        best = dict(ways)
        for _ in range(3):
            for roles, (cost, audit, out) in list(best.items()):
                for role in ("user", "assistant"):
                    add(best, roles + role[0], (cost + 5, audit + "I", (*out, (role, ""))))
        return best

    for role, text, fault in turns:
        best = {}
        for roles, (cost, audit, out) in insert(ways).items():
            add(best, roles, (cost + 2, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            add(best, roles + (role[:1] if role[:1] in "sua" and role else "?"), (cost, audit + "K", (*out, (role, text))))
            for other in ("user", "assistant"):
                add(best, roles + other[0], (cost + 1, audit + "R", (*out, (other, text))))
        ways = best
    ends = [way for roles, way in insert(ways).items() if roles == "" or roles.endswith("a")]
    return min(ends, key=lambda way: way[:2])


def plain_report(rows):
    """All columns of the report for the (turn, role, text) rows of one conversation."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, turns = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    cost, audit, out = cheapest(turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }, out


def test_best_edits_of_all_short_conversations():
    faults = {"d": ("user", "", "blank")} | {
        sign: ({"s": "system", "u": "user", "a": "assistant", "o": "other"}[sign.lower()], "x", "truncated" if sign.isupper() else None)
        for sign in "suaoSUAO"
    }
    assert len(repair.automaton()[0]) < 1000
    for n in range(5):
        for signs in itertools.product(repair.SIGNS, repeat=n):
            assert repair.best_edits("".join(signs)) == cheapest([faults[s] for s in signs])[:2]


def conversations(seed=6):
    rng = random.Random(seed)
    texts = ["Fine.", "Yes!", "Really?\n", "cut off", "", " \t", None, "é 漢字.", "v. 2"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", "umpire", ""]
    out = {}
    for conv in [None, *range(60)]:
        turns = [rng.choice([None, *range(12)]) if rng.random() < 0.2 else k for k in range(rng.choice([1, 2, 5, 9, 30]))]
        out[conv] = [(t, rng.choice(roles) if rng.random() < 0.4 else roles[k % 2], rng.choice(texts)) for k, t in enumerate(turns)]
    return out


def table(spark, own):
    return spark.createDataFrame([(c, *row, "extra") for c, rows in own.items() for row in rows], TURNS)


def test_report_equals_brute_force(spark):
    own = conversations()
    # An empty role has no initial, which the plain version can't tell from no turn at all.
    own = {c: [(t, r or None, x) for t, r, x in rows] for c, rows in own.items()}
    got = {r["conv_id"]: r.asDict() for r in repair.repair_report(table(spark, own)).collect()}
    assert set(got) == set(own)
    for c, rows in own.items():
        assert {k: v for k, v in got[c].items() if k != "conv_id"} == plain_report(rows)[0], c


def test_repaired_turns_alternate(spark):
    own = conversations(7)
    got = {c: [] for c in own}
    for r in repair.repair_conversations(table(spark, own)).collect():
        got[r["conv_id"]].append((r["turn"], r["role"], r["text"], r["edit"]))
    for turns in got.values():
        turns.sort()
        assert [t for t, *_ in turns] == list(range(len(turns)))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, *_ in turns))
        assert all(text == "" for *_, text, edit in turns if edit == "I")
    assert repair.repair_conversations(table(spark, {})).count() == repair.repair_report(table(spark, {})).count() == 0


def test_long_conversation(spark):
    """More turns than a block or a batch holds, most of them repeats."""
    rows = [(k, ("user", "assistant")[k % 2], f"Turn {k % 7000}.") for k in range(12_000)]
    (got,) = repair.repair_report(table(spark, {5: rows})).collect()
    want, _ = plain_report(rows)
    assert {k: v for k, v in got.asDict().items() if k != "conv_id"} == want and got["duplicate"] == 5000
