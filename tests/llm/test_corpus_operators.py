"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from centsible.llm import exact_dedup, licenses, line_dedup, near_dedup, packing, pieces, sharding, token_counts, topk, toxicity
from centsible.llm.tokens import encoder, read_ranks

DOCS = "doc_id long, text string, lang string, source string, kept string"
ODD = [(1, None), (2, ""), (3, " \t\n"), (None, "no id"), (4, "same"), (4, "same"), (5, "x" * 50_000), (6, "é 漢字 🙂\n\nline")]


def corpus(spark, rows):
    """Documents with an extra column whose name some results use too."""
    return spark.createDataFrame([(i, t, "en", "s", "extra") for i, t in rows], DOCS)


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 400)) for _ in range(n))


def rows_of(df):
    return [r.asDict() for r in df.collect()]


OPERATORS = {
    "packing": lambda s, d: packing.pack(d, read_ranks()),
    "near": lambda s, d: near_dedup.near_duplicates(d),
    "near rows": lambda s, d: near_dedup.keep_one_of_each(d),
    "exact": lambda s, d: exact_dedup.exact_duplicates(d),
    "lines": lambda s, d: line_dedup.drop_repeated_chunks(d),
    "shards": lambda s, d: sharding.shard_documents(d),
    "pieces": lambda s, d: pieces.encode_documents(d, pieces.read_model()),
    "licenses": lambda s, d: licenses.find_licenses(d),
    "toxicity": lambda s, d: toxicity.toxicity_scores(d, s.createDataFrame([(4, 1)], "doc_id long, toxic int")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    got = rows_of(OPERATORS[name](spark, corpus(spark, ODD)))
    dropped = 1 if name == "near rows" else 0  # the repeated row
    assert len(got) >= len(ODD) - dropped if name == "packing" else len(got) == len(ODD) - dropped
    assert rows_of(OPERATORS[name](spark, corpus(spark, []))) == []


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = words(rng, 120).split()
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    texts += ["Two words", "two  WORDS", ""]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:  # smallest reachable id, by repeated passes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: r for r in rows_of(near_dedup.near_duplicates(corpus(spark, enumerate(texts))))}
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_blocks_of_a_bucket_find_the_same_links():
    rng = np.random.default_rng(1)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 185, replace=False), rng.integers(1000, 10**6, 5).astype(np.uint64)])) for _ in range(12)]
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    assert all(linked(sets[a], sets[b]) for a, b in near_dedup.linked_pairs(sets[:5], sets[5:], 75))
    assert len(list(near_dedup.linked_pairs(sets, None, 75))) == 11


def test_exact_duplicates(spark):
    got = {r["doc_id"]: r for r in rows_of(exact_dedup.exact_duplicates(corpus(spark, [(3, "a  b"), (1, "a\tb"), (2, "a b "), (7, None), (5, "")])))}
    assert [(i, got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) for i in sorted(got)] == [
        (1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False), (5, 5, 2, True), (7, 5, 2, False)
    ]


def test_shared_passages_go_and_clean_text_stays(spark):
    rng = random.Random(5)
    passage = "\n".join(words(rng, 20) for _ in range(3))
    own = [words(rng, 30) + "\n" + words(rng, 30) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}", own[3], "short\nline", "short\nline\nmore"]
    got = {r["doc_id"]: r["text"] for r in rows_of(line_dedup.drop_repeated_chunks(corpus(spark, enumerate(texts))))}
    assert got == {0: texts[0], 1: own[2], 2: own[3], 3: texts[3], 4: texts[4]}


def test_line_pairs_of_different_documents_are_no_passage(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 15) for _ in range(4))
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{c}\n{d}", f"{a}\n{b}\n{c}\n{d}", f"{a}\n{b}\n\n{c}\n{d}", f"own\n{a}\n{b}\n{c}\n{d}\nend"]
    got = {r["doc_id"]: r["text"] for r in rows_of(line_dedup.drop_repeated_chunks(corpus(spark, enumerate(texts))))}
    assert got == {**dict(enumerate(texts)), 5: "own\nend"}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(10)
    pool = [words(rng, n) for n in (0, 0, 1, 2, 3, 5, 8, 12)]
    texts = [[rng.choice(pool) for _ in range(rng.randint(1, 14))] for _ in range(60)]
    texts += [[*rng.choice(texts), *rng.choice(texts)] for _ in range(20)]
    size = lambda lines: sum(len(x.split()) for x in lines)
    seen, want = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            runs = [b for b in range(a + 1, len(lines) + 1) if size(lines[a:b]) >= 20]
            for b in runs:
                if tuple(lines[a:b]) in seen:
                    gone.update(range(a, b))
            seen.update(tuple(lines[a:b]) for b in runs)
        want[i] = [x for k, x in enumerate(lines) if k not in gone and x]
    got = rows_of(line_dedup.drop_repeated_chunks(corpus(spark, [(i, "\n".join(x)) for i, x in enumerate(texts)]), min_words=20))
    assert {r["doc_id"]: [x for x in (r["text"] or "").split("\n") if x] for r in got} == want


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.integers(-3, 4, (300, 6))
    df = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(data)], "vec_id long, vector array<long>")
    got = {}
    for r in rows_of(topk.top_k(df.where("vec_id % 100 = 0"), df, 10)):
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    for q in (0, 100, 200):
        want = sorted(((i, int(data[i] @ data[q])) for i in range(300) if i != q), key=lambda x: (-x[1], x[0]))[:10]
        assert [got[q][k] for k in range(1, 11)] == want


def test_top_k_over_many_blocks_and_widths(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 40)
    monkeypatch.setattr(topk, "QUERIES", 3)
    rng = np.random.default_rng(5)
    data = {i: rng.integers(-9, 10, 4 if i % 7 else 3) for i in range(400)}
    rows = [(i, [int(x) for x in v]) for i, v in data.items()] + [(None, [1, 2, 3]), (500, []), (501, None), (502, [7])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in rows_of(topk.top_k(df.where("vec_id % 20 = 0 OR vec_id = 502"), df, 5)):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 400, 20):
        scores = sorted((-int(v @ data[q]), i) for i, v in data.items() if i != q and len(v) == len(data[q]))
        assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert not got
    assert rows_of(topk.top_k(df.limit(0), df.limit(0), 5)) == []


def test_top_k_never_broadcasts_vectors(spark):
    df = spark.range(300).selectExpr("id AS vec_id", "array(id, -id) AS vector")
    found = topk.top_k(df.where("vec_id % 100 = 0"), df, 3)
    assert found.count() == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_shards_are_even_and_a_new_shard_moves_few_slots():
    rng = random.Random(1)
    size = {slot: rng.randint(1, 1000) for slot in range(4096)}
    eight = sharding.edit_map(size, 8)
    nine = sharding.edit_map(size, 9, eight)
    for shards, found in ((8, eight), (9, nine)):
        load = [sum(size[s] for s in found if found[s] == k) for k in range(shards)]
        assert max(load) - min(load) <= 1000
    assert sum(eight[s] != nine[s] for s in eight) < 4096 / 3


def test_packing_covers_every_document(spark):
    rng = random.Random(8)
    texts = [words(rng, rng.choice([3, 40, 200, 900])) for _ in range(40)]
    got = rows_of(packing.pack(corpus(spark, enumerate(texts)), read_ranks(), capacity=256))
    ids_of, places = encoder(read_ranks()), {}
    for r in got:
        ids = np.array([*ids_of(texts[r["doc_id"]]), 0], "<u4")[r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 256
    assert sum(r["length"] for r in got) == sum(len(ids_of(t)) + 1 for t in texts)


def test_special_marks_in_a_text_are_ordinary_text():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for text in ["one <|endoftext|> two", "<|endoftext|>", "é 漢字 🙂  it's\n\n 12 "]:
        assert encoder(read_ranks())(text) == library.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library_and_come_back():
    import sentencepiece

    model = pieces.PieceModel(pieces.read_model())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["The relationship, of  things.", "é 漢字 🙂", "a\nb\tc ", "internationalisation" * 30, "----===", "1234 x² ."]:
        assert model.encode(text).tolist() == library.encode(text)
        assert model.decode(model.encode(text).tolist()) == text


def test_token_ledger_takes_changes_once(spark, tmp_path):
    ranks, ledger = read_ranks(), str(tmp_path / "ledger")
    change = lambda *rows: spark.createDataFrame([(i, t, "s", "en", kind) for i, t, kind in rows], "doc_id long, text string, source string, lang string, change_type string")
    first = change((1, "one two", "insert"), (2, "three", "insert"))
    assert token_counts.commit_batch(first, ledger, 1, "v", ranks)
    assert not token_counts.commit_batch(first, ledger, 1, "v", ranks)
    assert token_counts.commit_batch(change((1, "one", "update"), (2, None, "delete"), (3, "four five six", "insert")), ledger, 2, "v", ranks)
    (row,) = rows_of(token_counts.totals(spark, ledger))
    assert (row["documents"], row["tokens"]) == (2, sum(len(encoder(ranks)(t)) for t in ("one", "four five six")))
    # Counts under a second tokenizer version stand beside those of the first.
    assert token_counts.commit_batch(change((1, "one", None)), ledger, 3, "w", ranks)
    got = {r["tokenizer_version"]: (r["documents"], r["tokens"]) for r in rows_of(token_counts.totals(spark, ledger))}
    assert got == {"v": (row["documents"], row["tokens"]), "w": (1, len(encoder(ranks)("one")))}


def test_toxicity_on_held_out_text():
    rng = random.Random(4)
    clean = lambda: words(rng, 60)
    toxic = lambda: words(rng, 50) + " " + " ".join(rng.choice(["vileword", "rudeword", "badword"]) for _ in range(4))  # made-up insults
    positive = [sorted(toxicity.features(toxic())) for _ in range(400)]
    unlabelled = [sorted(toxicity.features(toxic() if i % 10 == 0 else clean())) for i in range(1000)]
    names = ["badword", "rudeword", "vileword"]
    keep = lambda docs: [[x for x in d if x in names] for d in docs]
    model = toxicity.train(keep(positive), keep(unlabelled), names, 0.1)
    assert sum(model.score(toxic()) >= 0.5 for _ in range(200)) >= 180
    assert all(model.score(clean()) < 0.5 for _ in range(200))


def test_license_notices(spark):
    rng = random.Random(6)
    notice = "Licensed under the Apache License, Version 2.0."
    docs = [(i, words(rng, 30)) for i in range(60)] + [(100, words(rng, 20) + "\n" + notice), (101, "the license of this text is unclear")]
    got = {r["doc_id"]: r for r in rows_of(licenses.find_licenses(corpus(spark, docs)))}
    assert {i for i in got if got[i]["licenses"]} == {100}
    (found,) = got[100]["notices"]
    assert found["family"] == "apache" and docs[60][1][found["start"] :][: found["length"]] == notice


# Standard headers as they stand in source files, wrapped and commented.
WRAPPED = {
    "gpl": """/*
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */""",
    "lgpl": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""",
    "bsd": """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions
// are met:""",
    "cc-by-nc": """This work is licensed under a Creative Commons Attribution-
NonCommercial 4.0 International License.""",
}


def test_wrapped_license_notices(spark):
    rng = random.Random(7)
    code = "\n".join(words(rng, 6) for _ in range(40))
    docs = [(i, words(rng, 30)) for i in range(60)]
    docs += [(100 + i, f"{words(rng, 5)}\n{text}\n{code}") for i, text in enumerate(WRAPPED.values())]
    docs.append((200, "\n\n".join([WRAPPED["gpl"], code, WRAPPED["bsd"], code, WRAPPED["bsd"]])))
    got = {r["doc_id"]: r for r in rows_of(licenses.find_licenses(corpus(spark, docs)))}
    assert {i: got[i]["licenses"] for i in got if got[i]["licenses"]} == {**{100 + i: [f] for i, f in enumerate(WRAPPED)}, 200: ["bsd", "gpl"]}
    assert [n["family"] for n in got[200]["notices"]] == ["gpl", "bsd", "bsd"]
    (found,) = got[102]["notices"]
    assert docs[62][1][found["start"] :][: found["length"]] == WRAPPED["bsd"]
