"""Alignment of two tokenizers against brute force over byte ranges, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from centsible.llm import alignment
from centsible.llm.pieces import read_model
from centsible.llm.staging import stage
from centsible.llm.tokens import read_ranks

TEXTS = [
    "The quick brown fox, unbelievably, re-tokenizes 12345 naïve façades.",
    "one <|endoftext|> two <s> three </s>",
    "漢字とかな 🙂🙂 и кириллица",
    "=" * 700 + " " * 333 + "x" + "\n" * 50,
    "a sign ▁ for a blank",
    " leading and trailing ",
    "x",
    "\t",
    "",
    None,
    "The quick brown fox again, and the quick brown fox.",
]


def byte_of_letter():
    """Letters that a byte-level vocabulary writes for bytes: printable ones for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def brute_force(texts, libraries):
    """Digest columns of every text from the libraries' own tokens and plain sets of offsets."""
    lib_a, lib_b = libraries
    letters = byte_of_letter()
    groups_of = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(letters[c] for c in lib_a.id_to_token(i))) for i in lib_a.encode(" " + text, add_special_tokens=False).ids]
            b = []
            for i in lib_b.encode(text):
                piece = lib_b.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if lib_b.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends_a, ends_b = np.cumsum([len(t) for _, t in a]), np.cumsum([len(t) for _, t in b])
                last_a = last_b = 0
                for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
                    next_a, next_b = int(np.searchsorted(ends_a, cut)) + 1, int(np.searchsorted(ends_b, cut)) + 1
                    groups.append(([i for i, _ in a[last_a:next_a]], [i for i, _ in b[last_b:next_b]]))
                    last_a, last_b = next_a, next_b
        groups_of.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in groups_of]
    documents = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for groups, own in zip(groups_of, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append(
            {
                "n_a": sum(len(a) for a, _ in groups),
                "n_b": sum(len(b) for _, b in groups),
                "n_groups": len(groups),
                "n_links": sum(own.values()),
                "n_best": sum(n for pair, n in own.items() if documents[pair] == best[pair[0]]),
                "count_sum": sum(n * documents[pair] for pair, n in own.items()),
                "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if groups else "",
            }
        )
    return out, documents, best


def documents(spark, rows):
    """Documents with an extra column whose name the results use too."""
    return spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_a int")


def test_report_and_dictionary_equal_brute_force(spark, libraries, monkeypatch):
    rng = random.Random(2)
    mixed = ["".join(rng.choice(["the ", "Straße ", "x=", "1", "  ", "é", ".\n", "tion", "漢"]) for _ in range(rng.randint(1, 400))) for _ in range(40)]
    texts = TEXTS + mixed + [mixed[0]]
    want, counts, best = brute_force(texts, libraries)
    docs = documents(spark, enumerate(texts)).repartition(3)
    got = {r["doc_id"]: r.asDict() for r in alignment.alignment_report(docs, read_ranks(), read_model()).collect()}
    assert [{k: v for k, v in got[i].items() if k != "doc_id"} for i in range(len(texts))] == want
    links = alignment.token_links(docs, read_ranks(), read_model()).collect()
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in links} == dict(counts)
    assert all(r["best"] == (r["documents"] == best[r["a_id"]]) for r in links)


def test_chunks_are_written_and_read_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_PAIRS", 60)
    kept = []
    monkeypatch.setattr(alignment, "stage", lambda *given, **named: kept.append(stage(*given, **named)) or kept[-1])
    alignment.alignment_report(documents(spark, enumerate(TEXTS)).coalesce(1), read_ranks(), read_model())
    (file,) = (pq.ParquetFile(name.removeprefix("file://")) for name in kept[0].inputFiles())
    assert file.num_row_groups == file.metadata.num_rows > 1


def test_wide_groups_count_every_link(monkeypatch):
    rng = np.random.default_rng(4)
    own = alignment.Alignment(rng.integers(0, 9, 500, "i4"), rng.integers(0, 9, 400, "i4"), np.array([1, 300, 500], "i4"), np.array([2, 350, 400], "i4"))
    plain = [x.tolist() for x in alignment.id_pairs(own)]
    monkeypatch.setattr(alignment, "WIDE_GROUP", 10**9)
    assert [x.tolist() for x in alignment.id_pairs(own)] == plain
    assert sum(plain[1]) == 1 * 2 + 299 * 348 + 200 * 50


def test_common_ends_for_any_lengths():
    rng = random.Random(9)
    for _ in range(500):
        size = rng.randint(1, 200)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}), "i4") for _ in range(2))
        out_a, out_b = alignment.common_ends(a, b)
        assert [a[i - 1] for i in out_a] == [b[j - 1] for j in out_b] == sorted(set(a) & set(b))


def test_groups_cover_the_text(spark):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[2]), (2, None), (3, ""), (4, "▁"), (5, "long " * 40_000)]
    got = alignment.align_documents(documents(spark, rows), read_ranks(), read_model()).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(i) for i, _ in rows)
    for r in got:
        assert (len(r["a_ids"]) > 0) == (r["doc_id"] not in (2, 3, 4))
        if r["a_ids"]:
            assert r["a_ends"][-1] == len(r["a_ids"]) and r["b_ends"][-1] == len(r["b_ids"]) and len(r["a_ends"]) == len(r["b_ends"])
    for table in (documents(spark, rows), documents(spark, [])):
        assert alignment.alignment_report(table, read_ranks(), read_model()).count() == table.count()
