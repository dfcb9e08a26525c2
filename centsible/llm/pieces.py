"""SentencePiece encoding and decoding by a streaming Viterbi search.

The vocabulary is a merge vocabulary: encoding a text joins neighbouring pieces,
best score first, until nothing can be joined. Two pieces can stand side by side
in the outcome only if joining their characters alone gives just these two, and
one single split of a text has such neighbours throughout. So the search scores a
step from piece to piece as possible or not, and finds the library's ids in one
pass over the characters, without a queue of merges over the whole text.

Each place points back to the start of its last piece, and only a window as long
as the longest piece is kept. Once all places that a later piece can still start
from lead back through one common boundary, nothing after it can change the split
before it: the ids up to there are committed and forgotten.

No piece crosses the end of a word, so that is always such a boundary, and a
word's ids are the same wherever it stands. Tasks remember the
words they have met.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.llm.staging import read_table

BLANK = "▁"  # stands for a space in the vocabulary
NORMAL, USER_DEFINED, BYTE = 1, 4, 6  # kinds of pieces in a model file
# Blanks and the letters after them, or the other signs; checked against the vocabulary before use.
WORD = re.compile(f"{BLANK}*[^\\W\\d_²]+|{BLANK}*(?:[^\\w{BLANK}]|[\\d_²])+|{BLANK}+")
WORDS = 800_000  # words that a Python worker remembers


class PieceModel:
    """Pieces and scores of a SentencePiece model file of the merging kind, with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        known = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.id = {piece: i for piece, (i, _) in known.items()}
        self.score = {piece: score for piece, (_, score) in known.items()}
        self.endings = {piece[k:] for piece in known for k in range(len(piece))}
        self.longest = max(map(len, known))
        self.byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.bytes_of = {i: bytes([b]) for b, i in self.byte.items()} | {i: piece.replace(BLANK, " ").encode() for piece, i in self.id.items()}
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.by_word = not any(len(WORD.findall(piece)) > 1 for piece in known)
        self._words: dict[str, bytes] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}

    def joined(self, text: str) -> list[str]:
        """The pieces of a short text by joining neighbours, best score first."""
        parts = list(text)
        while True:
            scores = [(self.score[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not scores:
                return parts
            k = -max(scores)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart; ``left`` is empty at the start of a text."""
        known = self._neighbours.get((left, right))
        if known is None:
            if len(self._neighbours) >= WORDS:
                self._neighbours.clear()
            known = self._neighbours[left, right] = self.joined(left + right) == ([left, right] if left else [right])
        return known

    def viterbi(self, characters: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a character stream, in lists committed as soon as they are certain."""
        ids, endings, neighbours = self.id, self.endings, self._neighbours
        text, end = "", 0  # characters since the last committed boundary
        last, back = [""], [0]  # for each place there: the piece that ends in it, and where that starts
        for c in characters:
            text += c
            start = end
            end += 1
            piece = c
            while piece in endings:
                if piece in ids:
                    pair = last[start], piece
                    if neighbours[pair] if pair in neighbours else self.side_by_side(*pair):
                        break
                start -= 1
                piece = text[start:end] if start >= 0 else ""
            else:  # no piece ends here: a character outside the vocabulary
                start, piece = end - 1, c
            last.append(piece)
            back.append(start)
            if end >= 2 * self.longest and end % self.longest == 0:
                # Places a later piece can start from; follow all paths back until they meet.
                paths = set(range(end - self.longest + 1, end + 1))
                while len(paths) > 1:
                    place = max(paths)
                    paths.remove(place)
                    paths.add(back[place])
                if meet := paths.pop():
                    yield self._ids(last, back, meet)
                    text, last, back = text[meet:], last[meet:], [max(0, start - meet) for start in back[meet:]]
                    end -= meet
        if text:
            yield self._ids(last, back, len(text))

    def _ids(self, last: list[str], back: list[int], end: int) -> list[int]:
        out: list[int] = []
        while end:
            piece = last[end]
            out.extend([self.id[piece]] if piece in self.id else [self.byte[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))])
            end = back[end]
        return out[::-1]

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= WORDS:
                self._words.clear()
            ids = np.array([i for part in self.viterbi(word) for i in part], "<i4").tobytes()
            if len(word) <= 64:
                self._words[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; spaces are kept as they are, and none for a null or empty text."""
        if not text:
            return np.zeros(0, "<i4")
        text = (" " if self.prefix else "") + text
        text = text.replace(" ", BLANK)
        words = WORD.findall(text) if self.by_word else [text]
        return np.frombuffer(b"".join(map(self._word, words)), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file (half a megabyte), read once by the caller and shipped to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model, built once per Python worker."""
    return PieceModel(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_pieces, piece_ids (array) and round_trip (whether the ids decode to the text) of every row.

    A space in the vocabulary's own blank sign comes back as a space, so a text
    that holds that sign has round_trip false. A null or empty text has no ids.
    Repeated rows are encoded each; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = batch["text"].to_pylist()
                ids = [own.encode(t) for t in texts]
                same = [own.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
                sizes = np.array([len(i) for i in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                arrays = [batch["doc_id"], sizes, pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(same)]
                yield pa.record_batch(arrays, names=["doc_id", "n_pieces", "piece_ids", "round_trip"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of rows with doc_id and piece_ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            texts = [own.decode(i or ()) for i in batch["piece_ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as vocabulary pieces."""
    return encode_documents(read_table(spark, folder, "documents"), read_model())
