"""SentencePiece encoding by a table of each prefix's last piece.

For every prefix of a word exactly one vocabulary piece can end its encoding:
the one that is compatible with the last piece of the prefix before it. An
automaton lists the pieces that end at each position; the first compatible one
fills the table, and following it backwards gives the ids. Words are encoded
once and then remembered, since no piece spans the start of a word.
"""

from __future__ import annotations

import functools
import hashlib
import re
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Words and pairs of pieces a worker remembers before it drops the older half, and the longest word it remembers.
REMEMBERED, PAIRS, LONGEST = 300_000, 300_000, 40
NEVER = float("-inf")


class PrefixTableEncoder:
    """Encodes like the library's ``encode`` for merge-type models with byte fallback and no text normalisation."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        n = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(n)]
        self.ids = {self.library.id_to_piece(i): i for i in range(n) if not special[i]}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i, piece))
        self.automaton.make_automaton()
        self.size = n
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that greedy merging makes of a short text: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > NEVER:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their joined text is encoded."""
        return self.merge(left + right) == [left, right]

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word, read backwards from the table of each prefix's last piece."""
        size, pairs = self.size, self.pairs
        last: list[tuple[int, int, str] | None] = [None] * (len(word) + 1)
        for end, entry in self.automaton.iter(word):
            end += 1
            if last[end]:
                continue
            if start := end - entry[0]:
                if before := last[start]:
                    pair = before[1] * size + entry[1]
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.compatible(before[2], entry[2])
                else:  # a character outside the vocabulary stands alone
                    fits = self.compatible(word[start - 1], entry[2])
                if not fits:
                    continue
            last[end] = entry
        out, at = [], len(word)
        while at:
            entry = last[at]
            out.append(entry[2] if entry else word[at - 1])
            at -= entry[0] if entry else 1
        return out[::-1]

    def word(self, rest: str) -> str:
        """Ids of a word given without its leading space, joined by commas."""
        ids: list[int] = []
        for piece in self.pieces(SPACE + rest):
            ids.extend([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])
        found = ",".join(map(str, ids))
        if len(rest) <= LONGEST:
            self.words[rest] = found
        return found

    def forget(self) -> None:
        """Drop the older half of what is remembered once it is too much."""
        if len(self.words) > REMEMBERED:
            self.words = dict(islice(self.words.items(), len(self.words) // 2, None))
        if len(self.pairs) > PAIRS:
            self.pairs = dict(islice(self.pairs.items(), len(self.pairs) // 2, None))

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """Ids of a text, and the same joined by commas."""
        if not text:
            return np.empty(0, np.int32), ""
        self.forget()
        if "  " in text or text[0] == " " or SPACE in text:  # runs of spaces are pieces too
            words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        known = self.words.get
        joined = ",".join([known(w) or self.word(w) for w in words])
        return np.fromstring(joined, np.int32, sep=","), joined

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@functools.cache
def encoder(model: str) -> PrefixTableEncoder:
    return PrefixTableEncoder(model)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, piece ids, their comma-joined text's SHA-256, and the text decoded from them.

    Null text counts as empty and has no ids. Rows are kept as they are, repeated
    ones too; an empty table gives an empty result; other columns are ignored.
    """

    def encode(batches):
        tool = encoder(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                b = whole.slice(start, 500)
                found = [tool.encode(t or "") for t in b.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array([f[0] for f in found], pa.list_(pa.int32())),
                     pa.array([hashlib.sha256(f[1].encode()).hexdigest() for f in found], pa.string()),
                     pa.array([tool.decode(f[0]) for f in found], pa.string())],
                    names=["id", "ids", "ids_sha256", "decoded"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded", T.StringType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)


def encoding_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of ids and digests of the ids and the decoded text."""
    return encoded.select(
        id_col, F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
