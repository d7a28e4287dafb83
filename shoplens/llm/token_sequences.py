"""Tokenised documents packed into equal-length sequences in Arrow files.

Documents are ordered by id and split into shards. Each shard is an Arrow file of
record batches with two fixed-size-list columns, the ids and a mask that is false
for the padding at the shard's end. A row's position in the file therefore gives
its bytes directly, and a memory map reads any sequence without copying. A second
small file per shard names the documents and their lengths.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import file_system, materialize
from shoplens.session import new_work_dir

#: A space between two other characters always starts a token, so what lies between such spaces is encoded by itself.
APART = re.compile(r"(?<=\S)(?= \S)")
#: Words a worker remembers before it drops the older half, and the longest word it remembers.
REMEMBERED, LONGEST = 500_000, 40
#: New words that go to the library as one text.
TOGETHER = 1000
BATCH_ROWS = 256


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        size = self.library.get_vocab_size()
        self.dtype = np.uint16 if size <= 65536 else np.uint32
        self.spaced = np.array([(self.library.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.words: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def spaced_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space. Words hold no space, so many go as one text, cut again at the spaces."""
        out = []
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, coded in zip(groups, self.library.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(coded.ids, self.dtype)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) != len(group):  # a special token took a space along
                out += self.ids([" " + w for w in group])
                continue
            data, ends = ids.tobytes(), [*(starts * ids.itemsize).tolist(), ids.nbytes]
            out += [data[i:j] for i, j in zip(ends, ends[1:])]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed integers."""
        if len(self.words) > REMEMBERED:
            self.words = dict(islice(self.words.items(), len(self.words) // 2, None))
        split = [t.split(" ") for t in texts]
        new = set().union(*[s[1:] for s in split]).difference(self.words)
        loose = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        new = list(new - loose)
        self.words.update(zip(new, self.spaced_ids(new)))
        firsts = self.ids([s[0] for s in split])
        out = []
        for text, first, (word, *rest) in zip(texts, firsts, split):
            if word[-1:].isspace() or not word or loose and not loose.isdisjoint(rest):
                out.append(b"".join(self.ids(APART.split(text))))
            else:
                out.append(first + b"".join([self.words[w] for w in rest]))
        for w in [w for w in new if len(w) > LONGEST]:
            del self.words[w]
        return out


@functools.cache
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class ShardWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, length: int, dtype):
        self.length, self.dtype, self.rest, self.sequences = length, dtype, np.empty(0, dtype), 0
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        system, inner = file_system(path)
        self.sink = system.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def write(self, ids: np.ndarray, real: int) -> None:
        n = len(ids) // self.length
        for start in range(0, n, BATCH_ROWS):
            part = ids[start * self.length : min(n, start + BATCH_ROWS) * self.length]
            mask = np.arange(len(part)) < real - start * self.length
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, mask)]
            self.writer.write_batch(pa.record_batch([c.cast(f.type) for c, f in zip(columns, self.schema)], schema=self.schema))
        self.sequences += n

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // self.length * self.length
        self.write(ids[:whole], whole)
        self.rest = ids[whole:]

    def close(self) -> None:
        if real := len(self.rest):
            self.write(np.pad(self.rest, (0, self.length - real)), real)
        self.writer.close()
        self.sink.close()


def write_sequences(docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write documents in ascending id order; returns the written shards: shard, path, documents, ids.

    ``end_id`` closes each document. Null text counts as empty, null ids come first,
    rows with equal ids are ordered by their text. Tasks that are run again write a
    new file, and only the file that a finished task names counts.
    """
    kind = docs.schema[id_col].dataType

    def write(batches):
        tool, shard = tokenizer(tokenizer_path), TaskContext.get().partitionId()
        path, out, index, n_docs, n_ids = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}", None, None, 0, 0
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                b = whole.slice(start, 500)
                coded = [np.append(np.frombuffer(x, tool.dtype), tool.dtype(end_id)) for x in tool.encode([t or "" for t in b.column(1).to_pylist()])]
                if out is None:
                    out = ShardWriter(f"{path}.arrow", length, tool.dtype)
                    system, inner = file_system(f"{path}.documents.arrow")
                    sink = system.open_output_stream(inner)
                    index = pa.ipc.new_file(sink, pa.schema([("id", b.column(0).type), ("n_tokens", pa.int64())]))
                out.add(np.concatenate(coded))
                index.write_batch(pa.record_batch([b.column(0), pa.array(map(len, coded), pa.int64())], schema=index_schema(b)))
                n_docs, n_ids = n_docs + len(coded), n_ids + sum(map(len, coded))
        if out:
            out.close()
            index.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": n_docs, "ids": n_ids}])

    def index_schema(b):
        return pa.schema([("id", b.column(0).type), ("n_tokens", pa.int64())])

    ordered = docs.select(F.col(id_col).cast(kind), F.col(text_col)).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    return materialize(ordered.mapInArrow(write, "shard long, path string, documents long, ids long"), "shards")


def read_documents(shards: DataFrame, id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, start in the whole stream, length and ids, read from the files.

    Starts come from a running sum over the shard table, which has one small row per shard.
    """
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    listed = shards.select("shard", "path", before.alias("before"))

    def read(batches):
        for b in batches:
            for row in b.to_pylist():
                yield from documents_of(row["path"], row["before"])

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    return listed.repartition(max(1, shards.count()), "shard").mapInArrow(read, schema)


def documents_of(path: str, start: int):
    """The documents of one shard in order, with their ids as little-endian unsigned 32-bit integers."""
    system, inner = file_system(path)
    with system.open_input_file(f"{inner}.arrow") as data, system.open_input_file(f"{inner}.documents.arrow") as names:
        sequences, index = pa.ipc.open_file(data), pa.ipc.open_file(names)
        held, at = np.empty(0, np.uint32), 0
        for k in range(index.num_record_batches):
            docs = index.get_batch(k)
            lengths = docs.column("n_tokens").to_numpy()
            parts, have = [held], len(held)
            while have < lengths.sum():
                batch = sequences.get_batch(at)
                parts.append(batch.column("ids").flatten().to_numpy()[batch.column("mask").flatten().to_numpy(zero_copy_only=False)])
                have, at = have + len(parts[-1]), at + 1
            stream = np.concatenate(parts)
            ends = np.cumsum(lengths)
            ids = [p.astype("<u4").tobytes() for p in np.split(stream[: ends[-1]], ends[:-1])]
            held = stream[ends[-1] :]
            yield pa.RecordBatch.from_arrays([docs.column("id"), pa.array(start + ends - lengths), docs.column("n_tokens"), pa.array(ids, pa.binary())],
                                             names=["id", "start", "n_tokens", "ids"])
            start += int(ends[-1])


def sequence_digests(docs: DataFrame, tokenizer_path: str, length: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Write the documents' ids, read them back, and return position, length and CRC-32 of each document's ids."""
    folder = new_work_dir(docs.sparkSession, "sequences")
    shards = write_sequences(docs, tokenizer_path, folder, length, id_col=id_col)
    found = read_documents(shards, docs.schema[id_col].dataType, id_col)
    return found.select(id_col, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
