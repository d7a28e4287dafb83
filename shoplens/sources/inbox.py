"""Large CSV files read in blocks by many tasks, with quoted line breaks intact.

A block may end anywhere: in a field, between quotes, inside a character. Whether a
line break ends a record depends on the quotes before it, so first every block
reports how many quotes and line breaks it holds; sums over the earlier blocks of
its file then tell in which state and at which line it begins. With that each
block is cut into records alone, and only the pieces at its two ends are put
together with those of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.schemas import RAW_FIELDS
from shoplens.session import new_work_dir, use_utc

QUOTE, LINE_END = ord('"'), ord("\n")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
BLOCK_BYTES = 32 << 20

BLOCKS = "file_id long, block_number long, file_name string, file_size long, modified_at timestamp, content binary"
SUMMARY = "bytes long, quotes long, lines long, ends_if_closed long, ends_if_open long"
PIECES = "file_id long, opened_in long, block_number long, whole boolean, line_number long, content binary, fields array<string>, open_quote boolean"

#: Files with more than this share of all records are joined by broadcast, so there are fewer than 10,000 of them.
HEAVY_SHARE = 1e-4


def record_ends(data: np.ndarray, in_quotes: int) -> np.ndarray:
    """Places of the line breaks that end a record."""
    quotes = np.cumsum(data == QUOTE) + in_quotes
    return np.flatnonzero((data == LINE_END) & (quotes % 2 == 0))


def summarize(content: pd.Series) -> pd.DataFrame:
    rows = []
    for data in content:
        data = np.frombuffer(data, np.uint8)
        closed, lines = len(record_ends(data, 0)), int((data == LINE_END).sum())
        rows.append((len(data), int((data == QUOTE).sum()), lines, closed, lines - closed))
    return pd.DataFrame(rows, columns=["bytes", "quotes", "lines", "ends_if_closed", "ends_if_open"])


def split_fields(record: bytes) -> list[str | None] | None:
    """The fields of one record, empty ones as None; an empty record has none."""
    text = record.decode("utf-8", "replace")
    if not text:
        return None
    if '"' not in text:
        return [field or None for field in text.split(",")]
    fields, parts = [""], text.split('"')
    for k, part in enumerate(parts):
        if k % 2:
            fields[-1] += part
        elif not part and 0 < k < len(parts) - 1:
            fields[-1] += '"'
        else:
            first, *rest = part.split(",")
            fields[-1] += first
            fields += rest
    return [field or None for field in fields]


def without_return(record: bytes) -> bytes:
    return record[:-1] if record.endswith(b"\r") else record


def cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole records as fields, and the raw pieces of records that cross an end of their block."""
    for batch in batches:
        rows = []
        for b in batch.itertuples():
            data = b.content.removeprefix(BYTE_ORDER_MARK) if b.block_number == 0 else b.content
            array = np.frombuffer(data, np.uint8)
            ends = record_ends(array, b.in_quotes)
            line = b.line_number + np.searchsorted(np.flatnonzero(array == LINE_END), ends, "right")
            if not len(ends):
                # no record ends here: all of it belongs to the one that is open
                rows.append((b.file_id, b.opened_in, b.block_number, False, b.line_number if b.block_number == 0 else None, b"" if b.open_quote else data, None, b.open_quote))
                continue
            head = without_return(data[:ends[0]])
            if b.block_number == 0:
                rows.append((b.file_id, 0, 0, True, 1, None, split_fields(head), False))
            else:
                rows.append((b.file_id, b.opened_in, b.block_number, False, None, data[:ends[0] + 1], None, False))
            for start, end, at in zip(ends + 1, ends[1:], line):
                rows.append((b.file_id, b.block_number, b.block_number, True, at, None, split_fields(without_return(data[start:end])), False))
            rest = data[ends[-1] + 1:]
            rows.append((b.file_id, b.block_number, b.block_number, False, line[-1], b"" if b.open_quote else rest, None, b.open_quote))
        found = pd.DataFrame(rows, columns=["file_id", "opened_in", "block_number", "whole", "line_number", "content", "fields", "open_quote"])
        yield found[~found["whole"] | found["fields"].notna()].astype({"line_number": "Int64"})


def join_pieces(content: pd.Series) -> pd.Series:
    """Fields of records put together from pieces; the line break at the end isn't part of one."""
    return content.map(lambda data: split_fields(without_return(data[:-1]) if data.endswith(b"\n") else data))


def finished_files(blocks: DataFrame) -> DataFrame:
    """Files that are there in full, each once: the listing with the lowest id."""
    name = ["file_name", "file_size", "modified_at"]
    sizes = blocks.where(~F.col("file_name").endswith(".tmp")).groupBy("file_id", *name).agg(F.sum(F.octet_length("content")).alias("bytes"))
    return sizes.where("bytes = file_size").groupBy(*name).agg(F.min("file_id").alias("file_id"))


def placed_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks with the state in which they begin; only a few numbers per block are put in order."""
    keys = ["file_id", "block_number"]
    sums = blocks.select(*keys, F.pandas_udf(summarize, SUMMARY)("content").alias("s")).select(*keys, "s.*")
    file = Window.partitionBy("file_id").orderBy("block_number")
    before = file.rowsBetween(Window.unboundedPreceding, -1)
    state = sums.select(
        *keys, "ends_if_closed", "ends_if_open", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).cast("int").alias("in_quotes"),
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("line_number"), (F.sum("quotes").over(Window.partitionBy("file_id")) % 2 == 1).alias("breaks_off"))
    state = state.withColumn("ends", F.when(F.col("in_quotes") == 0, F.col("ends_if_closed")).otherwise(F.col("ends_if_open")))
    last_end = F.max(F.when(F.col("ends") > 0, F.col("block_number")))
    state = state.select(
        *keys, "in_quotes", "line_number", F.coalesce(last_end.over(before), F.lit(0)).alias("opened_in"),
        (F.col("breaks_off") & (F.col("block_number") >= F.coalesce(last_end.over(Window.partitionBy("file_id")), F.lit(0)))).alias("open_quote"))
    return blocks.select(*keys, "content").join(state, keys)


def read_records(blocks: DataFrame) -> DataFrame:
    """Every record of the given whole files: ``file_id``, ``line_number``, the nine fields and ``problem``.

    The first record names the columns, in any order; unknown ones are dropped and
    missing ones null, as are empty fields. A record with too many or too few fields
    has the problem ``field_count``, one that the file ends in the quotes of has
    ``open_quote``; both have no fields. Empty lines are no records.
    """
    path = f"{new_work_dir(blocks.sparkSession, 'inbox-pieces')}/table"
    placed_blocks(blocks).mapInPandas(cut_blocks, PIECES).write.parquet(path)
    pieces = blocks.sparkSession.read.schema(PIECES).parquet(path)
    whole = pieces.where("whole").select("file_id", "line_number", "fields", "open_quote")
    parts = F.array_sort(F.collect_list(F.struct("block_number", "content")))
    crossing = pieces.where("not whole").groupBy("file_id", "opened_in").agg(
        F.min("line_number").alias("line_number"), F.max("open_quote").alias("open_quote"), parts.alias("parts"))
    content = F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part.content))
    crossing = crossing.select("file_id", "line_number", F.pandas_udf(join_pieces, "array<string>")(content).alias("fields"), "open_quote")
    records = whole.unionByName(crossing).where("fields is not null or open_quote")

    files = records.groupBy("file_id").agg(F.min_by("fields", "line_number").alias("names"), F.min("line_number").alias("first"), F.count("*").alias("records"))
    total = files.agg(F.sum("records")).first()[0] or 0
    large = F.col("records") > total * HEAVY_SHARE
    hot = F.broadcast(files.where(large))
    named = records.join(hot, "file_id").unionByName(records.join(hot, "file_id", "left_anti").join(files.where(~large), "file_id"))

    problem = F.when(F.col("open_quote"), "open_quote").when(F.size("fields") != F.size("names"), "field_count")
    names = F.transform("names", lambda name: F.ltrim(name, F.lit("﻿")))
    fields = [F.when(problem.isNull(), F.get("fields", (F.array_position(names, n) - 1).cast("int"))).alias(n) for n in RAW_FIELDS]
    return named.where("line_number > first").select("file_id", "line_number", *fields, problem.alias("problem"))


def file_listing() -> list[Column]:
    """Columns of listed files, named as in their blocks."""
    return [F.xxhash64("path", "length", "modificationTime").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("length").alias("file_size"), F.col("modificationTime").alias("modified_at")]


def file_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The bytes of listed files (``path``, ``length``, ``modificationTime``) in blocks, each read by itself."""
    blocks = files.select("path", *file_listing()).select("*", F.explode(F.sequence(F.lit(0), F.floor((F.greatest("file_size", F.lit(1)) - 1) / block_bytes))).alias("block_number"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                system, path = fs.FileSystem.from_uri(row.path)
                with system.open_input_file(path) as file:
                    content = file.read_at(block_bytes, row.block_number * block_bytes)
                yield pd.DataFrame([(*row, content)], columns=[*batch.columns, "content"]).drop(columns="path")

    # every block a task of its own: neighbours would be read one after the other
    spread = blocks.repartition("file_id", "block_number")
    columns = [c.split()[0] for c in BLOCKS.split(", ")]
    return spread.select("file_id", "block_number", "file_name", "file_size", "modified_at", "path").mapInPandas(read, BLOCKS).select(*columns)


def stream_event_csv(spark: SparkSession, inbox: str, archive: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch an inbox for dropped ``*.csv`` files; unfinished ``.tmp`` uploads never match.

    The stream lists files, it doesn't read them: ``file_blocks`` does. With ``archive``
    a file is moved there once its batch is done, so that it is never listed again.
    """
    use_utc(spark)
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.load(inbox).drop("content")
