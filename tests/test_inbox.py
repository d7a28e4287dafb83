"""Raw CSV files cut into blocks of any size, against a reader that goes through a file character by character."""

import datetime as dt
import random

from shoplens.plans.inbox import inbox_records, read_batch
from shoplens.plans.store import Store
from shoplens.schemas import RAW_FIELDS
from shoplens.sources.inbox import BLOCKS, split_fields

NOW = dt.datetime(2026, 3, 10)


def read_plainly(text):
    """Line, fields and whether it is still open in quotes, of each record."""
    records, fields, field, quoted, line, start, seen = [], [], "", False, 1, 1, False
    text, at = text.removeprefix("﻿"), 0
    while at < len(text):
        c = text[at]
        if quoted and text[at:at + 2] == '""':
            field, at = field + '"', at + 1
        elif c == '"':
            quoted, seen = not quoted, True
        elif not quoted and c == ",":
            fields, field, seen = [*fields, field], "", True
        elif not quoted and (c == "\n" or text[at:at + 2] == "\r\n"):
            at += c == "\r"
            line += 1
            if seen or field:
                records.append((start, [*fields, field], False))
            fields, field, seen, start = [], "", False, line
        else:
            field += c
            line += c == "\n"
        at += 1
    return records + [(start, [*fields, field], quoted)] * bool(seen or field)


def expected(text):
    (_, names, _), *records = read_plainly(text)
    for line, fields, is_open in records:
        problem = "open_quote" if is_open else "field_count" if len(fields) != len(names) else None
        yield line, *[None if problem or n not in names else fields[names.index(n)] or None for n in RAW_FIELDS], problem


def invented_file(rng):
    names = [*RAW_FIELDS, "unknown"]
    rng.shuffle(names)
    names = names[:rng.randrange(7, 11)]
    values = ["", "1", " x ", "é日本𝒳", '"a,b"', '"two\nlines"', '"\r\n"', '"say ""so"""', '""', "long " * 20]
    lines = [",".join(names)] + [",".join(rng.choice(values) for _ in names) for _ in range(rng.randrange(25))]
    lines += ["", "too,few", ",".join("1" * 12)]
    rng.shuffle(tail := lines[1:])
    text = rng.choice(["", "﻿"]) + rng.choice(["\n", "\r\n"]).join([lines[0], *tail])
    return text + rng.choice(["", "\n", '\n1,"open, \n2,3\n'])


def blocks_of(file_id, text, size, name=None):
    data = text.encode()
    return [(file_id, k, name or f"f{file_id}.csv", len(data), NOW, data[k * size:(k + 1) * size]) for k in range(-(-len(data) // size))]


def test_blocks_of_any_size_give_the_same_records(spark):
    rng = random.Random(11)
    texts = {k: invented_file(rng) for k in range(40)}
    rows = [row for k, text in texts.items() for row in blocks_of(k, text, rng.choice([1, 3, 17, 64, 5000]))]
    store = Store.create(spark, "t-blocks")
    read_batch(spark.createDataFrame(rows, BLOCKS).repartition(6), 0, store)
    found = {}
    for r in inbox_records(store).collect():
        found.setdefault(r["file_id"], []).append((r["line_number"], *[r[n] for n in RAW_FIELDS], r["problem"]))
    for k, text in texts.items():
        assert sorted(found.get(k, []), key=str) == sorted(expected(text), key=str), text
    broken = sum(r[-1] is not None for rows in found.values() for r in rows)
    assert store.spark.read.parquet(store.quarantine_path).count() == broken > 0


def test_files_are_read_once_and_when_complete(spark):
    text = "event_time,brand\n1,a\n2,b\n"
    whole, late = blocks_of(1, text, 9), blocks_of(2, text + "3,c\n", 9)
    batches = [whole + late[:1] + blocks_of(3, text, 9, "f1.csv") + blocks_of(4, text, 9, "up.tmp"), late[1:2], late[2:] + blocks_of(5, text, 9, "f1.csv"), []]
    store = Store.create(spark, "t-once")
    for k, rows in enumerate(batches):
        for _ in range(2):  # every batch is tried twice
            read_batch(spark.createDataFrame(rows, BLOCKS), k, store)
    assert sorted((r["file_id"], r["line_number"]) for r in inbox_records(store).collect()) == [(1, 2), (1, 3), (2, 2), (2, 3), (2, 4)]


def test_fields_keep_what_is_written():
    assert split_fields('a, b ,"",""""," c"'.encode()) == ["a", " b ", None, '"', " c"]
    assert split_fields(b"") is None and split_fields(b",") == [None, None]
