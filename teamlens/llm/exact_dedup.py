"""Exact duplicates by radix partitioning on the texts' own bytes.

A set of texts is split by its leading bytes, each part by the bytes that
follow, and so on until a part holds one text or its texts have ended: texts
in a part that ended are equal, with no digest involved.  Most texts differ
early, so few bytes of them are read; the slices double in length, so equal
texts take few steps.

The work runs in two passes.  Each task first splits the rows it reads and
keeps one of every set of equal texts, so a text copied over the whole
collection leaves a task once.  What remains is dealt out by length and by
bytes from the start, middle and end (texts with a shared opening then go to
different tasks) and split again.

Texts are equal when identical after lower-casing A-Z only; a missing text
counts as empty.  Of equal texts the row with the largest ``doc_id`` stays
(missing ids are smallest), and of rows that repeat that id exactly one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.storage import stored

FIRST_SLICE = 8
LARGEST_SLICE = 1 << 16


def equal_texts(texts: list[bytes]) -> Iterator[list[int]]:
    """Positions of the texts, grouped by equality."""
    parts = [(list(range(len(texts))), 0, FIRST_SLICE)]
    while parts:
        members, at, width = parts.pop()
        split = defaultdict(list)
        for i in members:
            split[texts[i][at : at + width]].append(i)
        for piece, group in split.items():
            if len(group) == 1 or len(piece) < width:
                yield group
            else:
                parts.append((group, at + width, min(2 * width, LARGEST_SLICE)))


def normalized(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case."""
    return (text or "").encode().lower()


def _largest(keys: list[int | None], group: list[int]) -> int:
    return max(group, key=lambda i: (keys[i] is not None, keys[i] or 0))


def _dealt(texts: DataFrame) -> DataFrame:
    """Rows with equal ``text`` side by side in one task, few others with them."""
    size = F.octet_length("text")
    digits = texts.withColumn("digits", F.struct(size, F.substring("text", 1, 8), F.substring("text", (size / 2).cast("int"), 8), F.substring("text", -8, 8)))
    return digits.repartition("digits").sortWithinPartitions("digits").select("digits", *texts.columns)


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of ``_dealt`` about a batch at a time, those with equal digits always together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        digits = batch.column(0)
        last = digits[-1]
        # Rows are sorted, so those that may go on in the next batch are at the end.
        start = bisect_left(range(len(digits)), True, key=lambda i: digits[i] == last)
        ended = start > 0 or (held and held[-1].column(0)[-1] != last)
        if start:
            held.append(batch.slice(0, start))
        if ended:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``text_sha256`` names the normalised text for later comparisons; it plays
    no part in finding equal texts.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [normalized(text) for text in batch.column(1).to_pylist()]
            rows = []
            for group in equal_texts(texts):
                top, digest = _largest(keys, group), hashlib.sha256(texts[group[0]]).hexdigest()
                rows += [(keys[i], group_id, digest, len(group), texts[i] if i == top else None) for i in group]
                group_id += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()))], ["doc_id", "part", "text_sha256", "size", "text"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_runs(batches):
            rows = block.drop_columns("digits").to_pydict()
            found = []
            for group in equal_texts(rows["text"]):
                top = _largest(rows["doc_id"], group)
                size = sum(rows["size"][i] for i in group)
                found += [(rows["part"][i], rows["doc_id"][top], size, i == top) for i in group]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()))], ["part", "keep_id", "group_size", "stays"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = stored(rows.mapInArrow(collapse, "doc_id long, part long, text_sha256 string, size long, text binary"), "exact-dedup")
    merged = _dealt(parts.where("text IS NOT NULL").select("doc_id", "part", "size", "text")).mapInArrow(merge, "part long, keep_id long, group_size long, stays boolean")
    return parts.select("doc_id", "part", "text_sha256", F.col("text").isNotNull().alias("top")).join(merged, "part").select(
        "doc_id", "keep_id", "group_size", (F.col("top") & F.col("stays")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns as they were."""

    def unique(batches: Iterator[pa.RecordBatch], key: int, text: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_pylist()
            tops = [_largest(keys, group) for group in equal_texts(batch.column(text).to_pylist())]
            yield batch.take(pa.array(tops, pa.int64()))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([normalized(text) for text in batch.column(1).to_pylist()], pa.binary())
            yield from unique(iter([pa.RecordBatch.from_arrays([batch.column(0), texts, batch.column(2)], ["doc_id", "text", "row"])]), 0, 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_runs(batches):
            rows = block.combine_chunks().to_batches()
            yield from (part.select(["row"]) for part in unique(iter(rows), 1, 2))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), F.struct("*").alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    local = rows.mapInArrow(collapse, f"doc_id long, text binary, row {kind}")
    return _dealt(local).mapInArrow(merge, f"row {kind}").select("row.*")
