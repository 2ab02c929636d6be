"""Packing of token sequences: first-fit decreasing in randomised groups.

Documents are dealt at random into groups, and each group is packed on its
own, so no step sees the whole collection.  A document fills whole sequences
first; what is left of it goes to the first open sequence with room, longest
remainders first.  A tournament tree over the sequences' free room finds that
sequence in logarithmic time.  The emptiest sequences then fill up the others, so
each group leaves a single one that needs more than a little padding; that one is
cut at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.words import word_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_KINDS = [pa.int64()] * 6 + [pa.binary()]
ROWS = 2_000
DOCUMENTS_IN_GROUP = 5_000


def first_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item positions; ``lengths`` must descend and not exceed ``size``."""
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)
    bins: list[list[int]] = []
    for item, length in enumerate(lengths):
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def sequence_lengths(filled: int, size: int, spare: int) -> list[int]:
    """How to cut a bin: whole if padding it costs at most ``spare`` ids, else at powers of two, which need none."""
    if size - filled <= spare:
        return [filled]
    return [1 << bit for bit in range(filled.bit_length() - 1, -1, -1) if filled >> bit & 1]


def fill_up(bins: list[list[tuple[int, int, int]]], size: int, spare: int) -> list[list[tuple[int, int, int]]]:
    """Pour the emptiest bins into the room that others have left, cutting items where needed.

    An entry is an item with the part of it that the bin holds.  Afterwards all
    bins but one have room for ``spare`` ids at most.
    """
    def filled(entries: list[tuple[int, int, int]]) -> int:
        return sum(end - start for _, start, end in entries)

    bins = sorted(bins, key=filled, reverse=True)
    taken = 0
    while taken < len(bins) - 1:
        room = size - filled(bins[taken])
        if room <= spare:
            taken += 1
            continue
        item, start, end = bins[-1].pop()
        cut = min(end, start + room)
        bins[taken].append((item, start, cut))
        if cut < end:
            bins[-1].append((item, cut, end))
        if not bins[-1]:
            bins.pop()
    return bins


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, spare: int = 8, groups: int | None = None) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``size`` ids.

    Each document is its ids and ``end_id``; a missing or empty text is
    ``end_id`` alone, and a repeated row is packed again.  Every id lies in
    exactly one piece.  Returns ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (in the sequence) and ``ids`` (little-endian unsigned 32-bit).  ``groups``
    defaults to one for every 5,000 documents, whose last ids a task holds.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        rests: list[tuple] = []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(np.frombuffer(encode(text.as_py()), f"<u{encode.width}"), end_id).astype("<u4")
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    rows.append((key, start, size, len(ids), sequence, 0, ids[start : start + size].tobytes()))
                    sequence += 1
                    if len(rows) >= ROWS:
                        yield _batch(rows)
                        rows = []
                if whole < len(ids):
                    rests.append((key, whole, len(ids), ids[whole:].tobytes()))
        rests.sort(key=lambda rest: -len(rest[3]))
        lengths = [len(rest[3]) // 4 for rest in rests]
        bins = [[(item, 0, lengths[item]) for item in items] for items in first_fit_decreasing(lengths, size)]
        for entries in fill_up(bins, size, spare):
            cuts, offset = sequence_lengths(sum(end - start for _, start, end in entries), size, spare), 0
            for item, start, end in entries:
                key, whole, total, ids = rests[item]
                while start < end:
                    length = min(end - start, cuts[0] - offset)
                    rows.append((key, whole + start, length, total, sequence, offset, ids[4 * start : 4 * (start + length)]))
                    start, offset = start + length, offset + length
                    if offset == cuts[0]:
                        cuts, offset, sequence = cuts[1:], 0, sequence + 1
            if len(rows) >= ROWS:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    groups = groups or -(-docs.count() // DOCUMENTS_IN_GROUP) or 1
    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartition(groups).sortWithinPartitions("doc_id")
    return dealt.mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names)
