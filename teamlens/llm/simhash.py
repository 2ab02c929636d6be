"""Near-duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints that differ in at most ``distance`` bits agree on at least one
of ``distance + 1`` blocks of bits, so each is filed once under every block's
value.  The fingerprints filed under one value are sorted by Gray rank, which
brings similar ones together, and indexed as a tree: a node holds the bits that
all fingerprints below it share and its parent's do not.  A search adds up the
differences on the way down and leaves a node, with everything below it, as
soon as they exceed the distance.

Within a value, linked fingerprints are merged at once and only a link to
each set's smallest member goes on, so a large group of near copies costs as
many links as it has fingerprints, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.storage import stored
from teamlens.operators.graph import connected_components

FAN = 16
QUERIES = 1024
ROWS = 200


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a whole text's word shingles, repeats included.

    A-Z are lower-cased and words are runs without ASCII white space.  Fewer
    words than a shingle has form one shingle; no words give zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(tokens)) - 1
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[a:b], 42) for a, b in zip(starts[: len(tokens) - span].tolist(), ends[span:].tolist())]
    count = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[low : low + (1 << 16)], "<u8")
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct fingerprints in Gray order below a tree of shared bit patterns."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones = zeros = self.codes
        full = np.full(len(codes), ~np.uint64(0))
        levels = [(full, self.codes)]  # bits that a node's fingerprints share, and their values
        while len(levels[-1][0]) > FAN:
            heads = np.arange(0, len(ones), FAN)
            ones, zeros = np.bitwise_and.reduceat(ones, heads), np.bitwise_or.reduceat(zeros, heads)
            levels.append((~(ones ^ zeros), ones))
        self.levels = []  # from the top; each node keeps only the bits its parent does not hold
        above = np.zeros(1, np.uint64)
        for mask, values in reversed(levels):
            own = mask & ~above[np.arange(len(mask)) // (FAN if self.levels else len(mask))]
            self.levels.append((own, values & own))
            above = mask

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions at most ``distance`` bits apart, each pair once, in blocks."""
        for low in range(0, len(self.codes), QUERIES):
            queries = np.arange(low, min(low + QUERIES, len(self.codes)))
            top = len(self.levels[0][0])
            query, node = np.repeat(queries, top), np.tile(np.arange(top), len(queries))
            differ = np.zeros(len(query), np.uint8)
            for depth, (mask, values) in enumerate(self.levels):
                differ = differ + np.bitwise_count((self.codes[query] & mask[node]) ^ values[node])
                near = differ <= distance
                query, node, differ = query[near], node[near], differ[near]
                if depth + 1 < len(self.levels):
                    size = len(self.levels[depth + 1][0])
                    node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                    inside = node < size
                    query, differ, node = np.repeat(query, FAN)[inside], np.repeat(differ, FAN)[inside], node[inside]
            once = query < node
            yield query[once], node[once]


def merge_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union of linked positions: each set's members point to its smallest."""
    while len(left):
        a, b = roots[left], roots[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` between distinct fingerprints that join up all near ones."""
    blocks = distance + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _filed(batches):
            index = GrayIndex(codes)
            roots = np.arange(len(codes))
            for left, right in index.links(distance):
                roots = merge_links(roots, left, right)
            linked = np.flatnonzero(roots != np.arange(len(codes)))
            if len(linked):
                signed = index.codes.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[roots[linked]])], ["src", "dst"])

    filed = prints.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND((1 << cuts[i + 1] - cuts[i]) - 1).alias("value"))
            for i in range(blocks)
        ])).alias("file"),
    ).select("file.block", "file.value", "fingerprint")
    return filed.repartition("block", "value").sortWithinPartitions("block", "value").mapInArrow(search, "src long, dst long").distinct()


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints filed under one block value, for values that hold several."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), batch.column(1).to_numpy()], axis=1)
        codes = batch.column(2).to_numpy()
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *edges], [*edges, len(codes)]):
            if a == b:
                continue
            if last is not None and (keys[a] == last).all():
                held.append(codes[a:b])
                continue
            if sum(map(len, held)) > 1:
                yield np.concatenate(held).view(np.uint64)
            held, last = [codes[a:b]], keys[a]
    if sum(map(len, held)) > 1:
        yield np.concatenate(held).view(np.uint64)


def add_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` as a column ``row``, with each text's ``fingerprint`` as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                made = np.array([fingerprint(text.as_py(), words) for text in part.column(1)], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(made)], ["row", "fingerprint"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint long")


def near_duplicate_groups(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``(fingerprint, component, component_id)``: a key of each set of linked documents and its smallest ``doc_id``.

    ``prints`` has ``doc_id`` and ``fingerprint`` and is read several times.
    Documents without an id take part; a group of only such has no component id.
    """
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    links = stored(linked_fingerprints(nodes.select("fingerprint"), distance), "simhash-links")
    both = links.union(links.select("dst", "src")).distinct()
    sets = connected_components(both.select(F.col("src").alias("node")).distinct(), both)
    joined = nodes.join(sets, nodes.fingerprint == sets.node, "left").select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "component").select("fingerprint", "component", "component_id")


def find_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``."""
    rows = add_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), words)
    prints = stored(rows.select("row.doc_id", "fingerprint"), "simhash")
    groups = near_duplicate_groups(prints, distance)
    return prints.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns."""
    rows = stored(add_fingerprints(docs, words).withColumn("place", F.monotonically_increasing_id()), "simhash")
    prints = rows.select(F.col("row.doc_id").cast("long").alias("doc_id"), "fingerprint", "place")
    groups = near_duplicate_groups(prints.select("doc_id", "fingerprint"), distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "place")).alias("first")
    kept = prints.join(groups, "fingerprint").groupBy("component").agg(first)
    return rows.join(kept.select("first.place"), "place", "left_semi").select("row.*")
