"""Token-id files: raw id payloads with a minimal perfect hash index.

A data set is a folder of files, each holding the ids of a range of documents
in ascending key order, without framing, plus an index beside it:

* ``<name>.ids``: little-endian unsigned ids, 2 bytes each if the vocabulary
  fits, else 4; every document ends with the end id.
* ``<name>.npz``: where each document ends, the keys in payload order, and a
  minimal perfect hash from key to document with a stored fingerprint, so that
  a key is found, or known to be absent, in constant time.
* ``manifest/``: one row per file with its order, key range and totals.

Tasks write files under names of their own and report them in the manifest
only when they succeed, so a repeated or lost task leaves no wrong data.
"""

from __future__ import annotations

import io
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamlens.llm.words import word_encoder

MANIFEST = "part int, path string, first_key long, last_key long, documents long, ids long, width int"
SCAN_ROWS = 500


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys, independent for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash over distinct integer keys, by levels of bit arrays.

    Each level hashes the keys left over into twice as many bits and keeps
    those that fall alone; a key's slot is the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes, rest = [], [], keys
        while len(rest):
            size = -(-2 * len(rest) // 64) * 64
            at = (_mix(rest, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            rest = rest[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or any slot, for a key that was not built in."""
        slots = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + (_mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[hit]] = (self.ranks[at >> 6] + before)[hit]
            left = left[~hit]
        return slots


class FileIndex:
    """Where each document of one file lies."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.hash = PerfectHash(arrays["words"], arrays["sizes"])

    @classmethod
    def build(cls, keys: list[int | None], ends: list[int]) -> FileIndex:
        """``keys`` ascend, missing ones first; equal keys lie side by side."""
        missing = sum(key is None for key in keys)
        known = np.array(keys[missing:], np.int64)
        distinct, first, copies = np.unique(known, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        slots = hashed.slots(distinct)
        prints, document, count = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        prints[slots] = _mix(distinct, -1).astype(np.uint32)
        document[slots], count[slots] = first + missing, copies
        return cls({"words": hashed.words, "sizes": hashed.sizes, "prints": prints, "document": document, "copies": count,
                    "ends": np.array([0, *ends], np.int64), "keys": known, "missing": np.array(missing)})

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; zero documents if absent."""
        if not len(self.arrays["prints"]):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slots = self.hash.slots(keys)
        found = (slots >= 0) & (self.arrays["prints"][slots] == _mix(keys, -1).astype(np.uint32))
        return self.arrays["document"][slots], np.where(found, self.arrays["copies"][slots], 0)


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _read_index(store, path: str) -> FileIndex:
    with store.open_input_file(f"{path}.npz") as file, np.load(io.BytesIO(file.read())) as arrays:
        return FileIndex(dict(arrays))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the ids to ``folder`` in ascending key order.

    ``tokenizer`` is the content of a tokenizers file.  A missing text is an
    empty document: its end id alone.  Missing keys come first, equal keys
    side by side in order of their text.  The folder must not exist yet.  The
    session's shuffle partitions set the number of files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        end = end_id.to_bytes(encode.width, "little")
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, keys, ends, total = uuid.uuid4().hex, [], [], 0
        with store.open_output_stream(f"{root}/{name}.ids") as file:
            for batch in batches:
                keys += batch.column(0).to_pylist()
                for value in batch.column(1):
                    ids = encode(value.as_py()) + end
                    total += len(ids) // encode.width
                    ends.append(total)
                    file.write(ids)
        if keys:
            with store.open_output_stream(f"{root}/{name}.npz") as file:
                buffer = io.BytesIO()
                np.savez(buffer, **FileIndex.build(keys, ends).arrays)
                file.write(buffer.getvalue())
            known = [k for k in (next((k for k in keys if k is not None), None), keys[-1])]
            row = [TaskContext.get().partitionId(), name, *known, len(keys), total, encode.width]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                ["part", "path", "first_key", "last_key", "documents", "ids", "width"],
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    files = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(write, MANIFEST)
    files.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token-id folder, found through the index.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (end id included) and ``ids`` (little-endian unsigned 32-bit).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            index = _read_index(store, f"{root}/{row['path']}")
            keys, missing, ends = index.arrays["keys"], int(index.arrays["missing"]), index.arrays["ends"]
            first, copies = index.find(keys)
            at = np.arange(missing, missing + len(keys))
            if not ((first <= at) & (at < first + copies)).all():
                raise ValueError(f"{row['path']}: the index does not match its keys")
            with store.open_input_file(f"{root}/{row['path']}.ids") as file:
                for low in range(0, row["documents"], SCAN_ROWS):
                    high = min(low + SCAN_ROWS, row["documents"])
                    size = int(ends[high] - ends[low])
                    ids = np.frombuffer(file.read_at(size * row["width"], int(ends[low]) * row["width"]), f"<u{row['width']}").astype("<u4").tobytes()
                    cuts = (ends[low : high + 1] - ends[low]) * 4
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if i < missing else int(keys[i - missing]) for i in range(low, high)], pa.int64()),
                            pa.array(ends[low:high] + row["start"], pa.int64()),
                            pa.array(np.diff(ends[low : high + 1]), pa.int64()),
                            pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0)))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


class TokenFiles:
    """Keyed access to a token-id folder from a single process, such as a data loader."""

    def __init__(self, folder: str):
        import pyarrow.parquet as pq

        self.store, self.root = _store(folder)
        rows = pq.read_table(f"{self.root}/manifest", filesystem=self.store).to_pylist()
        self.files = sorted((row for row in rows if row["last_key"] is not None), key=lambda row: row["part"])
        self.last_keys = [row["last_key"] for row in self.files]
        self.indexes: dict[str, FileIndex] = {}

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of the documents with this key; an empty list if there is none."""
        at = bisect_left(self.last_keys, key)
        if at == len(self.files):
            return []
        row = self.files[at]
        path = f"{self.root}/{row['path']}"
        index = self.indexes.get(path) or self.indexes.setdefault(path, _read_index(self.store, path))
        (first,), (copies,) = index.find(np.array([key], np.int64))
        with self.store.open_input_file(f"{path}.ids") as file:
            spans = [(int(index.arrays["ends"][i]), int(index.arrays["ends"][i + 1])) for i in range(first, first + copies)]
            return [np.frombuffer(file.read_at((b - a) * row["width"], a * row["width"]), f"<u{row['width']}") for a, b in spans]
