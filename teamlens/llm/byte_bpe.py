"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the pattern runs from a non-space character into white space.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")
LONG_TEXT = 1 << 16
ROWS = 500


@lru_cache(maxsize=2)
def encoding(ranks: str, pattern: str = PATTERN):
    """The tiktoken encoding of a rank file's content, one per worker."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def segments(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters whose encodings join up exactly."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _mapped(docs: DataFrame, source: str, result: str, convert) -> DataFrame:
    """``docs`` with the column ``source`` replaced by the binary column ``result``; others pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = convert()
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                made = pa.array([change(value.as_py()) for value in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), made], ["row", "made"])

    rest = [name for name in docs.columns if name not in (source, result)]
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in rest]).alias("row"), F.col(source).alias("source"))
    kind = rows.schema["row"].dataType.simpleString()
    made = rows.mapInArrow(run, f"row {kind}, made binary")
    return made.select("row.*", F.col("made").alias(result))


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace each whole text by its ids, as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a .tiktoken file.  A missing text counts as
    empty and has no ids; strings that look like special tokens are ordinary
    text.  A column that already bears the new name is replaced.
    """

    def convert():
        encoder = encoding(ranks)
        return lambda value: b"".join(np.array(encoder.encode_ordinary(part), "<u4").tobytes() for part in segments(value or ""))

    return _mapped(docs, text, ids, convert)


def decode_ids(docs: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace each row's ids by the bytes they stand for, which may end within a character."""

    def convert():
        encoder = encoding(ranks)
        return lambda value: encoder.decode_bytes(np.frombuffer(value or b"", "<u4").tolist())

    return _mapped(docs, ids, decoded, convert)
