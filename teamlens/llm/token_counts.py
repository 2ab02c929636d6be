"""Token counts that follow edits without encoding whole texts again.

A document's text is cut into segments whose encodings are independent, and a
binary tree over them holds the tokens of every subtree.  An edit touches the
segments it falls in, and a neighbour only where the cut between them no longer
separates tokens; those are encoded again and the sums above them updated.
What was encoded again is cut again, so segments stay short however often a text
changes; only text without a space can't be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.byte_bpe import encoding, segments

SEGMENT = 512
CUT_BEFORE = " \t\n\r"
ROWS = 500


class CountedText:
    """A text's segments and the tree of their token counts; ``tree[1]`` is the total."""

    def __init__(self, segments: list[str], tree: list[int], encode):
        self.segments, self.tree, self.encode = segments, tree, encode
        self.encoded = 0

    @classmethod
    def count(cls, text: str, encode) -> CountedText:
        made = cls([], [], encode)
        parts = list(segments(text, SEGMENT))
        made._plant(parts, [made._tokens(part) for part in parts])
        return made

    def _plant(self, parts: list[str], tokens: list[int]) -> None:
        """Build the tree over segments whose tokens are known."""
        leaves = 1 << (len(parts) - 1).bit_length()
        self.segments, self.tree = parts, [0] * leaves + tokens + [0] * (leaves - len(parts))
        for node in range(leaves - 1, 0, -1):
            self.tree[node] = self.tree[2 * node] + self.tree[2 * node + 1]

    @classmethod
    def restore(cls, text: str, spans: list[int], tree: list[int], encode) -> CountedText:
        """From a stored text, the lengths of its segments and its tree."""
        ends = [0]
        for span in spans:
            ends.append(ends[-1] + span)
        return cls([text[a:b] for a, b in zip(ends, ends[1:])], list(tree), encode)

    def _tokens(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encode(text))

    def _locate(self, at: int) -> tuple[int, int]:
        """The segment that holds a character position, and the position in it."""
        for i, part in enumerate(self.segments):
            if at <= len(part):
                return i, at
            at -= len(part)
        return len(self.segments) - 1, len(self.segments[-1])

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; positions past the end mean the end."""
        first, start = self._locate(max(at, 0))
        last, end = self._locate(max(at, 0) + max(removed, 0))
        region = self.segments[first][:start] + inserted + self.segments[last][end:]
        while first > 0 and region[:1] not in (*CUT_BEFORE,):
            first -= 1
            region = self.segments[first] + region
        while last + 1 < len(self.segments) and (not region or region[-1].isspace() or not self.segments[last + 1]):
            last += 1
            region += self.segments[last]
        # Even parts of one to two segments' length: cut at a fixed length, the rests would become ever more.
        parts = list(segments(region, -(-len(region) // max(len(region) // SEGMENT, 1))))
        tokens = [self._tokens(part) for part in parts]
        unused = last + 1 - first - len(parts)
        if unused >= 0 and 2 * (self.segments.count("") + unused) <= len(self.segments):
            for i, part, count in zip(range(first, last + 1), parts + [""] * unused, tokens + [0] * unused):
                self._set(i, part, count)
            return
        leaves = self.tree[len(self.tree) // 2 :]
        found = [*zip(self.segments[:first], leaves), *zip(parts, tokens), *zip(self.segments[last + 1 :], leaves[last + 1 :])]
        kept = [(part, count) for part, count in found if part] or [("", 0)]
        self._plant([part for part, _ in kept], [count for _, count in kept])

    def _set(self, i: int, text: str, tokens: int) -> None:
        self.segments[i] = text
        node = len(self.tree) // 2 + i
        change = tokens - self.tree[node]
        while node and change:
            self.tree[node] += change
            node //= 2


_STATE = [("n_tokens", "long", pa.int64()), ("spans", "array<int>", pa.list_(pa.int32())), ("tree", "array<int>", pa.list_(pa.int32()))]


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``n_tokens`` and the state that later edits need: ``spans`` and ``tree``.

    ``ranks`` is the content of a .tiktoken file.  A missing text counts as empty.
    Columns that already bear the new names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            counted = [CountedText.count(text.as_py() or "", encode) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *_state(counted)], ["row", *(name for name, _, _ in _STATE)])

    made = [name for name, _, _ in _STATE]
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in made]).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{name} {kind}" for name, kind, _ in _STATE)
    return rows.mapInArrow(run, schema).select("row.*", *made)


def apply_edits(counted: DataFrame, ranks: str) -> DataFrame:
    """Apply each document's ``edits`` in order and bring its token count up to date.

    ``counted`` comes from ``count_tokens`` (or this function) and has a column
    ``edits``: an array of structs ``at``, ``removed`` and ``inserted``, each
    relative to the text that the one before it left.  Returns ``doc_id``, the
    new ``text``, ``n_tokens``, ``spans`` and ``tree``, and ``encoded_chars``, the
    characters that had to be encoded again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                made = []
                for row in part.to_pylist():
                    state = CountedText.restore(row["text"] or "", row["spans"], row["tree"], encode)
                    for edit in row["edits"] or []:
                        if edit:
                            state.edit(edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                    made.append(state)
                texts, work = pa.array(["".join(state.segments) for state in made], pa.string()), pa.array([state.encoded for state in made], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), texts, *_state(made), work], ["doc_id", "text", *(name for name, _, _ in _STATE), "encoded_chars"])

    schema = "doc_id long, text string, " + ", ".join(f"{name} {kind}" for name, kind, _ in _STATE) + ", encoded_chars long"
    return counted.select(F.col("doc_id").cast("long"), "text", "spans", "tree", "edits").mapInArrow(run, schema)


def _state(counted: list[CountedText]) -> list[pa.Array]:
    columns = [[text.tree[1] for text in counted], [[len(part) for part in text.segments] for text in counted], [text.tree for text in counted]]
    return [pa.array(column, kind) for column, (_, _, kind) in zip(columns, _STATE)]
