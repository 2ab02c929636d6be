"""Quality filter by perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, so it
knows spelling, spacing and punctuation and needs no word list.  Its counts and
probabilities are Spark tables keyed by the n-gram, joined and grouped by that
key; nothing of the model passes through the driver but four sums per order.

The finished model is written as shards, each a bounded run of sorted keys.
Scoring reads the documents once and looks their n-grams up shard by shard, so
a task holds one shard at a time however large the model grows.

A document is rejected if it is more surprising than the given quantile of held-out
trusted documents in its language.  The perplexity of a text scatters less the longer
it is, so its distance from the language's mean is weighed by the root of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.llm.storage import new_folder, stored
from teamlens.llm.token_files import _store

ORDER = 5
CHUNK = 1 << 20
SHARD_ROWS = 4_000_000
SIDE = 0x9E3779B97F4A7C15
# Words of 64 bits in the filter of trusted ids: the most rows that it broadcasts.
FILTER_WORDS = 1 << 18


def codes(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each after ``order - 1`` line breaks, and where each begins."""
    lead = "\n" * (order - 1)
    joined = "".join(lead + (text or "") for text in texts)
    sizes = [len(text or "") + order - 1 for text in texts]
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), np.cumsum([0, *sizes])


def keys(points: np.ndarray, length: int) -> np.ndarray:
    """64-bit keys of all n-grams of one length, by the place of their first character."""
    made = np.full(max(0, len(points) - length + 1), length, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            made = (made ^ points[i : len(points) - length + 1 + i]) * np.uint64(SIDE)
            made ^= made >> np.uint64(29)
    return made


def _parts(texts: pa.ChunkedArray | pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of bounded total length; a single longer text stands alone."""
    part, size = [], 0
    for value in texts:
        text = value.as_py()
        if part and size + len(text or "") > CHUNK:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``(gram, count)`` of every n-gram of the given order in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch.column(0)):
                points, starts = codes(part, order)
                inside = np.ones(len(points), bool)
                for i in range(order - 1):
                    inside[np.maximum(starts[1:] - 1 - i, 0)] = False  # would run into the next text
                at = np.flatnonzero(inside[: len(points) - order + 1])
                _, first, counts = np.unique(keys(points, order)[at], return_index=True, return_counts=True)
                grams = [points[i : i + order].tobytes().decode("utf-32-le") for i in at[first]]
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(counts, pa.int64())], ["gram", "count"])

    return texts.select("text").mapInArrow(count, "gram string, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n = counts.agg(*[F.count(F.when(F.col("count") == i, 1)) for i in (1, 2, 3, 4)]).first()
    if not all(n):
        return [0.5, 0.75, 0.9]  # too few n-grams to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def train(trusted: DataFrame, order: int = ORDER) -> str:
    """Fit the model to the column ``text``; returns the folder of its shards."""
    counts = {order: stored(count_ngrams(trusted, order), "ngrams")}
    for n in range(order - 1, 0, -1):
        # Below the top, an n-gram counts once for every character that comes before it.
        counts[n] = stored(counts[n + 1].groupBy(F.substring("gram", 2, n).alias("gram")).agg(F.count(F.lit(1)).alias("count")), "ngrams")
    vocabulary = counts[1].count() + 1
    lower: DataFrame | None = None
    entries = None
    for n in range(1, order + 1):
        cuts = _discounts(counts[n])
        discount: Column = F.element_at(F.array(*map(F.lit, cuts)), F.least("count", F.lit(3)).cast("int"))
        table = counts[n].select("gram", "count", F.substring("gram", 1, n - 1).alias("context"), F.substring("gram", 2, n - 1).alias("suffix"), discount.alias("discount"))
        contexts = table.groupBy("context").agg(F.sum("count").alias("total"), F.sum("discount").alias("saved"))
        contexts = contexts.select("context", "total", (F.col("saved") / F.col("total")).alias("backoff"))
        seen = table.join(contexts, "context")
        below = F.lit(1.0 / vocabulary)
        if lower is not None:
            seen = seen.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
            below = F.col("below")
        lower = stored(seen.select("gram", ((F.col("count") - F.col("discount")) / F.col("total") + F.col("backoff") * below).alias("p")), "ngrams")
        made = lower.select("gram", F.log("p").alias("value"), F.lit(False).alias("context")).union(
            contexts.select(F.col("context"), F.log("backoff"), F.lit(True))
        )
        entries = made if entries is None else entries.union(made)
    return _write_shards(entries, vocabulary)


def _write_shards(entries: DataFrame, vocabulary: int) -> str:
    """Sorted keys with their values; a context's key is that of its text, inverted."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.zeros(batch.num_rows, np.uint64)
            grams = batch.column(0).to_pylist()
            sizes = np.array([len(gram) for gram in grams])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                points = np.frombuffer("".join(grams[i] for i in at).encode("utf-32-le"), "<u4")
                made[at] = keys(points, int(size))[:: int(size)] if size else keys(np.zeros(1, "<u4"), 0)[0]
            context = batch.column(2).to_numpy(zero_copy_only=False)
            made[context] = ~made[context]
            yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64)), batch.column(1)], ["key", "value"])

    folder = new_folder(entries.sparkSession, "ngram-model")
    unknown = entries.sparkSession.range(1).select(F.lit("").alias("gram"), F.log(F.lit(1.0 / vocabulary)), F.lit(False))
    rows = stored(entries.union(unknown).mapInArrow(keyed, "key long, value double"), "ngrams")
    shards = -(-rows.count() // SHARD_ROWS)
    rows.repartitionByRange(shards, "key").sortWithinPartitions("key").write.parquet(folder)
    return folder


@lru_cache(maxsize=2)
def _shard(folder: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    store, root = _store(folder)
    table = pq.read_table(f"{root}/{name}", filesystem=store)
    return table["key"].to_numpy(), table["value"].to_numpy()


def _look_up(folder: str, names: list[str], wanted: np.ndarray) -> np.ndarray:
    """Values of the keys, NaN where the model has none."""
    wanted, back = np.unique(wanted.view(np.int64), return_inverse=True)
    values = np.full(len(wanted), np.nan)
    for name in names:
        known, found = _shard(folder, name)
        if len(known):
            low, high = np.searchsorted(wanted, known[0]), np.searchsorted(wanted, known[-1], side="right")
            at = np.searchsorted(known, wanted[low:high])
            hit = known[at] == wanted[low:high]
            values[low:high][hit] = found[at[hit]]
    return values[back]


def log_probabilities(points: np.ndarray, order: int, look_up) -> np.ndarray:
    """Natural log probability of each character from position ``order - 1`` on, given those before it.

    Each distinct n-gram is worked out once, and all orders that it may back off
    to are looked up together, so the model is gone through once.
    """
    _, first, back = np.unique(keys(points, order), return_index=True, return_inverse=True)
    windows = points[first[:, None] + np.arange(order)].ravel()
    last = np.arange(order - 1, len(windows), order)
    orders = range(order, 0, -1)
    grams = [keys(windows, n)[last - n + 1] for n in orders]
    contexts = [~keys(windows, n - 1)[last - n + 1] for n in orders]
    values = look_up(np.concatenate([*grams, *contexts, keys(np.zeros(1, "<u4"), 0)[:1]]))
    found = values[:-1].reshape(2, order, len(first))
    total = np.zeros(len(first))
    left = np.ones(len(first), bool)
    for gram, backoff in zip(*found):
        known = left & ~np.isnan(gram)
        total[known] += gram[known]
        left &= ~known
        total[left] += np.nan_to_num(backoff[left])
    total[left] += values[-1]
    return total[back]


def add_perplexity(docs: DataFrame, folder: str, columns: list[str], order: int = ORDER) -> DataFrame:
    """The given columns as ``row``, with each whole text's ``perplexity`` per character and its ``length``.

    A missing or empty text has no perplexity.
    """
    names = sorted(path.rsplit("/", 1)[-1] for path in docs.sparkSession.read.parquet(folder).inputFiles())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[float | None] = []
            lengths: list[int] = []
            for part in _parts(batch.column(1)):
                points, starts = codes(part, order)
                logs = np.concatenate([np.zeros(order - 1), log_probabilities(points, order, lambda wanted: _look_up(folder, names, wanted))])
                sums = np.concatenate([[0], np.cumsum(logs)])
                for text, start, end in zip(part, starts[:-1] + order - 1, starts[1:]):
                    made.append(float(np.exp((sums[start] - sums[end]) / (end - start))) if text else None)
                    lengths.append(int(end - start))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.float64()), pa.array(lengths, pa.int64())], ["row", "perplexity", "length"])

    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, perplexity double, length long")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The columns ``doc_id`` and ``text`` of documents whose id is in the column ``known``, which has no repeats.

    A bit filter of fixed size first drops most of the others, so their texts
    are not shuffled for the exact join.  With very many ids the filter fills up
    and drops fewer; the result stays the same.
    """
    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key, F.lit("filter")), F.lit(64 * FILTER_WORDS))

    bits = ids.select(place("known").alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
    placed = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", place("doc_id"))
    likely = placed.join(F.broadcast(bits), F.shiftright("place", 6) == F.col("word")).where(F.getbit("bits", F.col("place").bitwiseAND(63).cast("int")) == 1)
    # An inner join, since Spark would move a semi join below the filter.
    return likely.join(ids, F.col("doc_id") == F.col("known")).select("doc_id", "text")


def judge_quality(docs: DataFrame, trusted: DataFrame, columns: list[str], quantile: float = 0.99, least: int = 20) -> DataFrame:
    """The given columns as ``row``, with ``perplexity``, ``limit`` and ``kept``.

    ``trusted`` has the ``doc_id`` of documents known to be good.  Four fifths of
    them train the model; the rest set the limits of each ``lang``, or the common
    ones where a language has fewer than ``least`` of them or is missing.  The limit
    comes nearer to the language's mean as texts grow longer.  Without any held-out
    document there is no limit.  A text without perplexity is not kept.
    """
    known = trusted.select(F.col("doc_id").cast("long").alias("known")).where("known IS NOT NULL").distinct()
    held_out = F.pmod(F.xxhash64("known"), F.lit(5)) == 0
    folder = train(with_ids(docs, known.where(~held_out)))
    needed = [*dict.fromkeys([*columns, "doc_id", "lang"])]
    scored = stored(add_perplexity(docs, folder, needed), "perplexity")
    good = scored.select("row.doc_id", F.col("row.lang").alias("language"), F.log("perplexity").alias("log"), F.col("length").cast("double").alias("length"))
    good = stored(good.where("log IS NOT NULL").join(known.where(held_out), F.col("doc_id") == F.col("known"), "left_semi"), "held-out")

    def weighed(column: str) -> Column:
        return (F.col(column) - F.col("mean")) * F.sqrt("length")

    mean = (F.sum(F.col("log") * F.col("length")) / F.sum("length")).alias("mean")
    cut = F.percentile_approx(weighed("log"), quantile, 10_000).alias("cut")
    everywhere = good.agg(mean).first()["mean"]
    common_cut = good.withColumn("mean", F.lit(everywhere).cast("double")).agg(cut).first()["cut"]
    means = good.groupBy("language").agg(mean, F.count(F.lit(1)).alias("held")).where(F.col("held") >= least)
    limits = stored(good.join(means, "language").groupBy("language", "mean").agg(cut), "limits")
    middle, most = F.coalesce("mean", F.lit(everywhere).cast("double")), F.coalesce("cut", F.lit(common_cut).cast("double"))
    limit = F.coalesce(F.exp(middle + most / F.sqrt(F.greatest("length", F.lit(1)))), F.lit(float("inf")))
    judged = scored.join(limits, F.col("row.lang") == F.col("language"), "left").withColumn("limit", limit)
    return judged.select(F.struct(*[F.col(f"row.`{name}`") for name in columns]).alias("row"), "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept"))
