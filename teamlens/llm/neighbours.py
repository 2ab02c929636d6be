"""Approximate nearest neighbours over learned partitions.

A graph of the closest directions in a bounded sample is cut into parts of equal
size with few edges between them, and a small classifier learns to file every
vector under a part by its direction.  A second one learns what share of a
query's neighbours, by inner product, is filed under each part.  A query visits
its most probable parts, as many as are expected to hold the wanted share of its
neighbours, and is compared exactly with all vectors there.

Nearness is the largest inner product, computed in double precision.  Vectors
that are missing, all zero or hold missing or non-finite components, or whose
length differs from the sample's most common one, take no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 16_000
ROUNDS = 12
PIECE = 3_000
BLOCK = 1 << 22
TIE = 1e-9


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of the vectors that take part."""
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), v.alias("embedding")).where(sound)


def neighbour_graph(points: np.ndarray, links: int) -> np.ndarray:
    """The ``links`` nearest other points of each point."""
    near = np.empty((len(points), links), np.int32)
    for low in range(0, len(points), 1000):
        scores = points[low : low + 1000] @ points.T
        scores[np.arange(len(scores)), np.arange(low, low + len(scores))] = -np.inf
        near[low : low + 1000] = np.argpartition(-scores, links - 1, axis=1)[:, :links]
    return near


def balanced_parts(points: np.ndarray, near: np.ndarray, parts: int, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) of nearly equal size.

    Halving along the principal direction gives equal parts to start from; points
    then move to the part that holds most of their neighbours while it has room.
    """
    part = np.zeros(len(points), np.int64)
    for _ in range(parts.bit_length() - 1):
        halves = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = points[own] - points[own].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(centred @ axis, kind="stable")[len(own) // 2 :]]] += 1
        part = halves
    room = int(slack * len(points) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    for _ in range(ROUNDS):
        votes = np.zeros((len(points), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(points)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(points)), part]
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[wish[i]] < room:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i] = wish[i]
    return part


def fit_router(points: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 20) -> list[np.ndarray]:
    """A classifier with one hidden layer from vector to its neighbours' parts, fitted by Adam."""
    rng = np.random.default_rng(0)
    inputs, parts = points.shape[1], shares.shape[1]
    layers = [rng.normal(0, (2 / inputs) ** 0.5, (inputs, hidden)), np.zeros(hidden), rng.normal(0, (1 / hidden) ** 0.5, (hidden, parts)), np.zeros(parts)]
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(points)), max(1, len(points) // 256)):
            x = points[rows]
            h = np.maximum(x @ layers[0] + layers[1], 0)
            p = (_softmax(h @ layers[2] + layers[3]) - shares[rows]) / len(rows)
            back = (p @ layers[2].T) * (h > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(axis=0), h.T @ p, p.sum(axis=0))):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                layers[i] -= 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def route(points: np.ndarray, router: list[np.ndarray]) -> np.ndarray:
    """Share of each vector's neighbours that each part is expected to hold."""
    scale = np.linalg.norm(points, axis=1, keepdims=True)
    h = np.maximum(points / scale @ router[0] + router[1], 0)
    return _softmax(h @ router[2] + router[3])


def visited(shares: np.ndarray, coverage: float) -> np.ndarray:
    """Which parts each query visits: the fewest that should hold ``coverage`` of its neighbours."""
    order = np.argsort(-shares, axis=1, kind="stable")
    before = np.cumsum(np.take_along_axis(shares, order, axis=1), axis=1) - np.take_along_axis(shares, order, axis=1)
    chosen = np.zeros(shares.shape, bool)
    np.put_along_axis(chosen, order, before < coverage, axis=1)
    return chosen


def learn_router(vectors: DataFrame, parts: int = 16, sample: int = SAMPLE, links: int = 10) -> list[np.ndarray]:
    """Fit the partitions on at most ``sample`` vectors, chosen by a hash of their id."""
    chosen = usable(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    rows = [row["embedding"] for row in chosen.select("embedding").collect()]
    width = Counter(map(len, rows)).most_common(1)[0][0] if rows else 1
    points = np.array([row for row in rows if len(row) == width], np.float64).reshape(-1, width)
    return fit_partitions(points, parts, links)


def fit_partitions(points: np.ndarray, parts: int, links: int) -> list[np.ndarray]:
    """The layers of the classifier that files vectors, then of the one that routes queries."""
    if len(points) < 4 * parts:
        return [np.zeros((points.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)] * 2  # one part holds all
    links = min(links, len(points) - 1)
    directions = points / np.linalg.norm(points, axis=1, keepdims=True)

    def shares(near: np.ndarray, part: np.ndarray) -> np.ndarray:
        held = np.zeros((len(points), parts))
        np.add.at(held, (np.repeat(np.arange(len(points)), links), part[near].ravel()), 1 / links)
        return held

    close = neighbour_graph(directions, links)
    filing = fit_router(directions, shares(close, balanced_parts(directions, close, parts)))
    return filing + fit_router(directions, shares(neighbour_graph(points, links), route(points, filing).argmax(axis=1)))


def nearest(vectors: DataFrame, queries: DataFrame, router: list[np.ndarray], k: int = 20, coverage: float = 0.93) -> DataFrame:
    """The ``k`` nearest vectors found for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and repeated rows of ``vectors`` are candidates of their own, while
    a repeated row of ``queries`` is asked once.  A part with more
    than ``PIECE`` vectors is dealt over several tasks, so copies of one vector
    cannot fill a task; each sends on at most ``k`` candidates of a query.
    """
    width = router[0].shape[0]

    def file(role: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                points = batch.column(1).flatten().to_numpy().reshape(-1, width)
                shares = route(points, router[4 * role :][:4])
                row, part = np.nonzero(visited(shares, coverage)) if role else (np.arange(len(points)), shares.argmax(axis=1))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), taken.column(0), taken.column(1)], ["part", "vec_id", "embedding"])

        return run

    def filed(rows: DataFrame, role: int) -> DataFrame:
        sound = usable(rows).where(F.size("embedding") == width)
        return sound.mapInArrow(file(role), "part int, vec_id long, embedding array<double>")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [_top(right, left, k)] if left.num_rows and right.num_rows else []
        return pa.concat_tables([pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}), *found])

    held = filed(vectors, 0)
    sizes = dict(held.groupBy("part").count().collect())  # a row per part
    pieces = F.get(F.array(*[F.lit(-(-sizes.get(part, 1) // PIECE)) for part in range(len(router[3]))]), F.col("part"))
    candidates = held.withColumn("task", F.pmod(F.monotonically_increasing_id(), pieces).cast("int"))
    asked = filed(queries.select("vec_id", "embedding").distinct(), 1).withColumn("task", F.explode(F.sequence(F.lit(0), pieces - 1)))
    pairs = candidates.groupBy("part", "task").cogroup(asked.groupBy("part", "task")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["embedding"].combine_chunks()
    return table["vec_id"].to_numpy(), column.flatten().to_numpy().reshape(table.num_rows, -1)


def _top(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest of the held vectors, with equal vectors scored equally."""
    (query_ids, queries), (ids, points) = _matrix(asked), _matrix(held)
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    rows = []
    for low in range(0, len(queries), step := max(1, BLOCK // len(points))):
        rough = queries[low : low + step] @ points.T
        rough[query_ids[low : low + step, None] == ids] = -np.inf
        place = max(0, rough.shape[1] - k)
        least = np.partition(rough, place, axis=1)[:, place]
        for i, query in enumerate(queries[low : low + step]):
            near = np.flatnonzero((rough[i] >= least[i] - TIE) & (rough[i] > -np.inf))
            exact = (points[near] * query).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            rows += [(query_ids[low + i], ids[near[j]], exact[j]) for j in best]
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})
