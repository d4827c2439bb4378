"""Near-duplicate embeddings: exact cosine links by PCA-ordered tiled comparison."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.components import connected_components
from clicklab.sources.scratch import Scratch

SAMPLE_ROWS = 4096          # vectors from which the axes and tile borders are taken
TILE_VALUES = 400_000       # components of a tile's vectors together
BLOCK = 1024                # a block of comparisons has BLOCK * BLOCK cosines
LEADING = 16                # dimensions added at a time
SLACK = 1e-5                # more than single precision can be off


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _merged(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position in each group, after links i-j have joined groups."""
    while (group[i] != group[j]).any():
        parent = np.arange(len(group))
        np.minimum.at(parent, np.maximum(group[i], group[j]), np.minimum(group[i], group[j]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group = parent[group]
    return group


class _Side:
    """Unit vectors, and the same on the principal axes with the norms of what follows
    each run of leading dimensions."""

    def __init__(self, unit: np.ndarray, axes: np.ndarray):
        self.unit, turned = unit, unit @ axes
        self.turned = turned.astype(np.float32)
        squares = np.cumsum(turned[:, ::-1] ** 2, 1)[:, ::-1]
        self.rest = np.sqrt(np.append(squares, np.zeros((len(unit), 1)), 1)).astype(np.float32)


def _linked(a: _Side, b: _Side, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of the vectors of a and b whose cosine is at least ``cosine``."""
    dims = a.turned.shape[1]
    products = np.zeros((len(a.unit), len(b.unit)), np.float32)
    for k in range(0, dims, LEADING):
        end = min(dims, k + LEADING)
        products += a.turned[:, k:end] @ b.turned[:, k:end].T
        open_ = products + np.outer(a.rest[:, end], b.rest[:, end]) >= cosine - SLACK
        n = np.count_nonzero(open_)
        if n * dims <= products.size or end == dims:
            break
    i, j = np.nonzero(open_)
    step = max(1, (1 << 22) // dims)
    true = [np.einsum("ij,ij->i", a.unit[i[s:s + step]], b.unit[j[s:s + step]]) >= cosine
            for s in range(0, len(i), step)]
    keep = np.concatenate(true) if true else np.zeros(0, bool)
    return i[keep], j[keep]


def _compare(axes: np.ndarray, cosine: float):
    """Per vector of two tiles: how many vectors it links with here, and a vector of the
    group that links form here."""
    def run(table: pa.Table) -> pa.Table:
        side, ids = table.column("side").to_numpy(), table.column("id").to_numpy()
        weight = table.column("n").to_numpy()
        unit = _unit(_matrix(table.column("vector")))
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        first = np.flatnonzero(side == 0)
        second = np.flatnonzero(side == 1)
        alone = not len(second)                        # a tile with itself
        second = first if alone else second
        blocks = {k: _Side(unit[second[k:k + BLOCK]], axes) for k in range(0, len(second), BLOCK)}
        for s in range(0, len(first), BLOCK):
            own = blocks[s] if alone else _Side(unit[first[s:s + BLOCK]], axes)
            for t in range(s if alone else 0, len(second), BLOCK):
                i, j = _linked(own, blocks[t], cosine)
                i, j = first[s + i], second[t + j]
                if alone:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, weight[j], len(ids)).astype(np.int64)
                links += np.bincount(j, weight[i], len(ids)).astype(np.int64)
                group = _merged(group, i, j)
        some = links > 0
        return pa.table({"id": ids[some], "n_links": links[some], "near": ids[group[some]]})
    return run


def _deal(axis: np.ndarray, borders: np.ndarray, parts: np.ndarray, reach: np.ndarray):
    """Send each vector to every pair of tiles that holds its own. A range of the axis has
    ``parts`` tiles and meets the ranges up to ``reach``."""
    start = np.concatenate([[0], np.cumsum(parts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = np.searchsorted(borders, _unit(_matrix(batch.column("vector"))) @ axis, "right")
            tile = start[at] + batch.column("draw").to_numpy() % parts[at]
            for own in np.unique(tile):
                rows = batch.filter(pa.array(tile == own)).select(["id", "n", "vector"])
                r = int(np.searchsorted(start, own, "right")) - 1
                low = int(np.searchsorted(reach, r))   # the first range that reaches this one
                for other in range(int(start[low]), int(start[reach[r] + 1])):
                    pair = int(min(own, other)) * int(start[-1]) + int(max(own, other))
                    side = int(own > other)
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.repeat(pa.scalar(pair, pa.int64()), rows.num_rows),
                         pa.repeat(pa.scalar(side, pa.int32()), rows.num_rows)],
                        ["id", "n", "vector", "pair", "side"])
    return run


def _links(vectors: DataFrame, dims: int, cosine: float) -> DataFrame:
    """(id, n_links, near) from every two tiles of vectors with ``dims`` components."""
    sample = _unit(np.array([r[0] for r in vectors.orderBy("draw", "id").limit(SAMPLE_ROWS).select("vector").collect()],
                            np.float64))
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()
    axis = axes[:, int(np.argmax((sample @ axes).var(0)))].copy()
    tile = max(BLOCK, TILE_VALUES // dims)
    ranges = -(-vectors.count() // tile)
    places = np.sort(sample @ axis)
    borders = np.unique(places[np.arange(1, ranges) * len(places) // ranges])

    @F.pandas_udf("int")
    def range_of(vector):
        return type(vector)(np.searchsorted(borders, _unit(np.stack(vector.to_numpy()).astype(np.float64)) @ axis, "right"))

    counts = dict(vectors.groupBy(range_of("vector").alias("range")).count().collect())
    parts = np.array([max(1, -(-counts.get(r, 0) // tile)) for r in range(len(borders) + 1)])
    # Unit vectors with that cosine are no further apart than this, on any axis.
    apart = np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    reach = np.searchsorted(borders, np.append(borders, np.inf) + apart, "right")
    pairs = vectors.mapInArrow(_deal(axis, borders, parts, reach),
                               f"id long, n long, vector {vectors.schema['vector'].dataType.simpleString()}, pair long, side int")
    return pairs.groupBy("pair").applyInArrow(_compare(axes, cosine), "id long, n_links long, near long")


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``table``.

    Two vectors link when their cosine, in double precision, is at least ``cosine``.
    ``component_id`` is the smallest id that links reach, the row's own included, and
    ``kept`` marks that row. Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing, nor do vectors of different lengths. Rows
    with a null id are left out; other columns are ignored.

    Equal vectors are compared once. The others are cut into tiles along a principal
    axis; tiles further apart on it than linked vectors can be never meet. Two tiles sum
    products over the leading principal axes and go on only while the norms of the
    remaining components could still lift a cosine to the threshold.
    """
    scratch = Scratch(table.sparkSession, "near_duplicate_vectors")
    vector = F.col(vector_col)
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = (table.where(F.col(id_col).isNotNull())
                 .select(F.col(id_col).cast("long").alias("id"), F.when(F.coalesce(fine, F.lit(False)), vector).alias("vector"))
                 .withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit(2), F.col("vector"))))
    classes = scratch.keep(rows.where("vector is not null").groupBy("h1", "h2")
                               .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")), "classes")
    firsts = scratch.keep(
        rows.join(classes, ["h1", "h2"]).where("id = rep").dropDuplicates(["id", "h1", "h2"])
            .select("id", "n", "vector", F.pmod("h1", F.lit(1 << 30)).alias("draw")), "firsts")
    lengths = [r[0] for r in firsts.select(F.size("vector")).distinct().collect()]
    found = [_links(firsts.where(F.size("vector") == d), d, cosine) for d in lengths]
    empty = table.sparkSession.createDataFrame([], "id long, n_links long, near long")
    found = scratch.keep(reduce(DataFrame.unionByName, found, empty), "found")

    joined = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")), scratch, "joined")
    sums = found.groupBy("id").agg(F.sum("n_links").alias("others")).withColumnRenamed("id", "rep")
    component = F.coalesce("component", "rep", "id")
    return (rows.select("id", F.when(F.col("vector").isNotNull(), F.col("h1")).alias("h1"), "h2")
                .join(classes, ["h1", "h2"], "left").join(sums, "rep", "left")
                .join(joined.withColumnRenamed("id", "rep"), "rep", "left")
                .select(F.col("id").alias(id_col),
                        (F.coalesce(F.col("n") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))).alias("n_links"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept")))
