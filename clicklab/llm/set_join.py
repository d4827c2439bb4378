"""Near-duplicate texts: exact Jaccard similarity of word shingles, by signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.components import connected_components
from clicklab.llm.shingles import mixed, shingle_sets
from clicklab.llm.signature_tree import spanning_links
from clicklab.sources.scratch import Scratch

BANDS, ROWS = 32, 4
# Shingles that a task compares at a time; larger groups are compared in pairs of parts.
CELL_SHINGLES = 4_000_000


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each set ``BANDS`` keys, each from ``ROWS`` minima under random functions."""
    rng = np.random.default_rng(20_240_229)
    factors = rng.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
    full = np.array([len(s) > 0 for s in sets], bool)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    if not full.any():
        return keys
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s, f in zip(sets, full) if f])[:-1]])
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for factor in factors[band * ROWS:(band + 1) * ROWS]:
            key = mixed(key + np.minimum.reduceat(values * factor, starts))
        keys[full, band] = key
    return keys


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column("text"), width):
                keys = _band_keys(sets).view(np.int64).ravel()
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, len(sets)),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "h1": pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    "h2": pa.array(np.array([mixed(s ^ np.uint64(len(s))).sum() for s in sets],
                                            np.uint64).view(np.int64)),
                    "keys": pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, np.int32), keys)})
    return run


def _link_cells(width: int, percent: int):
    """Links within each cell; a partition brings its cells one after the other."""
    def links_of(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        pairs = spanning_links(sets, percent)
        return pa.RecordBatch.from_pydict({
            "a": pa.array([ids[i] for i, _ in pairs], pa.int64()),
            "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        for batch in batches:
            names, own = batch.column("cell").to_pylist(), batch.column("id").to_pylist()
            for row, found in shingle_sets(batch.column("text"), width):
                for k, s in enumerate(found, row):
                    if names[k] != cell:
                        if len(ids) > 1:
                            yield links_of(ids, sets)
                        cell, ids, sets = names[k], [], []
                    ids.append(own[k])
                    sets.append(s)
        if len(ids) > 1:
            yield links_of(ids, sets)
    return run


def _cells(size_class: Column, part: Column, parts: Column) -> Column:
    """The cells of a set in a large group. Sets that link differ by one size class at
    most, so a set meets every part of its own class and of the two next to it.
    ``parts`` maps a class to its number of parts."""
    def meet(step: int) -> Column:
        low = size_class + F.lit(min(step, 0))
        count = F.coalesce(F.try_element_at(parts, size_class + F.lit(step)), F.lit(0))
        def name(t: Column) -> Column:
            ends = (F.least(part, t), F.greatest(part, t)) if not step else (part, t) if step > 0 else (t, part)
            return F.concat_ws(":", low.cast("string"), F.lit(str(abs(step))), *(e.cast("string") for e in ends))
        return F.transform(F.filter(F.sequence(F.lit(0), count), lambda t: t < count), name)
    return F.concat(meet(-1), meet(0), meet(1))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts link when their sets of distinct ``width``-word shingles have 100 * common
    >= percent * union; ``component_id`` is the smallest id that links reach, the row's
    own included. Null, empty and blank texts have no shingles and link with nothing; a
    shorter text is one shingle. Rows that repeat an id or a text share its result. Rows
    with a null id are left out. Other columns are ignored.

    Rows with equal sets are one from the start. Band keys of minimum hashes then find
    the groups in which links can lie; a pair at the threshold shares none of its keys
    once in 10**7 cases at 80 percent and in 10**10 at 85. Every group is compared
    exactly by signature trees (:mod:`clicklab.llm.signature_tree`). A group too large
    for one task is parted by size class, and its parts meet in pairs.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna(subset=["id"])
    described = scratch.keep(
        texts.mapInArrow(_describe(width), "id long, n long, h1 long, h2 long, keys array<long>"), "described")
    equal = ["n", "h1", "h2"]
    classes = scratch.keep(described.where("n > 0").groupBy(*equal).agg(F.min("id").alias("rep")), "classes")

    firsts = described.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    keyed = firsts.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("k")).where("k > 1")
    groups = scratch.keep(connected_components(
        keyed.join(shared, "key").select(F.col("id").alias("a"), "b"), scratch, "groups"), "groups")

    size_class = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent))).cast("int")
    members = groups.join(described.select("id", "n").dropDuplicates(["id"]), "id").withColumn("class", size_class)
    parts = (members.groupBy("component", "class").agg(F.sum("n").alias("n"))
                    .groupBy("component")
                    .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct(
                        "class", F.ceil(F.col("n") / (CELL_SHINGLES // 2)).cast("int")))).alias("parts"))
                    .where(F.col("total") > CELL_SHINGLES).drop("total"))
    part = F.pmod(F.xxhash64("id"), F.try_element_at("parts", F.col("class"))).cast("int")
    cells = (members.join(parts, "component", "left")
                    .select("id", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit("")))
                                             .otherwise(_cells(F.col("class"), part, F.col("parts")))).alias("at"),
                            F.col("component"))
                    .select("id", F.concat_ws("/", F.col("component").cast("string"), "at").alias("cell")))
    links = scratch.keep(
        texts.join(cells, "id").repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_link_cells(width, percent), "a long, b long"), "links")
    joined = connected_components(links, scratch, "joined").withColumnRenamed("id", "rep")
    return (described.select("id", *equal).join(classes, equal, "left").join(joined, "rep", "left")
                     .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                             F.coalesce("component", "rep", "id").alias("component_id")))
