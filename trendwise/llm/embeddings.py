"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points, in order. Vectors that
point almost the same way have nearly the same list, so each is entered in the
inverted lists of its nearest pivots, compared with the entries it shares
enough pivots with, and confirmed by its cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows, stored
from trendwise.llm.components import connected_components


@dataclass(frozen=True)
class PivotIndex:
    """Settings: similarity, entries per vector, shared pivots asked for, and bounds.

    The number of pivots follows the square root of the number of vectors up to
    ``most_pivots``, which are drawn by hash and fit in memory. ``block`` bounds
    the vectors compared at once; longer lists are compared block by block.
    """

    cosine: float = 0.98
    nearest: int = 8
    shared: int = 3
    most_pivots: int = 2_048
    block: int = 1_500


def unit_vectors(lists: list) -> list[np.ndarray | None]:
    """Each vector at length one in double precision, or none if that is not defined."""
    out = []
    for values in lists:
        vector = None
        if values and None not in values:
            array = np.asarray(values, np.float64)
            largest = np.abs(array).max()
            if np.isfinite(largest) and largest > 0:
                array = array / largest
                vector = array / np.sqrt(array @ array)
        out.append(vector)
    return out


def linked(vectors: np.ndarray, entries: np.ndarray, pivot: int, rows: np.ndarray, columns: np.ndarray,
           cfg: PivotIndex) -> np.ndarray:
    """Which row vectors are linked with which column vectors, told by this pivot's list.

    A pair meets in the list of every pivot it shares; the smallest one tells.
    """
    pivots, at = np.unique(entries, return_inverse=True)
    member = np.zeros((len(entries), len(pivots)), np.float32)
    np.put_along_axis(member, at.reshape(entries.shape), 1, axis=1)
    earlier = member[:, pivots < pivot]
    return ((vectors[rows] @ vectors[columns].T >= cfg.cosine) & (member[rows] @ member[columns].T >= min(cfg.shared, entries.shape[1]))
            & (earlier[rows] @ earlier[columns].T == 0) & (rows[:, None] != columns[None]))


def near_embeddings(table: DataFrame, cfg: PivotIndex = PivotIndex()) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least ``cfg.cosine``.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable) and ``kept``
    (whether that is the vector itself). Vectors that are null, empty or zero
    or hold null or non-finite components, and those without a label, are
    linked with nothing; so are vectors of different length. A null vec_id
    counts as the lowest number. Equal vectors are indexed once and counted as
    often as they occur.
    """
    lowest = -(1 << 63)
    table = table.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(lowest)).alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("embedding") > 0)
                        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    named = table.withColumn("h1", F.when(usable, F.xxhash64("label", "embedding"))).withColumn(
        "h2", F.when(usable, F.xxhash64(F.lit(1), "label", "embedding")))
    classes = stored(named.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "vectors")
    n = classes.count()
    wanted = int(min(cfg.most_pivots, max(cfg.nearest, n ** 0.5)))
    sample = unit_vectors([r[0] for r in classes.orderBy("h1", "h2").limit(wanted).select("embedding").collect()])
    pivots: dict[int, np.ndarray] = {}
    for size in {len(v) for v in sample}:
        pivots[size] = np.stack([v for v in sample if len(v) == size])

    def describe(columns):
        entries = []
        for vector in unit_vectors(columns["embedding"].to_pylist()):
            points = pivots.get(len(vector))
            entries.append([0] if points is None else
                           np.argsort(-(points @ vector), kind="stable")[:cfg.nearest].astype(np.int32))
        return {**{k: columns[k] for k in ("first_id", "copies", "label", "embedding")}, "entries": entries}

    described = map_rows(classes.select("first_id", "copies", "label", "embedding"), describe,
                         "first_id long, copies long, label string, embedding array<double>, entries array<int>")
    described = stored(described.withColumn("size", F.size("embedding")), "permutations")
    lists = described.select("label", "size", F.explode("entries").alias("pivot")).groupBy("label", "size", "pivot").agg(
        F.ceil(F.count("*") / cfg.block).cast("int").alias("blocks"))
    dealt = (described.withColumn("pivot", F.explode("entries")).join(lists, ["label", "size", "pivot"])
             .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
             .select("label", "size", "pivot", "i", "j", "block", "first_id", "copies", "embedding", "entries"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first_id")
        ids, copies, block = (rows.column(c).to_numpy() for c in ("first_id", "copies", "block"))
        vectors = np.stack(unit_vectors(rows.column("embedding").to_pylist()))
        pivot, i, j = (rows.column(c)[0].as_py() for c in ("pivot", "i", "j"))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = linked(vectors, np.array(rows.column("entries").to_pylist()), pivot, left, right, cfg)
        counts = np.zeros(len(ids), np.int64)
        counts[left] += links @ copies[right]
        if i != j:
            counts[right] += links.T @ copies[left]
        label = np.arange(len(ids))
        a, b = np.nonzero(links)
        a, b = left[a], right[b]
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
        found = counts > 0
        return pa.table({"first_id": ids[found], "links": counts[found], "head": ids[label][found]})

    told = stored(dealt.groupBy("label", "size", "pivot", "i", "j")
                  .applyInArrow(compare, "first_id long, links long, head long"), "vector-links")
    counts = told.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(told.select(F.col("first_id").alias("a"), F.col("head").alias("b")))
    known = (classes.select("h1", "h2", "first_id", "copies").join(counts, "first_id", "left")
             .join(components.withColumnRenamed("node", "first_id"), "first_id", "left"))
    component = F.coalesce("component", "first_id", "vec_id")
    return (named.select("vec_id", "h1", "h2").join(known, ["h1", "h2"], "left")
            .select(F.when(F.col("vec_id") != lowest, F.col("vec_id")).alias("vec_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.when(component != lowest, component).alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
