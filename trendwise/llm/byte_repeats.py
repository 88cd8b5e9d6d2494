"""Removal of long byte strings that occur more than once in a corpus.

Two equal strings of the minimal length agree on a short anchor inside them:
the one with the smallest hash. Texts are cut to the surroundings of anchors
that occur twice, and those pieces, aligned at their anchor, are inserted
column by column into a collection-wide positional Burrows-Wheeler order. Each
round adds one symbol of every piece and updates the order and the common
prefixes of neighbours. A piece whose neighbour agrees over the minimal length
holds a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows, stored, with_shared_key
from trendwise.llm.rolling import distinct, gram_hashes, prefix_sums, span_hashes, window_minima


@dataclass(frozen=True)
class ByteRepeats:
    """Settings: minimal repeated length, anchor length, and the most pieces compared in one task.

    Anchors with more pieces are judged by hashes of their whole windows, which
    Spark spreads over tasks.
    """

    length: int = 200
    anchor: int = 32
    most_pieces: int = 50_000

    @property
    def reach(self) -> int:
        """How many window starts can hold one anchor, less one."""
        return self.length - self.anchor


def repeated_starts(symbols: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which windows of aligned pieces occur in another piece of their group.

    ``symbols`` has a row per piece and a column per position; ``group`` is
    ascending. The order of pieces after each column is that of their reversed
    prefixes, so pieces that agree longest are neighbours; ``since`` holds the
    column from which a piece agrees with the one before it.
    """
    pieces, width = symbols.shape
    columns = np.ascontiguousarray(symbols.T).astype(np.int64)
    base = np.cumsum(np.diff(group, prepend=group[:1]) != 0) * 512
    order = np.arange(pieces)
    since = np.where(np.diff(base, prepend=-1) != 0, width + 1, 0)
    found = np.zeros((pieces, width - length + 1), bool)
    for c in range(width):
        keys = base + columns[c][order]
        step = np.diff(keys)
        if (step >= 0).all():
            since = np.where(np.append(True, step > 0), c + 1, since)
        else:
            moved = np.argsort(keys, kind="stable")
            order, keys = order[moved], keys[moved]
            same = keys[1:] == keys[:-1]
            start, stop = moved[:-1], moved[1:]
            after = np.append(c + 1, np.where(same, since[stop], c + 1))
            far = np.flatnonzero(same & (stop - start > 1))
            if len(far):
                spans = np.column_stack([start[far] + 1, stop[far] + 1]).ravel()
                after[far + 1] = np.maximum.reduceat(np.append(since, 0), spans)[::2]
            since = after
        if c >= length - 1:
            hit = since <= c - length + 1
            hit[:-1] |= hit[1:]
            found[order[hit], c - length + 1] = True
    return found


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true values."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    return rows, first, np.nonzero(edges == -1)[1] - 1


def _judge(cfg: ByteRepeats):
    """Compare the pieces of an ordered partition, group by group, in batches of whole groups."""
    width = 2 * cfg.length - cfg.anchor

    def compare(table: pa.Table) -> pa.RecordBatch:
        piece = table.column("piece").combine_chunks()
        data = np.frombuffer(b"".join(piece.to_pylist()), np.uint8).reshape(-1, width).astype(np.uint16)
        low, high = table.column("low").to_numpy()[:, None], table.column("high").to_numpy()[:, None]
        at = np.arange(width)[None]
        data[(at < low) | (at >= high)] = 256                       # outside the text
        found = repeated_starts(data, table.column("anchor").to_numpy(), cfg.length)
        starts = np.arange(found.shape[1])[None]
        found &= (starts >= low) & (starts + cfg.length <= high)
        rows, first, last = _runs(found)
        place = table.column("place").to_numpy()[rows].astype(np.int64) - cfg.reach
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("name").to_numpy()[rows]), pa.array(place + first),
             pa.array(place + last + cfg.length)], names=["name", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))         # the last group may go on
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def remove_repeated_bytes(docs: DataFrame, cfg: ByteRepeats = ByteRepeats()) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; null is empty. Matches never cross documents and may
    lie in the same one; strings are judged on the input. Returns one row per
    input row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``
    (``n_spans`` counts maximal removed runs, ``kept`` holds the remaining
    bytes). A text held by two rows, repeated rows included, is repeated as a
    whole. Texts are named by a 64-bit hash of content and length.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("name", F.xxhash64("text", F.length("text")))
    holders = stored(docs.groupBy("name").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "holders")
    texts = docs.where(F.octet_length("text") >= cfg.length)

    def anchors(columns):
        hashes, names, places = [], [], []
        for name, text in zip(columns["name"].to_pylist(), columns["text"].to_pylist()):
            grams = gram_hashes(prefix_sums(np.frombuffer(text.encode(), np.uint8)), cfg.anchor)
            at = distinct(window_minima(grams, cfg.reach + 1))
            hashes.append(grams[at])
            places.append(at)
            names.append(np.full(len(at), name))
        empty = [np.zeros(0, np.int64)]
        return {"anchor": np.concatenate(hashes or empty).view(np.int64),
                "name": np.concatenate(names or empty), "place": np.concatenate(places or empty).astype(np.int32)}

    rows = stored(map_rows(texts.select("name", "text"), anchors, "anchor long, name long, place int"), "text-anchors")
    shared = with_shared_key(rows, "anchor", "name", "place")
    found = stored(shared.groupBy("name").agg(F.collect_set("place").alias("places")), "anchors")

    width = 2 * cfg.length - cfg.anchor

    def pieces(columns):
        parts = {k: [] for k in ("anchor", "name", "place", "low", "high", "piece")}
        repeated = []
        for name, text, places in zip(*(columns[k].to_pylist() for k in ("name", "text", "places"))):
            data = np.frombuffer(text.encode(), np.uint8)
            at = np.sort(np.asarray(places))
            padded = np.pad(data, (cfg.reach, cfg.length))
            # Pieces that one text holds several times are compared once; the text is
            # padded at its edges, so equal pieces also end alike.
            edge = (at < cfg.reach) | (at + cfg.length > len(data))
            content = span_hashes(prefix_sums(padded), at, at + width)
            content[edge] = at[edge].astype(np.uint64)
            _, first, group = np.unique(content, return_index=True, return_inverse=True)
            order = np.argsort(group, kind="stable")
            held = np.split(at[order], np.cumsum(np.bincount(group))[:-1])
            repeated += [x.tolist() if len(x) > 1 else None for x in held]
            at = at[first]
            parts["anchor"].append(span_hashes(prefix_sums(data), at, at + cfg.anchor))
            parts["name"].append(np.full(len(at), name))
            parts["place"].append(at)
            parts["low"].append(np.maximum(0, cfg.reach - at))
            parts["high"].append(np.minimum(width, len(data) - at + cfg.reach))
            parts["piece"].append(padded[at[:, None] + np.arange(width)[None]])
        if not parts["name"]:
            return {k: [] for k in (*parts, "repeated")}
        flat = {k: np.concatenate(v) for k, v in parts.items()}
        n = len(flat["name"])
        raw = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((np.arange(n + 1) * width).astype(np.int32)),
                                                     pa.py_buffer(flat["piece"].tobytes())])
        return {"anchor": flat["anchor"].view(np.int64), "name": flat["name"], "piece": raw,
                "repeated": repeated, **{k: flat[k].astype(np.int32) for k in ("place", "low", "high")}}

    first = (texts.join(found.join(holders, "name"), "name")
             .where(F.col("doc_id").eqNullSafe(F.col("first_id"))))
    cut = stored(map_rows(first.select("name", "text", "places"), pieces,
                          "anchor long, name long, place int, low int, high int, piece binary, repeated array<int>"), "pieces")
    within = (cut.where("repeated is not null")
              .select("name", "low", "high", F.explode("repeated").alias("place"))
              .withColumn("at", F.col("place").cast("long") - cfg.reach)
              .where(F.col("high") - F.col("low") >= cfg.length)
              .select("name", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high")).alias("stop")))
    cut = cut.drop("repeated")
    popular = cut.groupBy("anchor").count().where(F.col("count") > cfg.most_pieces).select("anchor")
    compared = (cut.join(popular, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_judge(cfg), "name long, start long, stop long"))

    def windows(columns):
        low, high = (columns[k].to_numpy()[:, None] for k in ("low", "high"))
        starts = np.arange(cfg.reach + 1)[None]
        row, start = np.nonzero((starts >= low) & (starts + cfg.length <= high))
        data = np.frombuffer(b"".join(columns["piece"].to_pylist()), np.uint8)
        at = row * width + start
        return {"string": span_hashes(prefix_sums(data), at, at + cfg.length).view(np.int64),
                "name": columns["name"].to_numpy()[row],
                "start": columns["place"].to_numpy()[row].astype(np.int64) - cfg.reach + start}

    hashed = map_rows(cut.join(popular, "anchor", "left_semi"), windows, "string long, name long, start long")
    crowded = (with_shared_key(hashed, "string", "name", "start")
               .select("name", "start", (F.col("start") + cfg.length).alias("stop")))
    spans = (compared.unionByName(crowded).unionByName(within).groupBy("name")
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    spans = stored(holders.join(spans, "name", "left"), "spans")

    def keep(columns):
        out = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        for text, copies, found in zip(*(columns[k].to_pylist() for k in ("text", "copies", "spans"))):
            data = np.frombuffer(text.encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if copies > 1 and len(data) >= cfg.length:
                found = [{"start": 0, "stop": len(data)}]
            for span in found or ():
                edge[span["start"]] += 1
                edge[span["stop"]] -= 1
            removed = np.cumsum(edge[:-1]) > 0
            kept = data[~removed].tobytes()
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(removed.sum()))
            out["n_spans"].append(int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept)
        return {"doc_id": columns["doc_id"], **out}

    judged = docs.join(spans, "name").select("doc_id", "text", "copies", "spans")
    return map_rows(judged, keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
