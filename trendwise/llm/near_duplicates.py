"""Near-duplicate documents by b-bit minwise hashing with exact confirmation.

Every document is the set of its distinct word shingles. Minimal hash values
are cut into bands that propose candidates; their low bits, packed into a few
machine words, estimate the similarity of a candidate pair by counting equal
bits, corrected for chance collisions. Pairs that may reach the threshold are
confirmed on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import RUNTIME_FILTER, map_rows, settings, stored
from trendwise.llm.components import connected_components
from trendwise.llm.rolling import distinct, gram_hashes, mix, prefix_sums, word_hashes


@dataclass(frozen=True)
class NearDuplicates:
    """Settings of the near-duplicate search.

    With 28 bands of 4 rows, a pair at the threshold of 0.8 shares no band with
    a probability of 4e-7. ``margin`` is how far an estimate may lie under the
    threshold before a pair is dismissed without looking at the full sets:
    with 112 samples, more than five standard deviations.
    """

    words: int = 5
    percent: int = 80
    bands: int = 28
    rows: int = 4
    bits: int = 4
    margin: float = 0.22
    block_bytes: int = 16_000_000
    block_rows: int = 2_000


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; A-Z are lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    return [distinct(gram_hashes(prefix_sums(hashes), min(words, len(hashes)))) if len(hashes) else hashes
            for hashes in word_hashes([(t or "").encode("utf-8", "replace").lower() for t in texts])]


@lru_cache
def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets, the same in every task."""
    rng = np.random.default_rng(20)
    return (rng.integers(0, 1 << 31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, (count, 1), dtype=np.uint32))


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    factors, offsets = hash_functions(count)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(high), 1024):           # a block that stays in the cache
        np.minimum(out, (high[None, start:start + 1024] * factors + offsets).min(axis=1), out=out)
    return mix(out.astype(np.uint64))


def pack(low: np.ndarray, bits: int) -> bytes:
    """Low bits of the minima as bit planes, so that equal positions are found by word operations."""
    planes = [np.packbits((low >> np.uint64(b)) & np.uint64(1) == 1) for b in range(bits)]
    return np.concatenate(planes).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Similarity of one packed sketch (bits, bytes) with many, corrected for chance matches."""
    differing = np.bitwise_or.reduce(one[None] ^ others, axis=1)
    equal = 1 - np.bitwise_count(differing).sum(axis=1) / count
    chance = 0.5 ** bits
    return (equal - chance) / (1 - chance)


def numbered(docs: DataFrame) -> DataFrame:
    """Rows with a number of their own, stored so that they keep it, and a hash of their content to break ties."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return stored(docs.select(row.alias("row"), F.xxhash64(F.to_json(row)).alias("tie"),
                              F.monotonically_increasing_id().alias("row_number")), "numbered")


def sketches(rows: DataFrame, cfg: NearDuplicates) -> DataFrame:
    """Set size, set fingerprint and band keys of every numbered row."""
    count = cfg.bands * cfg.rows

    def make(columns):
        sizes, first, second, bands = [], [], [], []
        for s in shingle_sets(columns["text"].to_pylist(), cfg.words):
            sizes.append(len(s))
            first.append(int(np.sum(mix(s)).view(np.int64)) if len(s) else 0)
            second.append(int(np.bitwise_xor.reduce(mix(s + np.uint64(1))).view(np.int64)) if len(s) else 0)
            if not len(s):
                bands.append([])
                continue
            lowest = minima(s, count).reshape(cfg.bands, cfg.rows)
            weights = np.arange(1, 2 * cfg.rows, 2, dtype=np.uint64)
            bands.append(mix((lowest * weights).sum(axis=1) + np.arange(cfg.bands, dtype=np.uint64)).view(np.int64))
        return {**{name: columns[name] for name in ("row_number", "doc_id", "tie")},
                "n_shingles": sizes, "f1": first, "f2": second, "bands": bands}

    return map_rows(rows.select("row_number", F.col("row.doc_id").cast("long").alias("doc_id"), "tie",
                                F.col("row.text").cast("string").alias("text")), make,
                    "row_number long, doc_id long, tie long, n_shingles long, f1 long, f2 long, bands array<long>")


def confirmed_links(nodes: list[int], texts: list[str], left: np.ndarray, right: np.ndarray,
                    cfg: NearDuplicates) -> list[int]:
    """Label documents by the smallest number they reach over links between left and right.

    Pairs are visited by falling estimate, and a pair whose ends are already
    connected needs no confirmation, so a group of n near copies takes about n
    exact comparisons. Every pair of unconnected ends that may reach the
    threshold is compared on the full sets.
    """
    sets = shingle_sets(texts, cfg.words)
    count = cfg.bands * cfg.rows
    sketch = np.stack([np.frombuffer(pack(minima(s, count), cfg.bits), np.uint8).reshape(cfg.bits, -1) for s in sets])
    label = np.arange(len(nodes))                     # nodes ascend, so the smallest index is the smallest node

    def join_linked(i: int, others: np.ndarray) -> None:
        for j in others[label[others] != label[i]]:
            if label[i] == label[j]:
                continue
            x, y = sorted((sets[i], sets[j]), key=len)
            if 100 * len(x) < cfg.percent * len(y):
                continue
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            shared = int((y[at] == x).sum())
            if 100 * shared >= cfg.percent * (len(x) + len(y) - shared):
                low, high = sorted((label[i], label[j]))
                label[label == high] = low

    places = np.arange(len(nodes))
    floor = cfg.percent / 100 - cfg.margin
    doubtful = []
    for i in np.flatnonzero(left):
        others = np.flatnonzero(right & ~(left & (places <= i)))
        estimate = estimated_similarity(sketch[i], sketch[others], count, cfg.bits)
        likely = estimate >= cfg.percent / 100
        join_linked(i, others[likely])
        rest = others[(estimate >= floor) & ~likely]
        doubtful.append((i, rest[label[rest] != label[i]].astype(np.int32)))
    for i, others in doubtful:
        join_linked(i, others)
    return [nodes[x] for x in label]


def near_duplicates(docs: DataFrame, cfg: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document with the component of near duplicates it belongs to.

    Returns ``doc_id, n_shingles, component_id, kept``: documents are linked
    when 100 * shared >= percent * united shingles, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks one row with that id
    in each component. Null and empty texts have no shingles and are linked
    with nothing. Every row is a document of its own, also where rows repeat a
    doc_id or have none. Null ids count as the lowest.
    """
    return _grouped(numbered(docs.select("doc_id", "text")), cfg).drop("row_number")


def drop_near_duplicates(docs: DataFrame, cfg: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one of each component, with all columns."""
    rows = numbered(docs)
    kept = _grouped(rows, cfg).where("kept").select("row_number")
    return rows.join(kept, "row_number", "left_semi").select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def _grouped(rows: DataFrame, cfg: NearDuplicates) -> DataFrame:
    """Components of numbered rows, with their ``row_number``.

    Documents with equal sets are joined by their fingerprint first and
    represented by the row with the smallest id. Documents that share a band
    form candidate groups. A group is dealt out in blocks of bounded size, and
    every pair of blocks is one task, so neither a hot bucket nor a hot group
    meets in one task and no pairs are written out.
    """
    all_sketches = stored(sketches(rows, cfg), "sketches")
    key = ["n_shingles", "f1", "f2"]
    classes = stored(all_sketches.where("n_shingles > 0").groupBy(*key)
                     .agg(F.min(F.struct("doc_id", "tie", F.col("row_number").alias("node"), "bands")).alias("first"))
                     .select(*key, "first.*"), "classes")
    firsts = classes.select("node", F.explode("bands").alias("band"))
    heads = firsts.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    together = firsts.join(heads, "band").select(F.col("node").alias("a"), F.col("head").alias("b"))
    groups = connected_components(together)
    groups = stored(groups.join(classes.select("node", "n_shingles"), "node"), "groups")
    blocks = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") * 8 / cfg.block_bytes, F.count("*") / cfg.block_rows))
        .cast("int").alias("blocks"))
    members = (groups.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .select("node", "component", "block", "blocks"))
    # Few rows are candidates. Spark filters the others out by a Bloom filter of
    # the nodes, of fixed size, before any text is shuffled; it does so for the
    # left side of a join whose right side has a filter.
    members = stored(members, "candidates").where("node >= 0")
    texts = rows.select(F.col("row_number").alias("node"), F.col("row.text").cast("string").alias("text")).join(members, "node")
    dealt = texts.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "node", "text")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table.column("node").to_pylist()
        block = table.column("block").to_numpy()
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        labels = confirmed_links(nodes, table.column("text").to_pylist(), block == i, block == j, cfg)
        return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(labels, pa.int64())})

    with settings(rows.sparkSession, RUNTIME_FILTER):
        links = stored(dealt.groupBy("component", "i", "j").applyInArrow(link, "a long, b long"), "confirmed")
    components = stored(connected_components(links).join(classes.select("node", "doc_id", "tie"), "node"), "components")
    # Stored, so that adaptive execution can split a large component in the join.
    lowest = stored(components.groupBy("component").agg(F.min(F.struct("doc_id", "tie", "node")).alias("lowest"))
                    .select("component", F.col("lowest.doc_id").alias("component_id"), F.col("lowest.node").alias("kept_row")),
                    "lowest")
    linked = components.select("node", "component").join(lowest, "component").drop("component")
    named = classes.join(linked, "node", "left").select(
        *key, F.when(F.col("kept_row").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("kept_row", "node").alias("kept_row"))
    return all_sketches.select("row_number", "doc_id", *key).join(named, key, "left").select(
        "row_number", "doc_id", "n_shingles",
        F.when(F.col("kept_row").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("kept_row") == F.col("row_number"), F.lit(True)).alias("kept"))
