"""Benchmark items inside documents, exact or slightly edited.

By the q-gram lemma, an item of m characters that occurs in a text with at most
k edits shares at least m - q + 1 - k * q of its q-grams with that place, and
their offsets differ by at most k. Shared q-grams are therefore counted in
overlapping bands of diagonals; places that reach the bound are verified by an
alignment limited to their band. The bound says nothing once it falls to zero,
so short items are looked up by shorter q-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows, stored
from trendwise.llm.rolling import gram_hashes, prefix_sums

BITS = 22
PIECE = 1 << 18                   # characters searched at once
MATCHES = 5_000_000               # shared q-grams held at once


def normal_form(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> int | None:
    """Fewest edits that turn the item into some part of the text, if at most ``most``.

    ``text`` is the surroundings of the item's band, so the band is the whole
    width; a row of the table is computed at once, insertions by a running minimum.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, symbol in enumerate(item, 1):
        best = np.minimum(row[:-1] + (text != symbol), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i], best]) - steps) + steps
        if row.min() > most:
            return None
    return int(row.min())


def stands_alone(item: np.ndarray, text: np.ndarray, start: int) -> bool:
    """Whether the item lies at ``start`` of the text, with no letter or digit beside it."""
    end = start + len(item)
    return (start > 0 and text[start:end].tobytes() == item.tobytes()
            and not any(chr(c).isalnum() for c in (text[start - 1], *text[end:end + 1])))


class GramTable:
    """Where the q-grams of some items lie, sorted by hash."""

    def __init__(self, length: int, hashes: np.ndarray, owner: np.ndarray, place: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.length, self.hashes, self.owner, self.place = length, hashes[order], owner[order], place[order]
        self.known = np.zeros(1 << BITS, bool)
        self.known[self.hashes >> np.uint64(64 - BITS)] = True

    def matches(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Item and diagonal of every shared q-gram, all those of an item together.

        Where the text shares too many to hold, the items are halved.
        """
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - BITS)])
        low, high = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
        counts = high - low
        total = int(counts.sum())
        if total > MATCHES and self.owner.min() < self.owner.max():
            later = self.owner > (int(self.owner.min()) + int(self.owner.max())) // 2
            for half in (~later, later):
                yield from GramTable(self.length, self.hashes[half], self.owner[half], self.place[half]).matches(grams)
        elif total:
            entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(total)
            yield self.owner[entry], np.repeat(at, counts) - self.place[entry]


class BenchmarkIndex:
    """The q-grams of a block of benchmark items, ready for look-up."""

    def __init__(self, items: list[tuple[int | None, str | None]], q: int, share: float):
        self.q = q
        self.items = [(item, codes(text)) for item, text in ((i, normal_form(t)) for i, t in items) if text]
        sizes = np.array([len(c) for _, c in self.items], np.int64)
        self.edits = (sizes * share).astype(np.int64)
        lengths = np.minimum(q, np.maximum(1, sizes // (self.edits + 1)))    # the longest that leave a bound above 0
        self.needed = sizes - lengths + 1 - self.edits * lengths
        self.reach = int((sizes + 4 * self.edits).max(initial=0)) + q + 1
        self.tables = []
        for length in np.unique(lengths).tolist():
            owners = np.flatnonzero(lengths == length)
            grams = [gram_hashes(prefix_sums(self.items[i][1]), length) for i in owners]
            self.tables.append(GramTable(length, np.concatenate(grams), np.repeat(owners, [len(g) for g in grams]),
                                         np.concatenate([np.arange(len(g)) for g in grams])))

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int]]:
        """Index of the text, index of the item and edits, once per pair, with the fewest edits found."""
        found: dict[tuple[int, int], int] = {}
        group: list[tuple[int, np.ndarray]] = []
        for number, text in enumerate(texts):
            symbols = codes(" " + normal_form(text))
            # Pieces of a long text overlap, so that every place lies whole in one of them, behind another character.
            for start in range(0, max(1, len(symbols) - self.reach), PIECE):
                group.append((number, symbols[start:start + PIECE + self.reach]))
                if sum(len(part) for _, part in group) >= PIECE:
                    self._search_parts(group, found)
                    group = []
        self._search_parts(group, found)
        return [(text, item, edits) for (text, item), edits in sorted(found.items())]

    def _search_parts(self, group: list[tuple[int, np.ndarray]], found: dict[tuple[int, int], int]) -> None:
        if not group or not self.items:
            return
        parts = [part for _, part in group]
        gap = np.full(self.q, 0x110000, np.uint32)               # no character, so no q-gram spans two texts
        joined = np.concatenate([x for part in parts for x in (part, gap)] + [gap])
        begins = np.cumsum([0] + [len(p) + self.q for p in parts])
        sums = prefix_sums(joined)
        span = 2 * len(joined) + 2
        for table in self.tables:
            for owner, diagonal in table.matches(gram_hashes(sums, table.length)):
                cells, shared = np.unique(owner * span + (diagonal + len(joined)) // (self.edits[owner] + 1), return_counts=True)
                # A band is two neighbouring cells, and each cell ends one band and begins the next.
                keys, band = np.unique(np.concatenate([cells, cells - 1]), return_inverse=True)
                shared = np.bincount(band, weights=np.concatenate([shared, shared]))
                for key in keys[shared >= self.needed[np.clip(keys // span, 0, len(self.items) - 1)]].tolist():
                    item, cell = divmod(key, span)
                    start = cell * (int(self.edits[item]) + 1) - len(joined)
                    middle = max(0, start + int(self.edits[item]) + len(self.items[item][1]) // 2)
                    part = int(np.searchsorted(begins, middle, "right")) - 1
                    if part < len(parts) and found.get((group[part][0], item)) != 0:
                        edits = self._verify(item, parts[part], start - int(begins[part]))
                        if edits is not None:
                            pair = group[part][0], item
                            found[pair] = min(edits, found.get(pair, edits))

    def _verify(self, item: int, text: np.ndarray, first: int) -> int | None:
        """Edits between the item and the band of the text that begins at ``first``, if few enough."""
        symbols, most = self.items[item][1], int(self.edits[item])
        if len(symbols) < self.q:
            return 0 if stands_alone(symbols, text, first) or stands_alone(symbols, text, first + 1) else None
        place = text[max(0, first - most):max(0, first + len(symbols) + 3 * most + 2)]
        return 0 if symbols.tobytes() in place.tobytes() else edits_within(symbols, place, most)


def _blocks(benchmark: DataFrame, block_chars: int) -> tuple[int, Iterator[list[tuple[int | None, str | None]]]]:
    """Number of blocks of bounded size that hold the benchmark, and the items of each."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             F.col("text").cast("string").alias("text")).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // block_chars)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return count, (sorted(map(tuple, items.where(part == block).collect()), key=str) for block in range(count))


def find_leaks(docs: DataFrame, benchmark: DataFrame, q: int = 10, share: float = 0.08,
               block_chars: int = 4_000_000) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, edits``, once per row and item.

    An item is found where a part of the text equals it up to ``share`` edits a
    character, ignoring case and the amount of white space. One with fewer than
    ``q`` characters must stand there unchanged, as whole words. Null and blank
    items and texts match nothing; repeated items count once. The benchmark is
    compared in blocks of bounded size, each in one pass over the documents
    without a shuffle; with several blocks, the links of each are stored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    count, blocks = _blocks(benchmark, block_chars)
    for items in blocks:
        def make(columns, index=BenchmarkIndex(items, q, share)):
            ids = columns["doc_id"].to_pylist()
            hits = index.search(columns["text"].to_pylist())
            return {"doc_id": [ids[t] for t, _, _ in hits], "item_id": [index.items[i][0] for _, i, _ in hits],
                    "edits": [e for *_, e in hits]}
        links = map_rows(texts, make, schema)
        found = found.unionByName(stored(links, "benchmark-links") if count > 1 else links)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, q: int = 10, share: float = 0.08,
               block_chars: int = 4_000_000) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Items with fewer than ``q`` characters cost no document its place: answers
    such as "yes" stand in clean texts too. :func:`find_leaks` reports them.
    Rows with a null or blank text stay, as do repeated rows without an item.
    """
    place = docs.columns.index("text")
    count, blocks = _blocks(benchmark, block_chars)
    for items in blocks:
        telling = [(item, text) for item, text in items if len(normal_form(text)) >= q]

        def clean(batches: Iterator[pa.RecordBatch], index=BenchmarkIndex(telling, q, share)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    keep = np.ones(part.num_rows, bool)
                    keep[[t for t, _, _ in index.search(pc.cast(part.column(place), pa.string()).to_pylist())]] = False
                    yield part.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
        if count > 1:
            docs = stored(docs, "without-leaks")
    return docs
