"""Ranked lexical search of many questions over all documents.

Documents keep only the terms that some question asks for. Ordered from
frequent to rare terms, documents with a common beginning share a path of a
tree. The greatest counts of each term and the smallest length norm below a node
bound what any document there can score, so a depth-first walk leaves out, for
each question, the branches that cannot reach its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows, stored

# A-Z in lower case; all other bytes up to 127 but digits and letters separate terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
LOWEST = -(1 << 63)


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, repeats included."""
    return text.translate(FOLD).split()


@dataclass(frozen=True)
class Questions:
    """Terms of a block of questions: ``places`` of all questions one after another, with a weight each."""

    ids: list[int | None]
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, places and weights of some of the questions."""
        sizes = self.starts[chosen + 1] - self.starts[chosen]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - starts, sizes)
        return starts, self.places[at], self.weights[at]

    def score(self, values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Weighted sums of each row's term values for the chosen questions."""
        starts, places, weights = self.take(chosen)
        return np.add.reduceat(values[:, places] * weights, starts, axis=1)


def term_value(counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term contributes by its count: rising with it, towards a limit that is nearer in short documents."""
    return 1_000_000_000 * counts // (1_000 * counts + 8 * norm)


class Best:
    """The ``k`` best documents of every question so far; equal scores prefer the smaller id."""

    def __init__(self, questions: int, k: int):
        self.scores = np.zeros((questions, k), np.int64)
        self.docs = np.full((questions, k), np.iinfo(np.int64).max)

    def wanted(self) -> np.ndarray:
        """The least score that can still matter."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, chosen: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        all_scores = np.hstack([self.scores[chosen], scores.T])
        all_docs = np.hstack([self.docs[chosen], np.broadcast_to(docs, scores.T.shape)])
        order = np.lexsort((all_docs, -all_scores), axis=-1)[:, :k]
        self.scores[chosen] = np.take_along_axis(all_scores, order, axis=1)
        self.docs[chosen] = np.take_along_axis(all_docs, order, axis=1)


class TermTree:
    """Documents in the order of their paths. A node is a range of them that shares the beginning of its paths."""

    def __init__(self, docs: np.ndarray, norms: np.ndarray, paths: list[np.ndarray], counts: list[np.ndarray], terms: int):
        keys = [path.astype(">u4").tobytes() for path in paths]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.docs, self.norms = docs[order], norms[order]
        self.sizes = np.fromiter((len(paths[i]) for i in order), np.int64, len(order))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.path = np.concatenate([np.zeros(0, np.int64), *(paths[i] for i in order)])
        self.counts = np.concatenate([np.zeros(0, np.int64), *(counts[i] for i in order)])
        self.terms = terms

    def bound(self, low: int, high: int) -> np.ndarray:
        """Values that no document of the node exceeds, by term."""
        part = slice(self.starts[low], self.starts[high])
        most = np.zeros(self.terms, np.int64)
        np.maximum.at(most, self.path[part], self.counts[part])
        return term_value(most, self.norms[low:high].min())[None]

    def values(self, low: int, high: int) -> np.ndarray:
        """Each document's value by term."""
        part = slice(self.starts[low], self.starts[high])
        rows = np.repeat(np.arange(high - low), self.sizes[low:high])
        out = np.zeros((high - low, self.terms), np.int64)
        out[rows, self.path[part]] = term_value(self.counts[part], self.norms[low:high][rows])
        return out

    def children(self, low: int, high: int, least: int) -> list[tuple[int, int]]:
        """Split a node where its paths part. Neighbours with few documents stay together, and equal paths are halved."""
        first, last = (self.path[self.starts[i]:self.starts[i + 1]] for i in (low, high - 1))
        shared = min(len(first), len(last))
        parted = np.flatnonzero(first[:shared] != last[:shared])
        depth = parted[0] if len(parted) else shared
        ends = self.sizes[low:high] <= depth
        steps = np.where(ends, -1, self.path[np.minimum(self.starts[low:high] + depth, len(self.path) - 1)])
        cuts = np.flatnonzero(np.diff(steps)) + 1
        if not len(cuts):
            cuts = np.array([(high - low) // 2])
        out, start = [], 0
        for cut, following in zip(cuts.tolist(), [*cuts[1:].tolist(), high - low]):
            if following - start > least:
                out.append((low + start, low + cut))
                start = cut
        return [*out, (low + start, high)]

    def search(self, questions: Questions, best: Best, leaf: int = 32) -> None:
        """Walk the tree depth-first, and keep the questions at each node that its bound allows."""
        nodes = [(0, len(self.docs), np.arange(len(questions.ids)))] if len(self.docs) else []
        while nodes:
            low, high, asked = nodes.pop()
            asked = asked[questions.score(self.bound(low, high), asked)[0] >= best.wanted()[asked]]
            if not len(asked):
                continue
            if high - low <= leaf:
                scores = questions.score(self.values(low, high), asked)
                useful = scores.max(axis=0) >= best.wanted()[asked]
                best.add(asked[useful], self.docs[low:high], scores[:, useful])
            else:
                nodes += [(a, b, asked) for a, b in reversed(self.children(low, high, leaf))]


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: length of each text, and how often it holds the terms of ``vocabulary``."""
    def make(columns):
        sizes, places, counts = [], [], []
        for text in columns["text"].to_pylist():
            terms = terms_of(text or b"")
            found, n = np.unique(np.fromiter(filter(None, map(vocabulary.get, terms)), np.int64), return_counts=True)
            sizes.append(len(terms))
            places.append(found - 1)
            counts.append(n)
        return {"doc_id": columns["doc_id"], "n_terms": sizes, "terms": places, "counts": counts}

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("doc_id"), F.col("text").cast("binary"))
    return map_rows(rows, make, "doc_id long, n_terms long, terms array<long>, counts array<long>")


def question_blocks(benchmark: DataFrame, most_terms: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """Questions with their terms, in blocks; the driver holds one block at a time."""
    rows = (benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
            .orderBy("item_id", "text"))
    block: list[tuple[int | None, Counter]] = []
    held = 0
    for row in rows.toLocalIterator():
        terms = Counter(terms_of(bytes(row.text or b"")))
        if block and block[-1][0] == row.item_id:
            block[-1][1].update(terms)
            continue
        if held > most_terms:
            yield block
            block, held = [], 0
        block.append((row.item_id, terms))
        held += len(terms)
    if block:
        yield block


def search_block(docs: DataFrame, block: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    """The best documents of each question of one block."""
    spark = docs.sparkSession
    block = [(item, terms) for item, terms in block if terms]
    words = sorted({term for _, terms in block for term in terms})
    counted = stored(term_counts(docs, {word: i for i, word in enumerate(words, 1)}), "term-counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    schema = "item_id long, doc_id long, score long"
    if not block or not n_docs:
        return spark.createDataFrame([], schema)
    holding = np.zeros(len(words), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():    # one row per word asked for
        holding[row["term"]] = row["count"]
    by_frequency = np.argsort(-holding, kind="stable")
    place = np.empty(len(words), np.int64)
    place[by_frequency] = np.arange(len(words))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding]
    at = {word: i for i, word in enumerate(words)}
    asked = [(at[term], n) for _, terms in block for term, n in terms.items()]
    questions = Questions([item for item, _ in block], np.cumsum([0, *(len(terms) for _, terms in block)]),
                          place[[i for i, _ in asked]], np.array([weight[i] * n for i, n in asked], np.int64))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(questions.ids), k)
        for batch in batches:
            ids, sizes = (batch.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            paths, counts = [], []
            for terms, n in zip(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("terms", "counts")), strict=True):
                path = place[terms]
                order = np.argsort(path)
                paths.append(path[order])
                counts.append(n[order])
            norms = 25 + 75 * sizes * n_docs // n_terms
            TermTree(ids, norms, paths, counts, len(words)).search(questions, best)
        found = best.scores > 0
        items = np.repeat(np.array(questions.ids, object), found.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(items.tolist(), pa.int64()), pa.array(best.docs[found]), pa.array(best.scores[found])],
                                         ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts").mapInArrow(search, schema)


def rank_documents(docs: DataFrame, benchmark: DataFrame, k: int = 10, most_terms: int = 200_000) -> DataFrame:
    """The ``k`` best documents for each item of ``benchmark`` (``item_id, text``), searched over all documents.

    Returns ``item_id, rank, doc_id, score``: scores fall with the rank, and
    equal ones are ordered by ascending doc_id, a null one first. A rare term
    weighs more than a common one, and a term's repeats count less and less,
    the sooner the longer the document. Only documents that share a term with
    the item are listed; null and empty texts have no terms. Repeated documents
    are ranked each. Equal items count once; different texts under one item_id
    are one item with the terms of all.

    Items are searched in blocks of about ``most_terms`` terms, with one pass
    over the documents each, so that what travels with the tasks is bounded.
    Each task keeps ``k`` documents per item, and only those are shuffled.
    """
    found = None
    for block in question_blocks(benchmark, most_terms):
        part = search_block(docs, block, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.when(F.col("doc_id") != LOWEST, F.col("doc_id")).alias("doc_id"), "score"))
