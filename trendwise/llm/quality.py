"""Document quality by co-training a text view and a metadata view.

One classifier sees the words of a document, the other its source, language and
layout. Both begin with labelled documents. In every round each judges the whole
corpus, and the documents that it is sure of teach the other one in the next
round, through the number of good and bad ones with each feature. The calibrated
log odds of both are added to score every document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows
from trendwise.llm.rolling import distinct, word_hashes

BUCKETS = 1 << 20
# Bytes to lower case, ASCII punctuation to spaces.
PLAIN = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class CoTraining:
    """Settings. The weights are fitted on at most ``labelled`` labelled documents."""

    labelled: int = 12_000
    rounds: int = 3
    sure: float = 0.97
    threshold: float = 0.5
    deviations: float = 4.0


def content_features(texts: list[str]) -> list[np.ndarray]:
    """The distinct words of each text, as hash buckets."""
    return [distinct((words % np.uint64(BUCKETS)).astype(np.int32))
            for words in word_hashes([t.encode("utf-8", "replace").translate(PLAIN) for t in texts])]


def metadata_features(texts: list[str], langs: list, sources: list) -> list[np.ndarray]:
    """Source, language and layout measures of each text in steps, as hash buckets."""
    data = [t.encode("utf-8", "replace") for t in texts]
    return [_marks(*row) for row in zip(data, word_hashes(data), langs, sources)]


def _marks(data: bytes, words: np.ndarray, lang: str | None, source: str | None) -> np.ndarray:
    n = max(1, len(data))
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = int(math.log2(n))
    letters = (kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum()) / n
    spaces = (kinds[32] + kinds[10]) / n
    symbols = 1 - letters - spaces - kinds[48:58].sum() / n
    marks = [f"lang {lang}", f"source {source}", f"size {size}",
             f"symbols {int(40 * symbols)}", f"digits {int(40 * kinds[48:58].sum() / n)}",
             f"capitals {int(40 * kinds[65:91].sum() / n)}",
             f"distinct {size // 2} {int(10 * len(distinct(words)) / max(1, len(words)))}",
             f"word length {int(n / max(1, len(words)))}",
             f"lines {int(math.log2(1 + 1000 * kinds[10] / n))}"]
    return np.array(sorted({zlib.crc32(m.encode("utf-8", "replace")) % BUCKETS for m in marks}), np.int32)


def clear_features(good: np.ndarray, bad: np.ndarray, n: int, m: int, deviations: float) -> np.ndarray:
    """Features whose shares among ``n`` good and ``m`` bad documents differ by more than chance."""
    share = (good + bad + 1) / (n + m + 2)
    difference = (good + 0.5) / (n + 1) - (bad + 0.5) / (m + 1)
    return np.flatnonzero(np.abs(difference) > deviations * np.sqrt(share * (1 - share) * (1 / (n + 1) + 1 / (m + 1))))


class Lesson:
    """What the sure documents of one view say about the features of the other: log odds of the clear ones."""

    def __init__(self, good: np.ndarray, bad: np.ndarray, n: int, m: int, deviations: float):
        clear = clear_features(good, bad, n, m, deviations)
        self.odds = np.zeros(BUCKETS, np.float32)
        self.odds[clear] = np.log((good[clear] + 0.5) / (n + 1)) - np.log((bad[clear] + 0.5) / (m + 1))


def fit_logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, good: np.ndarray, width: int) -> np.ndarray:
    """Weights of a ridge logistic regression over a sparse matrix, by Newton steps with conjugate gradients."""
    def forward(w):
        return np.bincount(row, value * w[column], len(good))

    def back(r):
        return np.bincount(column, value * r[row], width)

    w = np.zeros(width)
    for _ in range(8):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -30, 30)))
        curve = p * (1 - p)
        scale = 1 + np.bincount(column, value ** 2 * curve[row], width)
        rest = back(good - p) - w
        goal = 1e-6 * (rest @ (rest / scale))
        step, way = np.zeros(width), rest / scale
        size = rest @ way
        for _ in range(100):
            if size <= goal:
                break
            turned = back(curve * forward(way)) + way
            length = size / (way @ turned)
            step += length * way
            rest = rest - length * turned
            new = rest @ (rest / scale)
            way, size = rest / scale + new / size * way, new
        w += step
    return w


class View:
    """Weights of every feature that clearly favours one class, with a calibrated sum.

    The ``lesson`` of the other view enters as one more input, so the labelled
    documents decide how far it is trusted.
    """

    def __init__(self, features: list[np.ndarray], good: np.ndarray, deviations: float, lesson: Lesson | None = None):
        row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        flat = np.concatenate([*features, np.zeros(0, np.int32)])
        marked = good[row].astype(bool)
        n = int(good.sum())
        chosen = clear_features(np.bincount(flat[marked], minlength=BUCKETS), np.bincount(flat[~marked], minlength=BUCKETS),
                                n, len(good) - n, deviations)
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[flat] >= 0
        every = np.arange(len(features))
        told = np.bincount(row, lesson.odds[flat], len(good)) if lesson else np.zeros(len(good))
        spread = told.std() / 4 or 1.0
        w = fit_logistic(np.concatenate([row[used], every, every]),
                         np.concatenate([place[flat[used]], np.full(len(good), len(chosen)), np.full(len(good), len(chosen) + 1)]),
                         np.concatenate([np.ones(used.sum() + len(good)), told / spread]), good, len(chosen) + 2)
        self.weights = np.zeros(BUCKETS, np.float32)
        self.weights[chosen] = w[:-2]
        if lesson:
            self.weights += np.float32(w[-1] / spread) * lesson.odds
        self.slope, self.offset = 1.0, 0.0

    def raw(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum() for f in features], np.float64)

    def calibrate(self, features: list[np.ndarray], good: np.ndarray) -> None:
        """Fit a logistic curve from the sums of held-out documents to their labels."""
        x = np.column_stack([self.raw(features), np.ones(len(good))])
        w = np.array([1.0, math.log((good.sum() + 1) / (len(good) - good.sum() + 1))])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            w = w + np.clip(np.linalg.solve(curve, x.T @ (good - p) - 1e-3 * w), -2, 2)
        self.slope, self.offset = max(0.0, w[0]), w[1]

    def log_odds(self, features: list[np.ndarray]) -> np.ndarray:
        return np.clip(self.slope * self.raw(features) + self.offset, -12, 12)


class QualityModel:
    """The two fitted views and the log odds of a good document."""

    def __init__(self, views: list[View], prior: float):
        self.views, self.prior = views, prior

    def scores(self, texts: list, langs: list, sources: list) -> np.ndarray:
        """Probability that each document is good; a text without words is not."""
        texts = [t or "" for t in texts]
        seen = content_features(texts), metadata_features(texts, langs, sources)
        total = sum(view.log_odds(f) for view, f in zip(self.views, seen)) - self.prior
        return np.where([not t.strip() for t in texts], 0.0, 1 / (1 + np.exp(-total)))


def exchange(docs: DataFrame, views: list[View], cfg: CoTraining) -> list[Lesson]:
    """The lesson for each view, from all documents that the other is sure of.

    Every task counts the features of its documents and returns at most one row
    for each feature, so what travels is bounded by the number of buckets.
    """
    limit = math.log(cfg.sure / (1 - cfg.sure))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2, BUCKETS + 1), np.int64)                # view, good or bad, feature; the last counts documents
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                texts, langs, sources = (c.to_pylist() for c in batch.slice(start, 1000).columns)
                features = content_features(texts), metadata_features(texts, langs, sources)
                for v in (0, 1):
                    odds = views[v].log_odds(features[v])
                    for kind, sure in enumerate((odds > limit, odds < -limit)):
                        chosen = [f for f, s in zip(features[1 - v], sure) if s]
                        seen[1 - v, kind, :BUCKETS] += np.bincount(np.concatenate([*chosen, np.zeros(0, np.int32)]), minlength=BUCKETS)
                        seen[1 - v, kind, BUCKETS] += len(chosen)
        view, feature = np.nonzero(seen.any(axis=1))
        for start in range(0, len(view), 10_000):
            v, f = view[start:start + 10_000], feature[start:start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int32()), pa.array(f, pa.int32()), pa.array(seen[v, 0, f]), pa.array(seen[v, 1, f])],
                                             names=["view", "feature", "good", "bad"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        *(F.col(c).cast("string").alias(c) for c in ("lang", "source")))
    counts = (texts.mapInArrow(count, "view int, feature int, good long, bad long")
              .groupBy("view", "feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow())
    seen = np.zeros((2, 2, BUCKETS + 1), np.int64)
    view, feature, good, bad = (counts.column(c).to_numpy() for c in ("view", "feature", "good", "bad"))
    seen[view, 0, feature], seen[view, 1, feature] = good, bad
    return [Lesson(*seen[v, :, :BUCKETS], *seen[v, :, BUCKETS].tolist(), cfg.deviations) for v in (0, 1)]


def labelled_sample(docs: DataFrame, labels: DataFrame, cfg: CoTraining) -> tuple[tuple[list, list], np.ndarray]:
    """Features in both views and class of a bounded number of labelled documents, chosen by hash.

    A document is good if its ``quality`` is 1 and ``toxic`` is not 1. Labels
    without a doc_id or quality are left out; of contradicting ones the worst
    counts. Of documents that share an id the first by text is taken.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    known = (labels.where("doc_id is not null and quality is not null").groupBy(ids)
             .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).alias("good")))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(cfg.labelled))

    def make(columns):
        texts = columns["text"].to_pylist()
        return {"doc_id": columns["doc_id"], "good": columns["good"], "content": content_features(texts),
                "metadata": metadata_features(texts, columns["lang"].to_pylist(), columns["source"].to_pylist())}

    texts = docs.select(ids, F.struct(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                                      *(F.col(c).cast("string").alias(c) for c in ("lang", "source"))).alias("row"))
    first = texts.join(chosen, "doc_id").groupBy("doc_id", "good").agg(F.min("row").alias("row"))
    rows = map_rows(first.select("doc_id", "good", "row.*"), make,
                    "doc_id long, good boolean, content array<int>, metadata array<int>").toArrow().sort_by("doc_id")
    views = tuple([x.values.to_numpy() for x in rows.column(c)] for c in ("content", "metadata"))
    return views, np.array(rows.column("good").to_pylist(), np.int64)


def fit_quality(docs: DataFrame, labels: DataFrame, cfg: CoTraining = CoTraining()) -> QualityModel | None:
    """Fit both views in rounds; none without labels of both classes.

    Every fourth labelled document is held out to calibrate the views. Each
    round after the first reads all documents once.
    """
    features, good = labelled_sample(docs, labels, cfg)
    held = np.arange(len(good)) % 4 == 0
    if good[~held].all() or not good[~held].any():
        return None
    lessons: list[Lesson | None] = [None, None]
    for turn in range(cfg.rounds):
        views = []
        for seen, lesson in zip(features, lessons):
            view = View([f for f, h in zip(seen, held) if not h], good[~held], cfg.deviations, lesson)
            view.calibrate([f for f, h in zip(seen, held) if h], good[held])
            views.append(view)
        if turn + 1 < cfg.rounds:
            lessons = exchange(docs, views, cfg)
    return QualityModel(views, math.log((good.sum() + 1) / (len(good) - good.sum() + 1)))


def score_quality(docs: DataFrame, labels: DataFrame, cfg: CoTraining = CoTraining()) -> DataFrame:
    """``doc_id, score, good`` for every row: the probability of a good document and the decision.

    Texts that are null or blank score 0. Without labels of both classes
    nothing can be learnt, and the score of every document is 1.
    """
    model = fit_quality(docs, labels, cfg)

    def make(columns):
        texts, langs, sources = (columns[k].to_pylist() for k in ("text", "lang", "source"))
        scores = model.scores(texts, langs, sources) if model else np.ones(len(texts))
        return {"doc_id": columns["doc_id"], "score": scores, "good": scores >= cfg.threshold}

    return map_rows(docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("text", "lang", "source"))),
                    make, "doc_id long, score double, good boolean")


def keep_good(docs: DataFrame, labels: DataFrame, cfg: CoTraining = CoTraining()) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns.

    Rows with a null or blank text go. Repeated rows are judged alike. Without
    labels of both classes nothing can be learnt, and all rows stay.
    """
    model = fit_quality(docs, labels, cfg)
    places = [docs.columns.index(c) for c in ("text", "lang", "source")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                if model:
                    columns = [part.column(p).cast(pa.string()).to_pylist() for p in places]
                    part = part.filter(pa.array(model.scores(*columns) >= cfg.threshold))
                yield part

    return docs.mapInArrow(clean, docs.schema)
