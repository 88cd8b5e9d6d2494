"""Removal of word passages that an earlier document already has.

Windows are judged level by level. Short word sequences that occur in one text
alone rule out every window around them; only windows whose sequence is shared
are extended to twice the length, until the full window is reached or no
candidates are left.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows, stored, with_shared_key
from trendwise.llm.rolling import distinct, gram_hashes, prefix_sums, window_minima, word_bounds, word_hashes


def levels(window: int, first: int) -> list[int]:
    """Sequence lengths from ``first``, doubling, up to the window itself."""
    out = [min(first, window)]
    while out[-1] < window:
        out.append(min(2 * out[-1], window))
    return out


def sampled(hashes: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each window, the position of the sequence of ``length`` words that stands for it.

    It is the one with the smallest hash inside the window, so equal windows
    are represented by equal sequences at equal offsets, and neighbouring
    windows mostly share one.
    """
    return window_minima(gram_hashes(prefix_sums(hashes), length), window - length + 1)


def remove_repeated_words(docs: DataFrame, window: int = 13, first_length: int = 7) -> DataFrame:
    """Drop words covered by a window of words that also starts in an earlier document.

    Words are runs of characters other than ASCII white space, compared
    unchanged; ``window`` consecutive ones of one document form a window.
    Windows are judged on the input. Returns one row per input row: ``doc_id,
    n_words, n_removed, kept_sha256, kept_text`` with the kept words joined by
    one space. Null and empty texts have no words. A null doc_id counts as
    later than every number; repeated rows with one doc_id do not remove each
    other.

    Equal texts are compared once: the first holder stands for them, and later
    holders lose every window. Sequences travel as 64-bit hashes, and a text is
    named by such a hash together with its length.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("name", F.xxhash64("text", F.length("text")))
    holders = stored(docs.groupBy("name").agg(F.min(F.coalesce("doc_id", F.lit(last))).alias("first_id")), "holders")
    texts = docs.where(F.length("text") > 0)
    lengths = levels(window, first_length)
    found = None
    for before, length in zip([None, *lengths], lengths):
        def sequences(columns, before=before, length=length):
            hashes, names, places = [], [], []
            known = columns["places"].to_pylist() if before else [None] * len(columns["name"])
            texts = word_hashes([t.encode() for t in columns["text"].to_pylist()])
            for name, words, shared in zip(columns["name"].to_pylist(), texts, known):
                if len(words) < window:
                    continue
                at = sampled(words, window, length)
                if before:
                    at = at[np.isin(sampled(words, window, before), shared)]
                at = distinct(at)
                hashes.append(gram_hashes(prefix_sums(words), length)[at])
                places.append(at)
                names.append(np.full(len(at), name))
            empty = [np.zeros(0, np.int64)]
            return {"sequence": np.concatenate(hashes or empty).view(np.int64),
                    "name": np.concatenate(names or empty), "place": np.concatenate(places or empty).astype(np.int32)}

        if before:
            chosen = found.join(holders, "name")
            source = (texts.join(chosen, "name").where(F.coalesce("doc_id", F.lit(last)) == F.col("first_id"))
                      .select("name", "text", "places"))
        else:
            source = texts.select("name", "text")
        rows = stored(map_rows(source, sequences, "sequence long, name long, place int"), "sequences")
        if length < window:
            shared = with_shared_key(rows, "sequence", "name")
        else:
            held = rows.join(holders, "name")
            earliest = held.groupBy("sequence").agg(F.min("first_id").alias("lo"), F.max("first_id").alias("hi")).where("lo < hi")
            shared = held.join(stored(earliest, "earliest"), "sequence").where("lo < first_id")
        found = stored(shared.groupBy("name").agg(F.collect_set("place").alias("places")), "shared-words")

    def cut(columns):
        out = {k: [] for k in ("n_words", "n_removed", "kept_sha256", "kept_text")}
        for text, later, places in zip(*(columns[k].to_pylist() for k in ("text", "later", "places"))):
            data = text.encode()
            starts, ends = word_bounds(np.frombuffer(data, np.uint8))
            n = len(starts)
            edge = np.zeros(n + 1, np.int64)
            if later:
                places = range(n - window + 1)
            if places:
                at = np.asarray(places)
                edge[at] += 1
                np.subtract.at(edge, at + window, 1)
            keep = np.cumsum(edge[:n]) == 0
            kept = b" ".join([data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())])
            out["n_words"].append(n)
            out["n_removed"].append(n - int(keep.sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept_text"].append(kept.decode())
        return {"doc_id": columns["doc_id"], **out}

    judged = (docs.join(stored(holders.join(found, "name", "left"), "repeated-words"), "name")
              .select("doc_id", "text", "places", (F.coalesce("doc_id", F.lit(last)) > F.col("first_id")).alias("later")))
    return map_rows(judged, cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
