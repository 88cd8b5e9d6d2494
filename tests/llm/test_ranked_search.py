"""Ranked search against scoring every document, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from trendwise.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    found = [(i, terms(text)) for i, text in docs]
    n_docs, length = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    holding = Counter(term for _, t in found for term in set(t))
    out = []
    for item, text in items:
        scores = []
        for doc, t in found:
            m = 25 + 75 * len(t) * n_docs // length if t else 0
            tf = Counter(t)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * tf[w] // (1000 * tf[w] + 8 * m)) for w in terms(text) if tf[w])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_best_documents_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcXYZéΣ٣7", k=rng.randint(1, 4))) for _ in range(400)]
    frequency = [1 / (i + 1) for i in range(400)]

    def text(n):
        return "".join(w + rng.choice([" ", ", ", "\n", "\x7f", "_"]) for w in rng.choices(words, frequency, k=n))

    copies = text(80)
    docs = [(i, text(rng.choice([0, 1, 5, 40, 200]))) for i in range(700)]
    docs += [(1000 + i, copies) for i in range(200)] + [(2000, None), (2001, ""), (2002, "x" * 50_000), (2003, text(30_000))]
    items = [(i, text(rng.choice([1, 3, 30]))) for i in range(40)] + [(50, copies), (51, None), (52, ""), (53, "nowhere")]
    table = spark.createDataFrame([(i, t, 0, "clash") for i, t in docs], "doc_id long, text string, score int, item_id string")
    asked = spark.createDataFrame([(i, t, "clash") for i, t in [*items, items[0]]], "item_id long, text string, doc_id string")
    for limit in (200_000, 100):                                # in one block and in several
        found = rank_documents(table.repartition(3), asked, 10, limit).collect()
        assert sorted(map(tuple, found)) == brute_force(docs, items, 10)


def test_missing_rows_and_ids(spark):
    docs = spark.createDataFrame([(None, "red fish"), (3, "red fish"), (3, "red fish"), (4, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "fish"), (None, "blue")], "item_id long, text string")
    found = rank_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 1, None), (1, 2, 3), (1, 3, 3), (None, 1, 4)], key=str)
    assert rank_documents(docs.limit(0), items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0
