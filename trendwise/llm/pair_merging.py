"""Byte-pair encoding of texts and its inverse.

A word starts as one symbol per character. The ranks of its adjacent pairs are
the leaves of a segment tree that keeps the least one of every range, so its
root names the merge that comes next: the lowest rank, leftmost among equals.
A merge changes three leaves, each in logarithmic time, until no pair is left
that the vocabulary merges.
"""

from __future__ import annotations

import gc
import json
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows

NO_PAIR = 1 << 62
# The characters with the Unicode property White_Space.
SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
LONGEST_SHORT = 63               # words up to this length are merged side by side


class Merges:
    """Mergeable pairs of symbols by rank, and the two ways of applying them."""

    def __init__(self, pairs: list[tuple[int, int]], made: list[int], symbols: int):
        self.symbols = symbols
        keys = np.array([left * symbols + right for left, right in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.made = np.array(made, np.int64)
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs)}

    def merge_long(self, word: list[int]) -> list[int]:
        """The symbols of one word after all its merges."""
        n, symbols = len(word), list(word)
        leaves = 1 << n.bit_length()
        tree = [NO_PAIR] * (2 * leaves)

        def key(left: int, right: int) -> int:
            """Rank and place of a pair as one number, so that the leftmost of equal ranks is least."""
            rank = self.rank_of.get((symbols[left], symbols[right])) if left >= 0 and right < n else None
            return NO_PAIR if rank is None else rank * leaves + left

        def put(place: int, value: int) -> None:
            at = leaves + place
            tree[at] = value
            while at > 1:
                at >>= 1
                tree[at] = min(tree[2 * at], tree[2 * at + 1])

        for i in range(n):
            tree[leaves + i] = key(i, i + 1)
        for at in range(leaves - 1, 0, -1):
            tree[at] = min(tree[2 * at], tree[2 * at + 1])
        before, after = list(range(-1, n)), list(range(1, n + 1))
        while tree[1] != NO_PAIR:
            rank, left = divmod(tree[1], leaves)
            gone = after[left]
            symbols[left], symbols[gone] = int(self.made[rank]), -1
            after[left] = after[gone]
            before[after[gone]] = left
            put(gone, NO_PAIR)
            put(left, key(left, after[left]))
            if left:
                put(before[left], key(before[left], left))
        return [s for s in symbols if s >= 0]

    def merge_short(self, symbols: np.ndarray, lengths: np.ndarray, leaves: int) -> list[bytes]:
        """As :meth:`merge_long` for many words shorter than ``leaves``, given one after another.

        Each round applies every word's next merge. Arrays are flat; a word's part of them starts at its base.
        """
        n = len(lengths)
        chain = np.full((n, leaves), -1, np.int64)              # the last place stays empty and ends every chain
        chain[np.arange(leaves) < lengths[:, None]] = symbols
        after = np.tile(np.minimum(np.arange(1, leaves + 1), leaves - 1), n)
        before = np.tile(np.arange(-1, leaves - 1) % leaves, n)

        def key(left, right, place):
            pair = left * self.symbols + right
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (left >= 0) & (right >= 0)
            return np.where(found, self.ranks[at] * leaves + place, NO_PAIR)

        tree = np.full((n, 2 * leaves), NO_PAIR, np.int64)
        tree[:, leaves:-1] = key(chain[:, :-1], chain[:, 1:], np.arange(leaves - 1))
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        chain, tree = chain.reshape(-1), tree.reshape(-1)
        rows = np.flatnonzero(tree[1::2 * leaves] != NO_PAIR)
        while len(rows):
            base = rows * leaves
            rank, left = np.divmod(tree[2 * base + 1], leaves)
            gone = after[base + left]
            merged = self.made[rank]
            chain[base + left], chain[base + gone] = merged, -1
            right = after[base + left] = after[base + gone]
            before[base + right] = left
            previous = before[base + left]
            at = np.concatenate([gone, left, previous]) + leaves
            trees = np.tile(2 * base, 3)
            tree[trees + at] = np.concatenate([
                np.full(len(rows), NO_PAIR), key(merged, chain[base + right], left),
                key(np.where(left > 0, chain[base + previous], -1), merged, previous)])
            level = leaves
            while level > 1:
                level //= 2
                at >>= 1
                children = trees + 2 * at
                tree[trees + at] = np.minimum(tree[children], tree[children + 1])
            rows = rows[tree[2 * base + 1] != NO_PAIR]
        kept = chain >= 0
        ends = np.cumsum(kept.reshape(n, leaves).sum(axis=1) * 4).tolist()
        packed = chain[kept].astype("<u4").tobytes()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]


@dataclass
class PairVocabulary:
    """A byte-pair vocabulary, with the text rules stored beside it.

    Tokens of words are kept for their next occurrence until these words have
    ``remembered`` characters.
    """

    ids: dict[str, int]
    merges: Merges
    word_end: str
    specials: dict[str, int]
    normalizer: object
    pre_tokenizer: object
    decoder: object
    remembered: int = 2_500_000
    words: dict[str, bytes] = field(default_factory=dict)       # by word as the vocabulary splits it
    runs: dict[str, bytes] = field(default_factory=dict)        # by run of characters between white space
    held: int = 0

    def __post_init__(self):
        self.tokens = np.full(max([*self.ids.values(), *self.specials.values()], default=-1) + 1, None, object)
        for token, at in [*self.ids.items(), *self.specials.items()]:
            self.tokens[at] = token
        letters = {c for token in self.ids for c in token}
        self.inner, self.final = (np.array([self.ids.get(chr(c) + end, -1) if chr(c) in letters else -1
                                            for c in range(max(map(ord, letters), default=0) + 2)], np.int64)
                                  for end in ("", self.word_end))
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.specials else None

    def merge_words(self, words: list[str], at_once: int = 4_000) -> None:
        """Find the token ids of new words, which are written in the vocabulary's alphabet."""
        words.sort(key=len)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for start, end in self._groups(lengths, at_once):
            part = words[start:end]
            points = np.frombuffer("".join(part).encode("utf-32-le"), "<u4")
            last = np.cumsum(lengths[start:end]) - 1
            symbols = self.inner[np.minimum(points, len(self.inner) - 1)]
            symbols[last] = self.final[np.minimum(points[last], len(self.final) - 1)]
            known = symbols >= 0
            sizes = np.diff(np.cumsum(known)[last], prepend=0)
            if lengths[end - 1] <= LONGEST_SHORT:
                done = self.merges.merge_short(symbols[known], sizes, 1 << int(lengths[end - 1]).bit_length())
            else:
                done = [np.array(self.merges.merge_long(word.tolist()), "<u4").tobytes()
                        for word in np.split(symbols[known], np.cumsum(sizes)[:-1])]
            self.words.update(zip(part, done, strict=True))

    @staticmethod
    def _groups(lengths: np.ndarray, at_once: int):
        """Ranges of sorted lengths that need trees of one size."""
        start = 0
        while start < len(lengths):
            longest = (1 << int(lengths[start]).bit_length()) - 1
            end = min(start + at_once, int(np.searchsorted(lengths, longest, side="right")))
            yield start, end
            start = end

    def learn(self, runs: list[str]) -> None:
        """Find the token ids of new runs, which hold no white space."""
        text = " ".join(runs)
        self.held += len(text)
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        ends = np.cumsum([len(run) + 1 for run in text.split(" ")])
        split = self.pre_tokenizer.pre_tokenize_str(text)
        self.merge_words(list({word for word, _ in split} - self.words.keys()))
        at = np.searchsorted(ends, [start for _, (start, _) in split], side="right")
        found = [self.words[word] for word, _ in split]
        cuts = np.cumsum(np.bincount(at, list(map(len, found)), len(runs))).astype(np.int64).tolist()
        packed = b"".join(found)
        self.runs.update(zip(runs, [packed[start:end] for start, end in zip([0, *cuts], cuts)], strict=True))

    def split(self, text: str) -> list[str]:
        """Runs of characters between white space, and special tokens."""
        if any(token in text for token in self.specials):
            parts = self.special.split(text)
            return [run for part in parts for run in ([part] if part in self.specials else SPACES.split(part))]
        # str.split also cuts at four control characters that are not white space
        return SPACES.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if self.held > self.remembered:
            self.words.clear()
            self.runs.clear()
            self.held = 0
        if not self.words:
            gc.collect()                # what the worker's task before remembered
        self.runs.update({"": b""} | {token: np.array([at], "<u4").tobytes() for token, at in self.specials.items()})
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.runs)
        if new:
            self.learn(list(new))
        return [b"".join(map(self.runs.__getitem__, runs)) for runs in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; ids outside the vocabulary are skipped."""
        numbers = np.frombuffer(ids, "<u4")
        tokens = [t for t in self.tokens[numbers[numbers < len(self.tokens)]].tolist() if t is not None]
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


def _splits_at_spaces(rules) -> bool:
    """Whether white space ends words, yields no token, and does not change how its neighbours are normalised."""
    steps = json.loads(rules.to_str())["normalizer"] or {"type": "Sequence", "normalizers": []}
    plain = all(step["type"] in ("NFC", "NFD", "Lowercase") or step["type"] == "Replace"
                and (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ") for step in steps.get("normalizers", [steps]))
    return plain and rules.pre_tokenizer is not None and [
        word for word, _ in rules.pre_tokenizer.pre_tokenize_str("a b  c")] == ["a", "b", "c"]


def load_pair_vocabulary(path: str) -> PairVocabulary:
    """Read a tokenizer file that holds a byte-pair model whose words end at white space.

    Its rules for normalising and splitting text are applied as they are. A
    file that asks for anything else (unknown-token or dropout settings, words
    that hold spaces, added tokens that swallow their surroundings) is refused.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, added = stored["model"], stored["added_tokens"]
    rules = Tokenizer.from_file(path)
    other = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if (model["type"] != "BPE" or any(model.get(k) for k in other) or not _splits_at_spaces(rules)
            or any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip", "normalized"))):
        raise ValueError(f"{path} holds no plain byte-pair model whose words end at white space")
    ids = model["vocab"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merges = Merges([(ids[a], ids[b]) for a, b in pairs], [ids[a + b] for a, b in pairs], max(ids.values()) + 1)
    return PairVocabulary(ids, merges, model["end_of_word_suffix"] or "", {t["content"]: t["id"] for t in added},
                          rules.normalizer, rules.pre_tokenizer, rules.decoder)


def encode_texts(docs: DataFrame, vocabulary: PairVocabulary, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` of every row: its text's token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids, and repeated rows are encoded each. With
    ``decoded``, the text that the ids stand for is added in the same pass (see
    :func:`decode_ids`). The vocabulary is a file of fixed size and travels with
    the tasks; nothing is shuffled. Other columns are not read.
    """
    def make(columns):
        ids = vocabulary.encode([text or "" for text in columns["text"].to_pylist()])
        return {"doc_id": columns["doc_id"], "ids": ids} | ({"decoded": list(map(vocabulary.decode, ids))} if decoded else {})

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                    "doc_id long, ids binary" + (", decoded string" if decoded else ""))


def decode_ids(encoded: DataFrame, vocabulary: PairVocabulary) -> DataFrame:
    """``doc_id, ids, decoded``: the rows of :func:`encode_texts` with the text their ids stand for (null ids: empty)."""
    def make(columns):
        return {"doc_id": columns["doc_id"], "ids": columns["ids"],
                "decoded": [vocabulary.decode(ids or b"") for ids in columns["ids"].to_pylist()]}

    return map_rows(encoded.select("doc_id", "ids"), make, "doc_id long, ids binary, decoded string")
