"""Token counts under a unigram vocabulary, with forward scores shared in a trie.

The best segmentation of a word's first n characters does not depend on what
follows. Distinct words are therefore inserted in a trie whose nodes hold the
forward score of their prefix; only characters after the longest known prefix
are scored, and the token count of a whole word is read at its last node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows

START = "▁"                      # marks the beginning of a word in the vocabulary


@dataclass
class Vocabulary:
    """Pieces with log probabilities, and the cost of a byte for characters without a piece."""

    scores: dict[str, float]
    byte_score: float
    endings: dict[str, list[int]] = field(init=False)       # lengths of the pieces that end with two characters

    def __post_init__(self):
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.endings = {ending: sorted(found) for ending, found in lengths.items()}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model whose pieces are stored by rank.

    Such a file holds ranks, not probabilities; a piece of rank r gets the
    probability 1 / (r + 1) up to a constant, as frequencies of words and
    pieces fall about inversely with rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces)))) if pieces else 0.0
    scores = {model.id_to_piece(i): -math.log(r + 1) - total for r, i in enumerate(pieces)}
    return Vocabulary(scores, min(scores.values(), default=0.0) - 10)


class ForwardTrie:
    """Token counts of words; nodes are [forward score, tokens, children].

    Two million nodes take about 300 MB.
    """

    def __init__(self, vocabulary: Vocabulary, most_nodes: int = 2_000_000):
        self.vocabulary = vocabulary
        self.most_nodes = most_nodes
        self.clear()

    def clear(self) -> None:
        self.root = [0.0, 0, None]
        self.nodes = 0
        self.tokens: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """Add a word and return the number of tokens of its best segmentation."""
        text = START + word
        scores, endings = self.vocabulary.scores, self.vocabulary.endings
        node = self.root
        path = [node]
        for end, char in enumerate(text, 1):
            following = node[2].get(char) if node[2] else None
            if following is None:
                score = scores.get(char)
                if score is not None:
                    best, tokens = node[0] + score, node[1] + 1
                else:                                       # its UTF-8 bytes are tokens
                    size = len(char.encode("utf-8", "replace"))
                    best, tokens = node[0] + size * self.vocabulary.byte_score, node[1] + size
                for length in endings.get(text[end - 2:end], ()) if end > 1 else ():
                    if length > end:
                        break
                    score = scores.get(text[end - length:end])
                    if score is not None:
                        before = path[end - length]
                        if before[0] + score > best:
                            best, tokens = before[0] + score, before[1] + 1
                following = [best, tokens, None]
                if node[2] is None:
                    node[2] = {}
                node[2][char] = following
                self.nodes += 1
            node = following
            path.append(node)
        self.tokens[word] = node[1]
        return node[1]

    def count(self, words: list[str]) -> int:
        """Tokens of a text's words. A trie over its bound is emptied before the next text."""
        if self.nodes > self.most_nodes:
            self.clear()
        for word in set(words):
            if word not in self.tokens:
                self.insert(word)
        return sum(map(self.tokens.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row; null and empty texts have none.

    Words are separated by white space, which yields no tokens of its own. The
    vocabulary is a file of fixed size and travels with the tasks; every task
    keeps a trie of bounded size, so nothing is shuffled.
    """
    tries: list[ForwardTrie] = []

    def make(columns):
        if not tries:
            tries.append(ForwardTrie(vocabulary))
        texts = [(text or "").split() for text in columns["text"].to_pylist()]
        return {"doc_id": columns["doc_id"], "n_words": list(map(len, texts)), "n_tokens": list(map(tries[0].count, texts))}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                    "doc_id long, n_words long, n_tokens long")
