"""The merge tree against the tokenizers library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendwise.llm.pair_merging import decode_ids, encode_texts, load_pair_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return load_pair_vocabulary(PATH)


def made_up_texts():
    rng = random.Random(2)
    letters = "abcdeABCéÉẞßİıΣσς' 'stllm12٣́　 \x1c\x1f\n\t\x85🎉漢字-_.,​"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    words = ["the", "Inter", "national", "ization", "ing", "er", "don't", "<|endoftext|>", "<|startoftext|>", "́x"]
    texts += ["".join(rng.choices([*words, " ", "\n "], k=40)) for _ in range(500)]
    return [*texts, None, "", "  ", "a" * 5000, "ab" * 1500, "the " * 20_000, texts[0], texts[0]]


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i != 7 else None, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, decoded string").repartition(3)
    library = Tokenizer.from_file(PATH)
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = found[i if i != 7 else None]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(text)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    at_once = encode_texts(docs, vocabulary, decoded=True)
    assert at_once.exceptAll(spark.createDataFrame(list(found.values()), at_once.schema)).isEmpty()
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_forgotten_words_are_found_again(vocabulary):
    texts = [t or "" for t in made_up_texts()]
    expected = vocabulary.encode(texts)
    small = load_pair_vocabulary(PATH)
    small.remembered = 100
    assert [small.encode([t])[0] for t in texts[:500]] == expected[:500]


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        load_pair_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
