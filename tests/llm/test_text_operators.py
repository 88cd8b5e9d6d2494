"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from trendwise.llm import byte_repeats, credentials, decontamination, mixing, near_duplicates, personal_data, quality
from trendwise.llm import token_counts, word_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, label string, name string"


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, long runs, nulls and blanks."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage, base = text(60), text(120)
    texts = [None, "", "  \n ", "one", "Two  words", "two words", "x" * 900, text(2000)]
    texts += [text(30) + "\n" + passage + " " + text(rng.randint(0, 30)) for _ in range(12)]
    for _ in range(15):
        edited = base.split()
        for at in rng.sample(range(120), rng.randint(0, 7)):
            edited[at] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [base] * 5 + [text(40) for _ in range(20)] + ["ab" * 250 + text(5), "zz ab" + "ab" * 240]
    return [(i * 3 + 1, t, rng.choice(["a", "a", "a", "b", None, "ü"]), "en", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_byte_repeats_equal_brute_force(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for cfg in (byte_repeats.ByteRepeats(), byte_repeats.ByteRepeats(most_pieces=3)):   # the second judges by window hashes
        seen: dict[bytes, int] = {}
        for data in texts.values():
            for s in range(len(data) - cfg.length + 1):
                seen[data[s:s + cfg.length]] = seen.get(data[s:s + cfg.length], 0) + 1
        found = by_id(byte_repeats.remove_repeated_bytes(docs, cfg))
        for i, data in texts.items():
            gone = bytearray(len(data))
            for s in range(len(data) - cfg.length + 1):
                if seen[data[s:s + cfg.length]] > 1:
                    gone[s:s + cfg.length] = b"\1" * cfg.length
            kept = bytes(c for c, g in zip(data, gone) if not g)
            r = found[i]
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) == (
                len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(kept), kept)


def test_word_repeats_equal_brute_force(docs, rows):
    texts = {i: WORD.findall(t or "") for i, t, *_ in rows}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for s in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][s:s + 13]), i)
    for first_length in (3, 7):
        found = by_id(word_repeats.remove_repeated_words(docs, first_length=first_length))
        for i, words in texts.items():
            gone = {k for s in range(len(words) - 12) if first[tuple(words[s:s + 13])] < i for k in range(s, s + 13)}
            kept = " ".join(w for k, w in enumerate(words) if k not in gone)
            assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), len(gone), kept)


def test_near_duplicates_equal_brute_force(docs, rows):
    for words, block in ((4, 2000), (5, 12)):                     # the second deals groups out in blocks
        sets = {}
        for i, t, *_ in rows:
            w = WORD.findall((t or "").lower())
            sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        smallest = {i: i for i in sets}
        links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
                 if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        for _ in sets:
            for a, b in links:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        found = by_id(near_duplicates.near_duplicates(docs, near_duplicates.NearDuplicates(words=words, block_rows=block)))
        assert {i: (len(s), smallest[i], smallest[i] == i) for i, s in sets.items()} == {
            i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(60)) for c in "abc")
    rows = [(None, one, "s"), (None, one, "s"), (None, two, "s"), (7, two + " end", "s"), (7, three, "s"), (7, three, "s"),
            (9, three + " end", "t"), (8, None, "t"), (8, None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sorted((tuple(r) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 56, None, True), (None, 56, None, False), (None, 56, None, True), (7, 57, None, False),
                            (7, 56, 7, True), (7, 56, 7, False), (9, 57, 7, False), (8, 0, 8, True), (8, 0, 8, True)], key=str)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[7], rows[8]], key=str)


def test_token_counts_equal_best_segmentation(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -2.2, "▁a": -2.1, "ba": -3.3, "aba": -4.0, "▁ab": -5.0}
    vocabulary = token_counts.Vocabulary(scores, -20.0)

    def best(text):                                             # (score, tokens) over all segmentations
        if not text:
            return 0.0, 0
        options = [(scores[text[:n]] + best(text[n:])[0], 1 + best(text[n:])[1]) for n in range(1, 5) if text[:n] in scores and n <= len(text)]
        size = len(text[0].encode())
        if text[0] not in scores:
            options.append((-20.0 * size + best(text[1:])[0], size + best(text[1:])[1]))
        return max(options)

    texts = ["".join(p) for n in range(1, 6) for p in itertools.product("abé", repeat=n)] + [None, "", "ab  a\nb"]
    found = by_id(token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary))
    for i, t in enumerate(texts):
        assert found[i].n_tokens == sum(best("▁" + w)[1] for w in (t or "").split())


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(8)

    def text(n):
        return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n))

    items = [(k, text(25)) for k in range(6)] + [(90, None), (91, "short"), (None, text(25))]
    edited = list(items[1][1])
    for at in (10, 60, 90):
        edited[at] = "#"
    del edited[30]
    docs = [(1, text(200) + " " + items[0][1].upper() + "  " + text(50)), (2, text(3) + " " + "".join(edited)), (3, text(400)),
            (4, None), (5, ""), (6, items[2][1] + " " + items[2][1] + " " + items[3][1]), (7, items[4][1][:60]), (None, items[5][1])]
    docs, items = (spark.createDataFrame(x, s) for x, s in ((docs, "doc_id long, text string"), (items, "item_id long, text string")))
    expected = {(1, 0, 0), (2, 1, 4), (6, 2, 0), (6, 3, 0), (None, 5, 0)}                # "short" stands in no text
    for block_chars in (4_000_000, 300):
        assert {tuple(r) for r in decontamination.find_leaks(docs, items, block_chars=block_chars).collect()} == expected
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {3, 4, 5, 7}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_brute_force_for_items_of_every_length(spark, monkeypatch):
    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, symbol in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (symbol != other), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng = random.Random(4)
    items = [(n, "".join(rng.choices("abcdefgh", k=n))) for n in (1, 4, 9, 10, 12, 13, 19, 25, 26, 38, 49, 50, 63, 90)]
    texts = [None, " "]
    for n, item in items:
        for edits in range(int(0.08 * n) + 2):
            symbols = list(item)
            for at in rng.sample(range(n), min(n, edits)):
                symbols[at] = rng.choice(["", "#", symbols[at] + "#"])
            texts.append("".join(rng.choices("stuvwxyz ", k=rng.randint(0, 150))) + " " + "".join(symbols) + " " + "".join(rng.choices("stuvwxyz ", k=30)))
    texts += [" ".join(texts[2:]), "x" + items[2][1], items[2][1] + "!", items[1][1]]
    expected = set()
    for i, text in enumerate(texts):
        plain = decontamination.normal_form(text)
        for n, item in items:
            if n < 10:
                if re.search(rf"(?<![^\W_]){item}(?![^\W_])", plain):
                    expected.add((i, n, 0))
            elif (edits := fewest_edits(item, plain)) <= int(0.08 * n):
                expected.add((i, n, edits))
    index = decontamination.BenchmarkIndex([*items, (0, ""), (0, None)], 10, 0.08)
    for piece, matches in ((1 << 18, 5_000_000), (64, 5)):            # the second cuts texts and halves the items
        monkeypatch.setattr(decontamination, "PIECE", piece)
        monkeypatch.setattr(decontamination, "MATCHES", matches)
        assert {(text, index.items[item][0], edits) for text, item, edits in index.search(texts)} == expected
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items * 2, "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_leaks(docs, benchmark).collect())) == sorted([*expected] * 2)
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_quality_model_finds_bad_words_and_layout(spark):
    rng = random.Random(2)

    def text(bad, junk):
        words = ["".join(rng.choices("etaoin", k=rng.randint(2, 5))) for _ in range(rng.randint(40, 120))]
        if bad:
            words[rng.randrange(len(words))] = rng.choice(["vile", "nasty"])
        return (" | " if junk else " ").join(words)

    kinds = [(rng.random() < 0.2, rng.random() < 0.2) for _ in range(1500)]
    docs = spark.createDataFrame([(i, text(*k), "s", None) for i, k in enumerate(kinds)] + [(9999, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(not junk), int(bad)) for i, (bad, junk) in enumerate(kinds[:900])] + [(None, 1, 0), (5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = by_id(quality.score_quality(docs, labels))
    unseen = range(900, 1500)
    assert sum(found[i].good == (kinds[i] == (False, False)) for i in unseen) > 0.97 * len(unseen)
    assert not found[9999].good
    assert quality.keep_good(docs, labels).count() == sum(r.good for r in found.values())
    assert all(r.score == 1 for r in quality.score_quality(docs.limit(5), labels.limit(0)).collect())


def test_secrets_need_counterparts_when_weak(spark):
    # Made-up credentials for this test.
    key, loose, run = "AKIA" + "QWERTY1234567890", "aB3" * 13 + "x", "0123456789abcdef" * 2
    texts = [None, "", f"password = hunter22 and {run}", f"é {key} then {loose} at https://x.example.com", f"{loose} https://x.example.com",
             f"{key}{' ' * 400}{loose}", "token: abc secret='x.y-z_1'", f"api_key:{run}", "AKIA" * 3, "token=" * 400]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    spans = {i: r.spans for i, r in by_id(credentials.find_secrets(docs)).items()}
    assert spans[0] == spans[1] == spans[4] == spans[8] == ""
    assert spans[2] == "assign:0:19,hex:24:56"
    assert spans[3] == "access:2:22,loose:28:68,endpoint:72:93"
    assert spans[5] == "access:0:20"
    assert spans[6] == "assign:11:26" and spans[7] == "assign:0:40,hex:8:40"
    clean = {r.doc_id: r.text for r in credentials.mask_secrets(docs).collect()}
    assert clean[3] == "é [secret] then [secret] at [secret]" and clean[7] == "[secret]" and clean[0] is None and clean[4] == texts[4]


def test_secrets_in_assigned_variables(spark):
    # Made-up credentials for this test.
    key, loose = "AKIA" + "QWERTY1234567890", "aB3" * 13 + "x"
    text = f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={loose}\nURL=https://x.example.com"
    docs = spark.createDataFrame([(1, text), (2, f"AWS_SECRET_ACCESS_KEY={loose}")], "doc_id long, text string")
    found = by_id(credentials.find_secrets(docs))
    assert found[1].spans == "access:18:38,loose:61:101,endpoint:106:127" and found[2].spans == ""
    clean = {r.doc_id: r.text for r in credentials.mask_secrets(docs).collect()}
    assert clean[1] == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\nURL=[secret]"


def test_personal_data_spans(spark):
    # Made-up personal data for this test.
    texts = [None, "", "mail é a.b@c.de_x@y.org, @z.com", "host 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 1, 4111111111111111",
             "+49 (30) 123-4567 8", "IBAN GB82 WEST 1234 5698 7654 32", "9" * 50_000, "a" * 200_000, "@" * 1000]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")))
    assert found[2].spans == "email:7:15,email:15:23" and found[3].spans == "ip:5:15,ip:33:40,ip:41:48"
    assert found[4].spans == "card:28:44" and found[5].spans == "phone:0:19" and found[6].spans.startswith("iban:5:")
    assert found[6].scores == [1.0] and all(found[i].spans == "" for i in (0, 1, 7, 8, 9))


def test_account_numbers_among_capitals_and_digits():
    # Specimen account numbers in sentences made up for this test.
    british, german, norse = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"
    for text, expected in ((f"{british} EUR 500", [british]), (f"{german} BIC COBADEFFXXX", [german]), (f"{norse} {norse} OK", [norse] * 2),
                           (f"REF AB12 {german} {british}", [german, british]), (f"{german[:-1]}1 EUR 500", []), (f"{german}0 EUR", [])):
        assert [text[a:b] for a, b, kind, _ in personal_data.find_spans(text) if kind == "iban"] == expected


def test_source_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(int(rng.lognormvariate(3, 1)))), s)
            for i, s in enumerate(["a"] * 700 + ["b"] * 100 + ["é"] * 60 + [None] * 5 + ["z"] * 40)] + [(9999, None, "void"), (10_000, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes: dict = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_sources = {}, set(sizes)
    while True:
        level = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] >= 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        open_sources -= full
    target |= {s: level * weight[s] for s in open_sources}
    for block in (256, 8):
        found = by_id(mixing.mix_sources(docs, block=block))
        taken = dict.fromkeys(sizes, 0)
        for i, t, s in rows:
            r = found[i]
            assert r.size == len((t or "").split()) and r.target == pytest.approx(target[s]) and r.taken <= 3 * r.size
            taken[s] += r.taken
        for s in sizes:
            assert abs(taken[s] - target[s]) <= max(found[i].size for i, _, x in rows if x == s)
    assert by_id(mixing.mix_sources(docs.repartition(7), block=8)) == found
    assert mixing.take_mix(docs).count() > 0


def test_equal_rows_are_spread_over_blocks(spark):
    rows = [(None, "same words here", "a")] * 3000 + [(k, f"other {k}", "b") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ties, mixes = [], []
    for parts in (3, 7):
        dealt = docs.repartition(parts)
        units = dealt.selectExpr("source", "xxhash64(doc_id, text) tie", "monotonically_increasing_id() row_number")
        ties.append(sorted(r.tie for r in mixing.with_own_ties(units).collect()))
        mixes.append(sorted(map(str, mixing.mix_sources(dealt, block=16).collect())))
    assert len(set(ties[0])) == len(rows) and ties[0] == ties[1] and mixes[0] == mixes[1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (byte_repeats.remove_repeated_bytes, word_repeats.remove_repeated_words, near_duplicates.near_duplicates,
                     credentials.find_secrets, personal_data.find_personal_data, mixing.mix_sources):
        assert operator(none).count() == 0
