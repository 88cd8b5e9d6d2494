"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows

KINDS = ("email", "ip", "card", "phone", "iban")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these can only begin where a run of digits does, so each run is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an account number by country, spaces left out.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NOT_DIGIT = re.compile(r"[^0-9]+")
# Words that announce personal data, by kind.
CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "payment", "credit"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
BEFORE = 40


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the Luhn checksum."""
    odd = [int(d) for d in digits[-1::-2]]
    even = [2 * int(d) for d in digits[-2::-2]]
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str):
    """Addresses, found from each @ outward: the local part is the run before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        following = text.find("@", at + 1)
        run = text[end:at]
        start = end + len(run.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = following


def _accounts(text: str):
    """International account numbers, without the capitals and digits that may follow them.

    A match is shortened word by word until it has its country's length and
    passes the checksum; countries without a known length need the checksum
    alone. The search goes on behind a number found, or else inside the match.
    """
    m = IBAN.search(text)
    while m:
        account = m[0]
        while account:
            size = len(account) - account.count(" ")
            if size >= 15 and size == IBAN_LENGTHS.get(account[:2], size) and mod_97(account):
                yield m.start(), m.start() + len(account)
                break
            account = account.rpartition(" ")[0]
        m = IBAN.search(text, m.start() + (len(account) or 1))


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, kind and score of each confirmed span, ordered by start, then by kind as listed.

    Matches of one kind do not overlap. A match that fails its check is dropped
    and, account numbers aside, not tried again from a later start. The score is 0.5, plus 0.3 for a
    passed checksum, plus 0.2 for a context word shortly before the span.
    """
    found = [(a, b, "email", 0.5) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip", 0.5))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card", 0.8))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone", 0.5))
    found += [(a, b, "iban", 0.8) for a, b in _accounts(text)]
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [(a, b, kind, round(score + 0.2 * any(w in text[max(0, a - BEFORE):a].lower() for w in CONTEXT[kind]), 1))
            for a, b, kind, score in found]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document: ``doc_id``, counts, digests and scored spans.

    Returns one row per input row: ``n_email, n_ip, n_card, n_phone, n_iban``;
    ``base_sha256``, the digest of ``kind:start:end`` of all but the account
    numbers, joined by commas; ``spans``, the same text for all kinds; and
    ``scores``, one per span. Positions count code points, ends are exclusive.
    A null or empty text has no spans.
    """
    def make(columns):
        out = {k: [] for k in ("base_sha256", "spans", "scores", *(f"n_{kind}" for kind in KINDS))}
        for text in columns["text"].to_pylist():
            spans = find_spans(text or "")
            named = [(kind, f"{kind}:{a}:{b}") for a, b, kind, _ in spans]
            out["spans"].append(",".join(name for _, name in named))
            out["scores"].append([score for *_, score in spans])
            base = ",".join(name for kind, name in named if kind != "iban")
            out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(k == kind for k, _ in named))
        return {"doc_id": columns["doc_id"], **out}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                    "spans string, n_iban long, scores array<double>")
