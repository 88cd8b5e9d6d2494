"""Column expressions for post text: tokens, tags, mentions and normal forms.

Everything here is a built-in Spark SQL expression (Java regular
expressions, higher-order array functions), so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the text rules define it: space, tab, line feed, vertical
# tab, form feed and carriage return (and nothing else, so zero-width and
# ideographic spaces are ordinary characters).
WS = "[ \\t\\n\\x0B\\f\\r]"
NON_WS = "[^ \\t\\n\\x0B\\f\\r]"
# A word character: Unicode letter, mark, number or underscore.
WORD = "[\\p{L}\\p{M}\\p{N}_]"

HASHTAG_RE = f"(?:^|{WS})#({WORD}+)"
MENTION_RE = f"(?:^|{WS})@([A-Za-z0-9.-]*[A-Za-z0-9])"
# URLs and any non-space run holding an '@' are blanked before tokenising. The
# '@' branch starts only where a run does and never backs up, so long runs are
# read once.
URL_OR_AT_RE = f"(?<!{NON_WS})[^@ \\t\\n\\x0B\\f\\r]*+@{NON_WS}*+|https?://{NON_WS}*+"
TOKEN_RE = f"{WORD}+"
LETTER_RE = "\\p{L}"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtags_of(text) -> Column:
    """Tags in order of appearance, without '#', exact repeats removed."""
    tags = F.regexp_extract_all(col_of(text), F.lit(HASHTAG_RE), 1)
    return F.coalesce(F.array_distinct(tags), F.array().cast("array<string>"))


def mention_handles_of(text) -> Column:
    """Lower-cased handles written as @mentions in the text."""
    found = F.regexp_extract_all(col_of(text), F.lit(MENTION_RE), 1)
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda h: F.lower(h))


def tokens_of(text) -> Column:
    """Word tokens of the text after URLs and '@' runs are blanked."""
    cleaned = F.regexp_replace(col_of(text), URL_OR_AT_RE, " ")
    return F.regexp_extract_all(cleaned, F.lit(TOKEN_RE), 0)


def words_of(text) -> Column:
    """Lower-cased word runs of the raw text (no blanking), for language scoring."""
    raw = F.regexp_extract_all(col_of(text), F.lit(TOKEN_RE), 0)
    return F.transform(raw, lambda w: F.lower(w))


def keyword_passes(token: Column, stopwords: list[str], min_length: int = 3) -> Column:
    """A token is a keyword when it has ``min_length``+ code points, a letter, and is no stop word."""
    return ((F.length(token) >= min_length)
            & token.rlike(LETTER_RE)
            & ~F.lower(token).isin(stopwords))


def trim_ws(c) -> Column:
    """Strip rule white space at both ends."""
    return F.regexp_replace(col_of(c), f"^{WS}+|{WS}+$", "")


def normal_form(c) -> Column:
    """Matching form of a keyword spelling.

    Drop every '#' and white space in front and white space at the end,
    lower-case, and collapse each run of white space to one space, so that
    normalising twice changes nothing. No stemming, accent folding or Unicode
    normalisation.
    """
    bare = F.regexp_replace(col_of(c), f"^(?:#|{WS})+|{WS}+$", "")
    return F.regexp_replace(F.lower(bare), f"{WS}+", " ")


def handle_form(c) -> Column:
    """Matching form of an account handle: trimmed and lower-cased."""
    return F.lower(trim_ws(c))
