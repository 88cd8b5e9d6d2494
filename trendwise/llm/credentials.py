"""Secrets in texts: strong patterns stand alone, weak parts count where complementary ones are near.

Credentials often come in parts: an access identifier, its secret and the
endpoint they are for. A bare random-looking string or a plain address proves
nothing, so it is reported only inside the scope of its counterparts.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import stored

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# Parts that are reported only beside their counterparts. One may follow "=", as in NAME=value.
LOOSE = r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_.-])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"
KINDS = ("assign", "access", "hex", "loose", "endpoint")
MASK = "[secret]"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches as structs (start, rank, kind, stop, found), with code-point positions.

    Spark returns the matched strings and the pieces between them; positions
    are their running lengths.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                       lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap"), F.length(m).alias("n")))
    empty = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,stop:int,found:string>>)")
    walked = F.aggregate(
        sized, F.struct(F.lit(0).alias("at"), empty.alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["n"]).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                (acc["at"] + x["gap"] + x["n"]).alias("stop"), x["m"].alias("found")))).alias("out")),
        lambda acc: acc["out"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def _parts(docs: DataFrame, *kept: Column) -> DataFrame:
    """Strong and weak spans of every row, stored so that rows keep their number."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = docs.select(
        *kept,
        F.filter(_spans(text, ASSIGN, "assign"),
                 lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 6).alias("assign"),
        _spans(text, ACCESS, "access").alias("access"), _spans(text, HEX, "hex").alias("hex"),
        F.filter(_spans(text, LOOSE, "loose"),
                 lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[a-z]") & s["found"].rlike("[A-Z]")).alias("loose"),
        _spans(text, ENDPOINT, "endpoint").alias("endpoint"))
    return stored(parts.select("*", F.monotonically_increasing_id().alias("row_number")), "secret-parts")


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """Parts that have at least one of ``others`` within ``scope`` characters of the same row.

    The interval join meets in cells of one scope's width, so a row with many
    parts is spread over many keys.
    """
    cells = parts.withColumn("cell", F.explode(F.expr(f"sequence(start div {scope} - 1, start div {scope} + 1)")))
    others = others.select("row_number", F.expr(f"start div {scope}").alias("cell"), F.col("start").alias("other"))
    return (cells.join(others, (cells.row_number == others.row_number) & (cells.cell == others.cell)
                       & (F.abs(cells.start - others.other) <= scope), "left_semi")
            .drop("cell").distinct())


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts confirmed by their counterparts, as one array per row."""
    def each(*kinds: str) -> DataFrame:
        return parts.select("row_number", F.inline(F.concat(*kinds)))

    access = each("access")
    loose = _near(each("loose"), access, scope)
    endpoints = _near(_near(each("endpoint"), access, scope),
                      loose.unionByName(each("assign", "hex")), scope)
    return (loose.unionByName(endpoints).groupBy("row_number")
            .agg(F.collect_list(F.struct("start", "rank", "kind", "stop", "found")).alias("linked")))


def _named(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Secrets per document, as counts, digests and spans.

    Strong spans are assignments of six or more characters to a name such as
    ``password``, access identifiers and long hexadecimal runs. Forty-character
    strings are added within ``scope`` characters of an access identifier, and
    endpoints where both an access identifier and a secret are that near.

    Returns one row per input row: ``doc_id, n_assign, n_access, n_hex``;
    ``base_sha256``, the digest of the strong spans as ``kind:start:end``,
    ordered by start and kind and joined by commas; ``spans``, the same text
    for all spans; and ``n_linked``. Positions count code points, ends are
    exclusive. A null or empty text has no spans.
    """
    parts = _parts(docs, F.col("doc_id").cast("long").alias("doc_id"))
    base = F.array_sort(F.concat("assign", "access", "hex"))
    linked = F.coalesce("linked", F.slice("assign", 1, 0))
    return parts.join(_linked(parts, scope), "row_number", "left").select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_named(base), 256).alias("base_sha256"),
        _named(F.array_sort(F.concat(base, linked))).alias("spans"), F.size(linked).cast("long").alias("n_linked"))


def mask_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by a mask.

    Overlapping spans share one mask; texts without secrets, nulls included,
    stay as they are.
    """
    parts = _parts(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    spans = F.array_sort(F.concat("assign", "access", "hex", F.coalesce("linked", F.slice("assign", 1, 0))))
    text = F.col("row.text")
    cleaned = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out")),
        lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            s["stop"].alias("at"),
            F.concat(acc["out"], F.array(text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK))).alias("out")))
        .otherwise(F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), acc["out"].alias("out"))),
        lambda acc: F.concat(F.array_join(acc["out"], ""), text.substr(acc["at"] + 1, F.length(text))))
    return (parts.join(_linked(parts, scope), "row_number", "left")
            .withColumn("clean", F.when(F.size(spans) > 0, cleaned).otherwise(text))
            .select(*(F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns)))
