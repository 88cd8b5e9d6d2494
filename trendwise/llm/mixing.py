"""Mixing sources to target weights by dependent rounding, in Spark SQL alone.

Every source gets a share of all words by its weight. Its documents then hold
equal fractional copy numbers. Pairs of fractions exchange mass at random until
one becomes a whole number, keeping the expected copies of each document and
the number of words of the pair; what remains of each block is rounded with the
others in the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
# More than there are size bands: a source with more open documents has two in one band.
BANDS = 128


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words of each source: shares by weight of all words, at most ``most`` times its own.

    ``sources`` has one row (source, source_size). Weights repeat over the
    sources in code-point order, null last. What a full source cannot take is
    dealt to the others by weight. Sources fill up in the order of capacity
    per weight, so running sums find the level at which the rest stop.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
              .withColumn("room", most * F.col("source_size")))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = level * F.col("weight") >= F.col("room")
    return (ranked.withColumn("level", F.when(~full, level))
            .withColumn("level", F.max("level").over(whole))       # that of the first source with room left
            .select("source", "source_size",
                    F.coalesce(F.least("room", F.col("level") * F.col("weight")), F.col("room")).alias("target")))


def _round_block(seed: int):
    """Round the fractions of one block in order, until at most one is left.

    The state is the open document and the list of settled ones. Of the open
    (a) and the next document (b), either a gains and b gives, or the reverse,
    in words; the chances are such that expectations stay.
    """
    one, nought = F.lit(1.0), F.lit(0.0)

    def step(acc, b):
        a = acc["open"]
        ratio = b["size"] / a["size"]
        up = F.least(one - a["p"], b["p"] * ratio)
        down = F.least(a["p"], (one - b["p"]) * ratio)
        draw = F.pmod(F.xxhash64(a["tie"], b["tie"], F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        rise = draw * (up + down) < down
        a_next = F.when(rise, F.when(one - a["p"] <= b["p"] * ratio, one).otherwise(a["p"] + up)).otherwise(
            F.when(a["p"] <= (one - b["p"]) * ratio, nought).otherwise(a["p"] - down))
        a_whole = (a_next == one) | (a_next == nought)
        b_next = F.when(rise, F.when(a_whole, F.greatest(nought, b["p"] - up / ratio)).otherwise(nought)).otherwise(
            F.when(a_whole, F.least(one, b["p"] + down / ratio)).otherwise(one))

        def unit(x, p):
            return F.struct(x["size"].alias("size"), x["tie"].alias("tie"), x["row_number"].alias("row_number"), p.alias("p"))

        return (F.when(a["size"].isNull(), F.struct(unit(b, b["p"]).alias("open"), acc["done"].alias("done")))
                .when(a_whole, F.struct(unit(b, b_next).alias("open"),
                                        F.concat(acc["done"], F.array(unit(a, a_next))).alias("done")))
                .otherwise(F.struct(unit(a, a_next).alias("open"),
                                    F.concat(acc["done"], F.array(unit(b, b_next))).alias("done"))))

    kind = "struct<size:double,tie:bigint,row_number:bigint,p:double>"
    start = F.struct(F.expr(f"cast(null as {kind})").alias("open"), F.expr(f"cast(array() as array<{kind}>)").alias("done"))
    return lambda units: F.aggregate(units, start, step)


def with_own_ties(units: DataFrame) -> DataFrame:
    """Number the rows of a source that share a tie, and give all but the first a tie of their own.

    So any number of equal rows is spread over blocks. The numbers count on
    from one stored partition to the next, so no task meets all rows of a tie,
    and they run from 0 without gaps, so the ties do not depend on partitions.
    """
    units = (units.withColumn("same", F.xxhash64("source", "tie"))
             .withColumn("partition", F.shiftright("row_number", 33)))      # the upper bits of the number
    earlier = Window.partitionBy("same").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    before = units.groupBy("same", "partition").agg(F.count("*").alias("n")).select(
        "same", "partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("same", "partition").orderBy("row_number"))
    return (units.withColumn("here", here).join(before, ["same", "partition"])
            .withColumn("turn", F.col("before") + F.col("here") - 1)
            .withColumn("tie", F.when(F.col("turn") > 0, F.xxhash64("tie", "turn")).otherwise(F.col("tie")))
            .drop("same", "partition", "here", "before", "turn"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, block: int = 256,
                seed: int = 7) -> DataFrame:
    """Whole copies of each document such that the sources meet their target weights.

    Returns one row per input row: ``doc_id, size`` (words), ``source_size,
    target`` (of its source), ``taken`` (words the mix takes, repeats counted)
    and ``copies``, which is at most ``most`` rounded up. Null texts have no
    words, and documents without words get no copies; null is a source of its
    own. Reruns over the same rows agree.
    """
    return _copies(docs, weights, most, block, seed, F.col("doc_id").cast("long").alias("doc_id")).select(
        "doc_id", F.col("size").cast("long").alias("size"), F.col("source_size").cast("long").alias("source_size"),
        "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies")


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, block: int = 256,
             seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns and ``copy`` from 1."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    mixed = _copies(docs, weights, most, block, seed, row).where("copies > 0")
    return mixed.select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy")).select(
        *(F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "copy"), "copy")


def _copies(docs: DataFrame, weights, most, block, seed, kept) -> DataFrame:
    sized = docs.select(kept, F.col("source").cast("string").alias("source"),
                        F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("tie"),
                        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("double").alias("size"))
    sized = stored(sized.withColumn("row_number", F.monotonically_increasing_id()), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, most), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(share).cast("int")).withColumn("p", share - F.floor(share))
    open_units = (with_own_ties(sized.where("size > 0").select("source", "size", "row_number", "tie"))
                  .join(targets.where("p > 0").select(F.col("source").alias("s"), "p"), F.col("source").eqNullSafe(F.col("s")))
                  .select("source", "size", "row_number", "p", "tie"))
    open_units = stored(open_units, "open")
    settled = []
    level = 0
    while True:
        # Documents of like size meet in a block, except where all of a source fit in one.
        # Each block runs from large to small, so that what stays open tends to be small.
        band = open_units.withColumn("band", F.floor(F.log2("size") * 2).cast("int"))
        bands = band.groupBy("source", "band").agg(F.count("*").alias("n"))
        bands = bands.withColumn("all", F.sum("n").over(Window.partitionBy("source"))).select(
            F.col("source").alias("s"), F.col("band").alias("b"), F.ceil(F.col("n") / block).alias("parts"),
            (F.col("all") <= max(block, BANDS)).alias("small"))
        blocks = (band.join(bands, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
                  .withColumn("b", F.when(~F.col("small"), F.col("band")))
                  .withColumn("part", F.when(~F.col("small"), F.pmod(F.xxhash64("tie", F.lit(level)), F.col("parts"))))
                  .groupBy("source", "b", "part")
                  .agg(F.sort_array(F.collect_list(F.struct("size", "tie", "row_number", "p")), asc=False).alias("units")))
        rounded = stored(blocks.select("source", _round_block(seed + level)(F.col("units")).alias("r")), "rounded")
        settled.append(rounded.select(F.inline("r.done")).select("row_number", "p"))
        left = rounded.select("source", "r.open.*")
        level += 1
        if left.groupBy("source").count().where("count > 1").isEmpty():
            settled.append(left.select("row_number", F.round("p").alias("p")))
            break
        open_units = left.where("p > 0 and p < 1")
        settled.append(left.where("p <= 0 or p >= 1").select("row_number", "p"))
    bits = settled[0]
    for more in settled[1:]:
        bits = bits.unionByName(more)
    return (sized.join(bits.select("row_number", F.col("p").cast("int").alias("bit")), "row_number", "left")
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + F.coalesce("bit", F.lit(0))).otherwise(0)))
