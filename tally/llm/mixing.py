"""Mix sources to target weights, with a limit on how often a source repeats.

Capped water-filling shares the wanted number of words among the sources by
weight. A source whose share exceeds its limit is clamped there, and the excess
is shared again among the others, until no source is above its limit. Each
document is then taken whole: as many times as its source repeats in full, and
once more for a seeded part of the documents that makes up the fraction.

Everything is expressed with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import WORD, unused
from tally.session import materialize


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> Column:
    """Weights dealt to the sources in code-point order, NULL last, starting again after the last weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")


def water_fill(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``): words to take from each.

    The targets add up to ``share`` of all sizes, or to all limits if that is
    less. Each round reads three sums; a source once clamped stays clamped, as
    the level only rises, so there are at most as many rounds as sources.
    """
    limit = F.col("source_size") * most_epochs
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        above = limit < F.col("weight") * level
        taken, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight"))),
            F.count(F.when(above, 1))).first()
        if count == clamped:
            break
        clamped = count
        level = (wanted - taken) / weight if weight else float("inf")
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most_epochs: float = 2.0,
        seed: int = 17, ranges: int = 10) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``source``, ``text``) enters the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` of the source, ``copies`` and ``taken`` (copies times size). The
    choice depends on the seed, doc_id and size only, so reruns agree.

    Within a source, documents follow each other in the order of a seeded hash,
    and those that fit into the fraction from its start on are taken once more;
    the remainder is filled by the one document whose size comes closest. The
    order is cut into ``2 ** ranges`` hash ranges with running sums per range, so
    no task has to order a whole source.

    NULL texts have no words; NULL sources form one source, the last; repeated
    rows count each time; other columns are ignored; no rows give no rows.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("place", order).withColumn("range", F.shiftright("place", 64 - ranges))
        .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    # A source and its NULL case as two plain keys, so that joins and windows share one partitioning.
    sized = sized.withColumn("named", F.col("source").isNotNull()).withColumn("name", F.coalesce("source", F.lit("")))
    by_source, by_range = ["named", "name"], ["named", "name", "range"]

    ranges_of = materialize(sized.groupBy(*by_range).agg(F.sum("size").alias("range_size")), "mix-ranges")
    sources = ranges_of.groupBy(*by_source).agg(F.sum("range_size").alias("source_size")) \
        .withColumn("source", F.when(F.col("named"), F.col("name")))
    sources = water_fill(materialize(sources.withColumn("weight", cyclic_weights(sources, weights)), "mix-sources"),
                         share, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select(*by_source, "source_size", "target", whole.cast("long").alias("whole")) \
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))

    before = Window.partitionBy(*by_source).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges_of.withColumn("offset", F.coalesce(F.sum("range_size").over(before), F.lit(0))) \
        .select(*by_range, "offset").join(sources, by_source)
    running = Window.partitionBy(*by_range).orderBy("place", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = materialize(
        sized.join(offsets, by_range)
        .withColumn("reached", F.col("offset") + F.sum("size").over(running))
        .withColumn("again", (F.col("reached") <= F.col("part")) & (F.col("size") > 0)), "mix-placed")

    rest = placed.groupBy(*by_source).agg(
        (F.first("part") - F.coalesce(F.max(F.when(F.col("again"), F.col("reached"))), F.lit(0))).alias("rest"))
    miss = F.abs(F.col("rest") - F.col("size"))
    # The first document of each size stands for all of that size, so no source's rows meet in one task.
    closest = (placed.where(~F.col("again") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("part")))
               .groupBy(*by_source, "size").agg(F.min(F.struct("place", "doc_id", "row")).alias("first")).join(rest, by_source)
               .where(miss < F.col("rest")).groupBy(*by_source)
               .agg(F.min(F.struct(miss.alias("miss"), "first")).alias("best")).select(F.col("best.first.row").alias("row"), F.lit(1).alias("fills")))
    copies = F.col("whole") + (F.col("again") | F.col("fills").isNotNull()).cast("long")
    return (placed.join(closest, "row", "left").withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, all columns kept. Rows with the same doc_id are
    taken equally often. Documents without words are taken as often as their source repeats in full."""
    key, times, copy = unused(docs, "_id"), unused(docs, "_copies"), unused(docs, "_copy")
    copies = mix(docs, **options).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").cast("int").alias(times)).where(F.col(times) > 0)
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col(key)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns))
