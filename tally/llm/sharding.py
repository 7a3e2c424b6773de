"""Balanced label propagation: linked documents in one shard, all shards of equal size.

Documents that share a link key (equal texts, say) are neighbours. In each round
every document asks for the shard where most of its neighbours are; quotas then
decide who gets in, so that the shards' row counts never differ by more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize


def _neighbourhoods(rows: DataFrame, quota: int) -> DataFrame:
    """(row, hub) for link keys held by two rows or more. A key with more rows than fit into one shard is
    split into hubs that do fit, as its rows must be parted anyway."""
    members = rows.select("row", F.explode(F.array_distinct("links")).alias("key")).where(F.col("key").isNotNull())
    sizes = members.groupBy("key").count().where("count > 1")
    pieces = F.ceil(F.col("count") / quota)
    return members.join(sizes, "key").select(
        "row", F.xxhash64("key", F.pmod(F.xxhash64("row", F.lit(5)), pieces)).alias("hub"))


def _settle(wishes: DataFrame, rows: int, shards: int) -> DataFrame:
    """Grant wishes under quotas: (row, want, hub) to (row, want, hub, shard, slot).

    Rows with neighbours go first, neighbours next to each other. Places are
    counted over small cells of that order, so no task has to order a shard.
    Rows beyond a shard's quota fill the free places of the others in turn.
    """
    quota = [rows // shards + (s < rows % shards) for s in range(shards)]
    cell = ["want", "single", "bucket"]
    wishes = (wishes.withColumn("single", F.col("hub").isNull())
              .withColumn("bucket", F.pmod(F.coalesce("hub", F.xxhash64("row")), F.lit(512))))
    cells = materialize(wishes.groupBy(*cell).count(), "shard-cells")
    held = {r.want: r.n for r in cells.groupBy("want").agg(F.sum("count").alias("n")).collect()}  # one row per shard
    before = Window.partitionBy("want").orderBy(*cell[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(*cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    ranked = wishes.join(offsets, cell).withColumn(
        "place", F.col("offset") + F.row_number().over(Window.partitionBy(*cell).orderBy("hub", "row")) - 1)

    spilled, free, first_spill, first_free = 0, 0, [], []
    for s in range(shards):
        first_spill.append(spilled)
        first_free.append(free)
        spilled += max(0, held.get(s, 0) - quota[s])
        free += max(0, quota[s] - held.get(s, 0))

    def of(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), (shard + 1).cast("int"))

    own = of(quota, F.col("want"))
    spill = of(first_spill, F.col("want")) + F.col("place") - own
    to = F.size(F.filter(F.array(*(F.lit(v).cast("long") for v in first_free)), lambda start: start <= F.col("spill"))) - 1
    return (ranked.withColumn("spill", F.when(F.col("place") >= own, spill))
            .withColumn("shard", F.when(F.col("spill").isNull(), F.col("want")).otherwise(to))
            .withColumn("slot", F.when(F.col("spill").isNull(), F.col("place")).otherwise(
                of([held.get(s, 0) for s in range(shards)], F.col("shard")) + F.col("spill") - of(first_free, F.col("shard"))))
            .select("row", "want", "hub", "shard", "slot"))


def shard(docs: DataFrame, links: Column, shards: int = 40, rounds: int = 4) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``docs``; columns of these names are replaced.

    ``links`` gives each row an array of link keys (longs); rows sharing a key
    are neighbours. NULL or empty arrays and NULL keys link nothing. Propagation
    ends when every document sits where it asked to be, or after ``rounds``.
    Shards' row counts differ by one at most. Repeated rows are rows of their
    own; an empty table gives an empty one. The columns of ``docs`` are written
    once to the shared folder, so select narrow ones. Counts per shard reach
    Spark's driver, nothing else.
    """
    stored = materialize(docs.select(F.monotonically_increasing_id().alias("row"), links.alias("links"),
                                     F.struct(*(c for c in docs.columns if c.lower() not in ("shard", "slot"))).alias("kept")), "shard-rows")
    rows = stored.count()
    members = materialize(_neighbourhoods(stored, max(1, rows // shards)), "shard-links")
    # A row's main neighbourhood keeps it next to its neighbours in the order of admission.
    start = stored.select("row", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")).join(
        members.groupBy("row").agg(F.min("hub").alias("hub")), "row", "left")
    placed = materialize(start, "shard-start")
    for _ in range(rounds):
        votes = (members.join(placed.select("row", "shard"), "row").groupBy("hub", "shard").count()
                 .groupBy("hub").agg(F.max(F.struct("count", F.xxhash64("hub", "shard").alias("tie"), "shard")).alias("vote")))
        asked = (members.join(votes, "hub").groupBy("row")
                 .agg(F.max(F.struct("vote.count", "vote.tie", "vote.shard")).alias("vote")).select("row", F.col("vote.shard").alias("want")))
        wishes = placed.select("row", "hub", "shard").join(asked, "row", "left").select(
            "row", "hub", F.coalesce("want", "shard").alias("want"))
        placed = materialize(_settle(wishes, rows, shards), "shard-round")
        if placed.where(F.col("hub").isNotNull() & (F.col("shard") != F.col("want"))).isEmpty():
            break
    return stored.join(placed.select("row", "shard", "slot"), "row").select("kept.*", "shard", "slot")
