"""Which of many ordered requests for a name find it free.

A request succeeds if no other holder has the name at that moment, which depends on
the earlier requests of these holders. Each round proves what the known verdicts
allow: a name that surely has another holder is taken, and one without any claim is free.
A request that waits for a single open one has the same or the opposite verdict. Such
links form chains, for instance of renames that each free the name for the next one; they
are followed in jumps of doubling length, so a chain of n requests takes about log2(n)
steps. Requests with several open claims against them wait for the next round. The first
open request in order is always decided, so the rounds end, and only proven verdicts are given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def names_free(held: DataFrame, asked: DataFrame, removed: DataFrame) -> DataFrame:
    """``change_id`` and ``name_free`` for each request.

    ``held`` has the ``holder`` of each ``name`` at the start. ``asked`` has the requests:
    ``change_id``, ``holder``, ``name`` and the unique ``key`` they are ordered by. ``removed`` has
    the ``holder`` and ``key`` of holders that give up their name, after their last request.
    """
    verdicts = asked.withColumn("ok", F.lit(None).cast("boolean"))
    while True:
        proven = _followed(_judged(verdicts, _claims(held, verdicts, removed)))
        verdicts = (verdicts.join(proven.select("change_id", F.col("ok").alias("new")), "change_id", "left")
                    .withColumn("ok", F.coalesce("ok", "new")).drop("new").checkpoint())
        if verdicts.filter("ok is null").isEmpty():
            return verdicts.select("change_id", F.col("ok").alias("name_free"))


def _claims(held: DataFrame, verdicts: DataFrame, removed: DataFrame) -> DataFrame:
    """When a holder has, or may have, a name: ``since`` until before ``till`` (null: no end).

    A holder has the name of its last granted request. Between one and the next granted
    request, the first open one ``x`` splits the time: before it the name is sure, after it
    the holder has the old name if ``x`` fails and the new one if ``x`` succeeds. From the second
    open one on, a name is only possible.
    """
    key = verdicts.schema["key"].dataType
    events = held.select("holder", "name", F.lit(None).cast(key).alias("at"), F.lit(None).cast("long").alias("change_id"),
                         F.lit(True).alias("sure")).unionByName(
        verdicts.filter("ok is null or ok").select("holder", "name", F.col("key").alias("at"), "change_id",
                                                   F.col("ok").isNotNull().alias("sure")))
    in_order = Window.partitionBy("holder").orderBy(F.col("at").asc_nulls_first())
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    stretch = Window.partitionBy("holder", "stretch")
    open_in_order = stretch.orderBy(F.col("at").asc_nulls_first())
    rows = (events.withColumn("stretch", F.count_if("sure").over(in_order))
            .withColumn("next", F.first(F.when(F.col("sure"), F.col("at")), ignorenulls=True).over(later))
            .withColumn("nth", F.count_if(~F.col("sure")).over(open_in_order))
            .withColumn("x", F.max(F.when(~F.col("sure") & (F.col("nth") == 1), F.struct("at", "change_id"))).over(stretch))
            .withColumn("second", F.max(F.when(~F.col("sure") & (F.col("nth") == 2), F.col("at"))).over(stretch))
            .join(removed.select("holder", F.col("key").alias("removed")), "holder", "left"))
    end = F.coalesce("next", "removed")

    def claim(when: Column, kind: str, since: Column, till: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), since.alias("since"), till.alias("till")))

    sure, first_open = F.col("sure"), ~F.col("sure") & (F.col("nth") == 1)
    x, second = F.col("x.at"), F.col("second")
    spans = F.array_compact(F.array(
        claim(sure, "sure", F.col("at"), F.coalesce(x, end)),
        claim(sure & x.isNotNull(), "if_fails", x, F.coalesce(second, end)),
        claim(first_open, "if_succeeds", F.col("at"), F.coalesce(second, end)),
        claim((sure | first_open) & second.isNotNull(), "possible", second, end),
        claim(~sure & (F.col("nth") > 1), "possible", F.col("at"), end)))
    return rows.select("holder", "name", "x.change_id", F.explode(spans).alias("span")).select(
        "holder", "name", F.col("change_id").alias("x"), "span.*")


def _judged(verdicts: DataFrame, claims: DataFrame) -> DataFrame:
    """The open requests with ``ok`` where it is proven, or the one request ``x`` they wait for.

    Claims begin (+1) and end (-1) in the order of the requests. The running counts of all
    holders of a name, less those of the request's own holder, tell what stands against it. The
    ids of open claims are combined by exclusive or, which leaves the id if there is only one.
    """
    begun = claims.select("name", "holder", F.col("since").alias("at"), F.lit(1).alias("step"), "kind", "x")
    ended = claims.filter("till is not null").select(
        "name", "holder", F.col("till").alias("at"), F.lit(-1).alias("step"), "kind", "x")
    asked = verdicts.filter("ok is null").select("name", "holder", F.col("key").alias("at"),
                                                 F.lit(0).alias("step"), "change_id")
    events = asked.unionByName(begun.unionByName(ended), allowMissingColumns=True)
    anyone = Window.partitionBy("name").orderBy(F.col("at").asc_nulls_first())
    itself = Window.partitionBy("name", "holder").orderBy(F.col("at").asc_nulls_first())

    def others(kind: str) -> Column:
        steps = F.sum(F.when(F.col("kind") == kind, F.col("step")).otherwise(0))
        return steps.over(anyone) - steps.over(itself)

    waits = F.bit_xor(F.when(F.col("kind").isin("if_fails", "if_succeeds"), F.col("x")).otherwise(F.lit(0).cast("long")))
    counted = events.select(
        "change_id", *[others(kind).alias(kind) for kind in ("sure", "if_fails", "if_succeeds", "possible")],
        waits.over(anyone).bitwiseXOR(waits.over(itself)).alias("x")).filter("change_id is not null")
    open_claims = F.col("if_fails") + F.col("if_succeeds") + F.col("possible")
    return counted.select(
        "change_id", F.when(F.col("sure") > 0, F.lit(False)).when(open_claims == 0, F.lit(True)).alias("ok"),
        F.when((F.col("sure") == 0) & (open_claims == 1) & (F.col("possible") == 0), F.col("x")).alias("x"),
        (F.col("if_fails") == 1).alias("same"))


def _followed(judged: DataFrame) -> DataFrame:
    """``judged`` after following the links to other requests, twice as far in every turn."""
    links = judged.checkpoint()
    while not links.filter("x is not null").isEmpty():
        links = _linked_twice_as_far(links).checkpoint()
    return links


def _linked_twice_as_far(links: DataFrame) -> DataFrame:
    """Replace each link to ``x`` by the verdict of ``x``, or by what ``x`` waits for."""
    ahead = links.select(F.col("change_id").alias("x"), F.col("ok").alias("x_ok"), F.col("x").alias("x_x"),
                         F.col("same").alias("x_same"))
    return links.join(ahead, "x", "left").select(
        "change_id", F.coalesce("ok", F.col("x_ok") == F.col("same")).alias("ok"),
        F.when(F.col("x_ok").isNull(), F.col("x_x")).alias("x"),
        F.when(F.col("x_x").isNotNull(), F.col("same") == F.col("x_same")).otherwise(F.col("same")).alias("same"))
