"""Buyers and accounts compared with each other: purchase scores and linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import job_folder
from shopstream.sources.tables import materialize


def customer_scores(sessions: DataFrame, levels: int = 5) -> DataFrame:
    """Every buyer's last purchase, purchases and revenue, each scored from 1 to ``levels``.

    A score is the share of buyers with a strictly lower value, so equal values
    score alike.  Buyers without any session start rank below all others.
    The values are counted before they are ranked, and ranked in ranges, so no
    task sees all buyers; a score needs only the lowest value of each level.
    """
    spark = sessions.sparkSession
    work = job_folder(spark, "customer_scores")
    buyers = materialize(
        sessions.where((F.col("purchased") == 1) & F.col("user_id").isNotNull()).groupBy("user_id")
        .agg(F.max("session_start").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
             F.round(F.sum("session_revenue"), 2).alias("revenue")), f"{work}/buyers")
    no_time, no_number = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("double")
    values = {
        "recency_score": F.struct(F.col("last_purchase").alias("time"), no_number.alias("number")),
        "frequency_score": F.struct(no_time.alias("time"), F.col("purchases").cast("double").alias("number")),
        "money_score": F.struct(no_time.alias("time"), F.col("revenue").alias("number")),
    }
    measures = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()))
    counts = materialize(buyers.select(F.inline(measures)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
                         .repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()), f"{work}/values")
    # buyers with a lower value: those of lower ranges, and those before it in its own
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy("measure", "part").agg(F.sum("n").alias("size"))
             .withColumn("below", F.coalesce(F.sum("size").over(before.partitionBy("measure").orderBy("part")), F.lit(0))))
    own = F.coalesce(F.sum("n").over(before.partitionBy("measure", "part").orderBy("value")), F.lit(0))
    level = F.floor((F.col("below") + F.col("own")) * levels / buyers.select(F.count(F.lit(1))).scalar())
    lowest = (counts.withColumn("own", own).join(parts, ["measure", "part"])
              .groupBy("measure", (level + 1).cast("int").alias("score")).agg(F.min("value").alias("value")))
    steps = materialize(lowest.select("measure", "value", "score"), f"{work}/levels")  # one row per measure and level

    def score(measure: str) -> Column:
        low = steps.where(F.col("measure") == measure).select(
            F.map_from_entries(F.collect_list(F.struct("score", "value")))).scalar()
        return F.greatest(*(F.when(values[measure] >= F.try_element_at(low, F.lit(n)), n) for n in range(1, levels + 1)))

    return buyers.select("*", *(score(name).alias(name) for name in values))


def linked_accounts(events: DataFrame, anomaly_log: DataFrame) -> DataFrame:
    """Accounts that share a session, directly or through others, with their group and its flagged accounts.

    A group is named by its smallest account.  Accounts that share nothing are left out.
    """
    work = job_folder(events.sparkSession, "linked_accounts")
    uses = materialize(events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
                       .select("session_id", "user_id").distinct(), f"{work}/uses")
    shared = (uses.groupBy("session_id").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
              .where("low <> high").select("session_id", "low"))
    links = uses.join(shared, "session_id").where("user_id <> low").select("user_id", "low").distinct()
    flags = anomaly_log.select("user_id").distinct().withColumn("flagged", F.lit(True))
    members = materialize(smallest_linked(links, work).join(flags, "user_id", "left")
                          .select("user_id", "group_id", F.coalesce("flagged", F.lit(False)).alias("flagged")), f"{work}/members")
    totals = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"),
                                             F.count_if("flagged").alias("flagged_accounts"))
    return members.join(totals, "group_id").select("user_id", "group_id", "accounts", "flagged", "flagged_accounts")


def smallest_linked(links: DataFrame, work: str) -> DataFrame:
    """``user_id`` and ``group_id``, the smallest account it is linked with, of both ends of ``links``.

    ``links`` holds distinct pairs of an account and a smaller one.  In each
    round every account hands the smallest neighbour it knows to its larger
    neighbours and then to its smaller ones, which shortens chains by a
    constant factor, until each account points at the smallest of its group.
    Only pairs are shuffled, so a group of any size is spread over the tasks.
    """
    links, n = materialize(links.toDF("a", "b"), f"{work}/links/0"), 0
    while True:
        n += 1
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("low").alias("b")).distinct()
        last, links = links, materialize(smaller, f"{work}/links/{n}")
        if links.count() == last.count() and links.subtract(last).isEmpty():
            return links.union(links.select("b", "b").distinct()).toDF("user_id", "group_id")
