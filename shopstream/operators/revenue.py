"""Which product moved a day's revenue, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.backends import complete
from shopstream.functions.text import prompt_with_facts


def _changes(daily: DataFrame, *keys: str) -> DataFrame:
    """``revenue`` of each day and the ``change`` since the day before, also for a day after sales ended."""
    day_after = daily.withColumn("sales_date", F.date_add("sales_date", 1))
    both = daily.withColumn("before", F.lit(0.0)).unionByName(
        day_after.withColumn("before", F.col("revenue")).withColumn("revenue", F.lit(0.0)))
    change = F.round(F.sum("revenue") - F.sum("before"), 2)
    return both.groupBy("sales_date", *keys).agg(F.sum("revenue").alias("revenue"), change.alias("change"))


def revenue_changes(events: DataFrame, products: DataFrame) -> DataFrame:
    """Each day whose revenue differs from the day before, with the product that changed most in that direction.

    Repeated deliveries count each time, a day without sales has revenue 0, and
    purchases without a product id count as one product.
    """
    sold = (events.where((F.col("event_type") == "purchase") & F.col("price").isNotNull()
                         & F.col("event_timestamp").isNotNull())
            .groupBy(F.to_date("event_timestamp").alias("sales_date"), "product_id").agg(F.sum("price").alias("revenue")))
    per_day = sold.groupBy("sales_date").agg(F.round(F.sum("revenue"), 2).alias("revenue"))
    first, last = (per_day.select(end("sales_date")).scalar() for end in (F.min, F.max))
    days = (_changes(per_day).where((F.col("change") != 0) & (F.col("sales_date") > first) & (F.col("sales_date") <= last))
            .withColumnRenamed("change", "revenue_change"))
    own = _changes(sold.withColumn("revenue", F.round("revenue", 2)), "product_id").drop("revenue")

    # the largest change in the day's direction comes first, then the smallest id, NULL last
    against: Column = -F.signum("revenue_change") * F.col("change")
    rank = F.struct(against.alias("against"), F.col("product_id").isNull().alias("unknown"), "product_id", "change")
    main = own.join(days, "sales_date").groupBy("sales_date", "revenue", "revenue_change").agg(F.min(rank).alias("main"))
    return (main.select("sales_date", "revenue", "revenue_change", "main.product_id", F.col("main.change").alias("product_change"))
            .join(products.select("product_id", "product_name"), "product_id", "left")
            .select("sales_date", "revenue", "revenue_change", "product_id", "product_name", "product_change"))


def explain_revenue_changes(changes: DataFrame, backend) -> DataFrame:
    """``changes`` with ``explanation``, the backend's sentence on the likely reason."""
    prompt = prompt_with_facts("Our shop's revenue changed from one day to the next, and one product accounts for most of it. "
                               "What is the likely reason? Answer in one short sentence.",
                               **{c: F.col(c) for c in changes.columns})
    explained = complete(changes.withColumn("prompt", prompt), "prompt", backend, reply_col="explanation")
    return explained.select(*changes.columns, F.coalesce("explanation", F.lit("")).alias("explanation"))
