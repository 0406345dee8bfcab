"""User facts: one row per user of the session facts, with a favourite product.

The totals are one aggregation of the session facts, and the favourite is a
top-1 per user over per-product view counts.  Both come out hash-partitioned
by ``user_id``, so the final left join needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.ratios import purchase_rate

USER_COLUMNS = [f.name for f in schemas.FCT_USERS.fields]


def user_product_views(events: DataFrame) -> DataFrame:
    """``user_id, product_name, view_count`` over view events; NULL is a value in either key."""
    return (events.where(F.col("event_type") == F.lit("view"))
            .groupBy("user_id", "product_name")
            .agg(F.count(F.lit(1)).alias("view_count")))


def most_viewed_product(views: DataFrame) -> DataFrame:
    """Each non-NULL user's most viewed product name and its count.

    Ties go to the smallest name by code point, and a NULL name ranks after
    every name.  Spark plans the filter on ``row_number`` as a per-partition
    group limit, so only the leading row per user crosses the window.
    """
    order = Window.partitionBy("user_id").orderBy(
        F.desc("view_count"), F.asc_nulls_last("product_name"))
    return (views.where(F.col("user_id").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") == 1)
            .select("user_id", "product_name", "view_count"))


def user_totals(sessions: DataFrame) -> DataFrame:
    """Per-user totals of the session facts, NULL user included.

    A fact row is unique per ``(session_id, user_id)``, so counting non-NULL
    session ids equals the distinct count and needs no distinct aggregation.
    """
    return (sessions.groupBy("user_id").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("viewed").cast("bigint").alias("total_view_sessions"),
        F.sum("added_to_cart").cast("bigint").alias("total_cart_sessions"),
        F.sum("purchased").cast("bigint").alias("total_purchase_sessions"),
        F.sum("session_revenue").alias("lifetime_revenue"),
        F.min("session_start").alias("first_seen"),
        F.max("session_start").alias("last_seen"),
    ).withColumn("purchase_rate", purchase_rate(F.col("total_purchase_sessions"), F.col("total_sessions"))))


def user_facts(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """The eleven-column user fact table."""
    favourites = most_viewed_product(user_product_views(events)).select(
        "user_id",
        F.col("product_name").alias("most_viewed_product"),
        F.col("view_count").alias("most_viewed_product_count"),
    )
    return user_totals(sessions).join(favourites, "user_id", "left").select(*USER_COLUMNS)
