"""What customers do across and within their visits: retention, abandoned carts, related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.sessions import SESSION_KEY


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Per week of first visit and later week: how many of the cohort's users were active.

    Weeks begin on Monday.  A user counts once per week; sessions without a
    user or a start are left out.
    """
    day = F.to_date("session_start")
    monday = F.date_sub(day, F.weekday(day))
    active = (sessions.where(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
              .select("user_id", monday.alias("week")).distinct())
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_week", cohort)
              .groupBy("cohort_week", F.date_diff("week", "cohort_week").alias("days"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # all users of a cohort are active in its first week
    size = F.max(F.when(F.col("days") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", size)
            .select("cohort_week", (F.col("days") / 7).cast("int").alias("weeks_later"), "cohort_users",
                    "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Sessions that filled a cart and bought nothing, with the cart's products and value.

    A product counts once, at the highest price it was put into the cart for, so
    repeated deliveries change nothing.  Sessions without an id or a user are left out.
    """
    in_cart = F.col("event_type") == F.lit("add_to_cart")
    per_product = (events.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
                   .groupBy(*SESSION_KEY, F.when(in_cart, F.col("product_id")).alias("product_id"))
                   .agg(F.max(F.when(in_cart, F.col("price"))).alias("price"),
                        F.coalesce(F.bool_or(in_cart), F.lit(False)).alias("carted"),
                        F.coalesce(F.bool_or(F.col("event_type") == F.lit("purchase")), F.lit(False)).alias("bought"),
                        F.max("event_timestamp").alias("last_event")))
    product = F.when(F.col("product_id").isNotNull(), F.struct("product_id", F.coalesce("price", F.lit(0.0)).alias("price")))
    carts = (per_product.groupBy(*SESSION_KEY)
             .agg(F.array_sort(F.collect_list(product)).alias("products"), F.bool_or("carted").alias("carted"),
                  F.bool_or("bought").alias("bought"), F.max("last_event").alias("last_event"))
             .where(F.col("carted") & ~F.col("bought")))
    # summed in the order of the products, so that every run gives the same last digit
    value = F.aggregate(F.col("products.price"), F.lit(0.0), lambda total, price: total + price)
    return carts.select(*SESSION_KEY, F.col("products.product_id").alias("cart_products"), value.alias("cart_value"),
                        "last_event")


def related_products(events: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For each product the ``n`` others viewed in the most sessions that also viewed it.

    Sessions that viewed the same set of products are counted together before
    any pair is formed: most sessions view one or two products, and scripted
    traffic repeats the same few sets.  Pairs are then added up map-side, so
    neither a busy account nor a long session has to fit into memory.
    """
    views = events.where((F.col("event_type") == F.lit("view")) & F.col("session_id").isNotNull()
                         & F.col("product_id").isNotNull())
    baskets = (views.groupBy(*SESSION_KEY).agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    pairs = (baskets.select("n", "basket", F.explode("basket").alias("product_id"))
             .select("n", "product_id", F.explode("basket").alias("related_product_id"))
             .groupBy("product_id", "related_product_id").agg(F.sum("n").alias("sessions")))
    # a product paired with itself gives the number of sessions that viewed it
    viewed = F.max(F.when(F.col("product_id") == F.col("related_product_id"), F.col("sessions"))).over(
        Window.partitionBy("product_id"))
    ranking = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_product_id")
    top = (pairs.withColumn("share", F.col("sessions") / viewed).where("product_id <> related_product_id")
           .withColumn("place", F.row_number().over(ranking)).where(F.col("place") <= n))
    names = products.select(F.col("product_id").alias("related_product_id"), F.col("product_name").alias("related_name"))
    return top.join(names, "related_product_id", "left").select(
        "product_id", "place", "related_product_id", "related_name", "sessions", "share")
