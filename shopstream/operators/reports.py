"""Dashboard figures and rankings over the session, user and event tables.

Global figures are single aggregations (partial per task, one tiny final
merge); rankings are ``orderBy(...).limit(n)``, which Spark runs as a
per-task top-n followed by one small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.ratios import cart_to_purchase_pct
from shopstream.functions.timeutil import naive_utc, ntz_micros


def kpi_summary(sessions: DataFrame) -> DataFrame:
    """One row of headline figures; with no sessions every value is 0."""
    agg = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.coalesce(F.sum("viewed"), F.lit(0)).cast("bigint").alias("total_viewed"),
        F.coalesce(F.sum("added_to_cart"), F.lit(0)).cast("bigint").alias("total_cart"),
        F.coalesce(F.sum("purchased"), F.lit(0)).cast("bigint").alias("total_purchased"),
        F.coalesce(F.sum("session_revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
    )
    return agg.withColumn("cart_to_purchase_pct",
                          cart_to_purchase_pct(F.col("total_purchased"), F.col("total_cart")))


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """Three rows ``stage_order, stage, sessions, pct_of_first`` for view, cart and purchase."""
    totals = sessions.agg(
        F.coalesce(F.sum("viewed"), F.lit(0)).cast("bigint").alias("v"),
        F.coalesce(F.sum("added_to_cart"), F.lit(0)).cast("bigint").alias("c"),
        F.coalesce(F.sum("purchased"), F.lit(0)).cast("bigint").alias("p"),
    )
    stages = totals.select(
        F.col("v"),
        F.inline(F.array(
            F.struct(F.lit(1).alias("stage_order"), F.lit("Viewed").alias("stage"), F.col("v").alias("sessions")),
            F.struct(F.lit(2).alias("stage_order"), F.lit("Added to Cart").alias("stage"),
                     F.col("c").alias("sessions")),
            F.struct(F.lit(3).alias("stage_order"), F.lit("Purchased").alias("stage"),
                     F.col("p").alias("sessions")),
        )),
    )
    return stages.select(
        "stage_order", "stage", "sessions",
        F.try_divide(F.col("sessions") * F.lit(100.0), F.nullif(F.col("v"), F.lit(0))).alias("pct_of_first"),
    )


def daily_kpi(sessions: DataFrame) -> DataFrame:
    """The headline figures per calendar date of session start (NULL start: NULL date)."""
    daily = sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed").cast("bigint").alias("viewed_sessions"),
        F.sum("added_to_cart").cast("bigint").alias("cart_sessions"),
        F.sum("purchased").cast("bigint").alias("purchase_sessions"),
        F.sum("session_revenue").cast("double").alias("revenue"),
    )
    return daily.withColumn("cart_to_purchase_pct",
                            cart_to_purchase_pct(F.col("purchase_sessions"), F.col("cart_sessions")))


def recent_sessions(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest-starting sessions, all columns; NULL starts last."""
    return sessions.orderBy(F.desc_nulls_last("session_start"), F.asc_nulls_first("session_id"),
                            F.asc_nulls_first("user_id")).limit(n)


def top_users(users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most sessions, all user facts."""
    return users.orderBy(F.desc("total_sessions"), F.asc_nulls_last("user_id")).limit(n)


def top_customers_by_revenue(users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the highest lifetime revenue."""
    return (users.orderBy(F.desc_nulls_last("lifetime_revenue"), F.asc_nulls_last("user_id")).limit(n)
            .select("user_id", "lifetime_revenue", "total_sessions", "total_purchase_sessions"))


def _product_counts(events: DataFrame) -> DataFrame:
    et = F.col("event_type")
    return events.groupBy("product_id").agg(
        F.count_if(et == F.lit("view")).alias("views"),
        F.count_if(et == F.lit("add_to_cart")).alias("carts"),
        F.count_if(et == F.lit("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(et == F.lit("purchase"), F.col("price"))), F.lit(0.0)).alias("revenue"),
    )


def product_performance(events: DataFrame, products: DataFrame) -> DataFrame:
    """Views, carts, purchases and revenue per product id, with the catalog name and price.

    The counts are aggregated first, so the catalog join sees one row per
    product id; Spark broadcasts the catalog when its measured size is under
    the broadcast threshold and shuffles it otherwise.
    """
    catalog = products.select("product_id", F.col("product_name").alias("catalog_name"),
                              F.col("price").alias("catalog_price"))
    return (_product_counts(events).join(catalog, "product_id", "left")
            .select("product_id", "catalog_name", "catalog_price", "views", "carts", "purchases", "revenue"))


def top_products(events: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, named from the catalog."""
    catalog = products.select("product_id", "product_name")
    ranked = (_product_counts(events.where(F.col("product_id").isNotNull()))
              .orderBy(F.desc("revenue"), F.desc("purchases"), F.asc("product_id")).limit(n))
    return (ranked.join(catalog, "product_id", "left")
            .orderBy(F.desc("revenue"), F.desc("purchases"), F.asc("product_id"))
            .select("product_id", "product_name", "views", "carts", "purchases", "revenue"))


def session_duration_quantiles(sessions: DataFrame, percentiles=(0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Median and tail durations from one mergeable quantile sketch per task."""
    qs = sessions.where(F.col("session_duration_seconds").isNotNull()).agg(
        F.percentile_approx("session_duration_seconds", list(percentiles), accuracy).alias("q"))
    return qs.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
        F.col("q").cast("array<bigint>").alias("duration_seconds"))))


def lateness_quantiles(staged_with_arrival: DataFrame, percentiles=(0.5, 0.9, 0.99, 0.999),
                       accuracy: int = 100000) -> DataFrame:
    """Quantiles of arrival time minus event time, in fractional seconds.

    Input: staged events with ``loaded_at`` (arrival as naive UTC).
    """
    lateness = (ntz_micros(F.col("loaded_at")) - ntz_micros(F.col("event_timestamp"))) / F.lit(1_000_000.0)
    qs = (staged_with_arrival.where(F.col("event_timestamp").isNotNull())
          .agg(F.percentile_approx(lateness, list(percentiles), accuracy).alias("q")))
    return qs.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
        F.col("q").alias("lateness_seconds"))))


def _distinct_users(rsd: float | None):
    """Exact distinct users, or a HyperLogLog++ estimate with relative error ``rsd``.

    The exact count plans as two aggregations (distinct pairs, then counts),
    which shuffles each distinct pair once; the sketch keeps a fixed-size
    buffer per group instead, at the price of small errors on small groups.
    """
    return F.count_distinct("user_id") if rsd is None else F.approx_count_distinct("user_id", rsd)


def approx_daily_active_users(events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct users per event date (exact by default, or sketched with ``rsd``)."""
    return (events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy(F.to_date("event_timestamp").alias("event_date"))
            .agg(_distinct_users(rsd).alias("active_users")))


def approx_product_reach(events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct viewers per product id (exact by default, or sketched with ``rsd``)."""
    return (events.where((F.col("event_type") == F.lit("view")) & F.col("product_id").isNotNull()
                         & F.col("user_id").isNotNull())
            .groupBy("product_id")
            .agg(_distinct_users(rsd).alias("viewers")))


def daily_event_volume(staged_with_arrival: DataFrame) -> DataFrame:
    """Events and distinct users per arrival date (UTC) and staged event type."""
    return (staged_with_arrival
            .groupBy(F.to_date("loaded_at").alias("arrival_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def price_drift(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id with a catalog price: priced events, events off the catalog price, largest gap.

    Client-side prices that differ from the catalog point at stale apps or
    tampered requests; ``max_abs_difference`` sizes the worst case.
    """
    catalog = products.where(F.col("price").isNotNull()).select(
        "product_id", F.col("price").alias("catalog_price"))
    priced = (events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
              .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n")))
    joined = priced.join(catalog, "product_id", "inner")
    gap = F.abs(F.col("price") - F.col("catalog_price"))
    return (joined.groupBy("product_id", "catalog_price")
            .agg(F.sum("n").alias("priced_events"),
                 F.coalesce(F.sum(F.when(gap > F.lit(1e-9), F.col("n"))), F.lit(0)).alias("off_catalog_events"),
                 F.max(gap).alias("max_abs_difference")))


def busiest_user_share(events: DataFrame) -> DataFrame:
    """Per event date: the user with the most staged events and that user's share of the day's events.

    One account holding a large share of a day's traffic is the signature
    of a bot; ties go to the smallest user id.  Events without a user count
    for their day only.
    """
    per_user = (events.where(F.col("event_timestamp").isNotNull())
                .groupBy(F.to_date("event_timestamp").alias("event_date"), "user_id")
                .agg(F.count(F.lit(1)).alias("user_events")))
    most = F.min(F.when(F.col("user_id").isNotNull(), F.struct((-F.col("user_events")).alias("neg"), "user_id")))
    per_day = per_user.groupBy("event_date").agg(F.sum("user_events").alias("day_events"), most.alias("top"))
    return per_day.where("top IS NOT NULL").select(
        "event_date", F.col("top.user_id").alias("user_id"), (-F.col("top.neg")).alias("user_events"), "day_events",
        ((-F.col("top.neg")) / F.col("day_events")).alias("share"))
