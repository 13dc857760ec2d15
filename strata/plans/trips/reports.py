"""Reports over silver trips and the trip star.

Every report aggregates the large table first (partial + final aggregation) and only then joins the small
dimension it needs, so the join sees one row per group instead of one per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.codes import PAYMENT_METHODS, decode_with_default
from strata.functions.time import calendar_names, is_weekend
from strata.operators.profile import approx_key_cardinality, null_profile
from strata.operators.star import bounded_broadcast
from strata.plans.trips.silver import TRIP_KEY, rejected_trips, with_duration

KPI_COLUMNS = [
    "trip_count",
    "total_revenue",
    "avg_trip_distance",
    "avg_trip_duration_minutes",
    "avg_fare_amount",
    "avg_tip_amount",
    "avg_tip_percentage",
]

_MEANS = {
    "avg_trip_distance": "trip_distance",
    "avg_trip_duration_minutes": "trip_duration_minutes",
    "avg_fare_amount": "fare_amount",
    "avg_tip_amount": "tip_amount",
    "avg_tip_percentage": "tip_percentage",
}


def kpi_aggregates() -> list[Column]:
    """Volume (rows), revenue (sum of total_amount) and means of distance, duration, fare, tip and tip %."""
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        *[F.avg(src).alias(name) for name, src in _MEANS.items()],
    ]


def trip_kpis(fact: DataFrame) -> DataFrame:
    """Headline metrics over the whole fact, in one row."""
    return fact.agg(*kpi_aggregates())


def payment_method() -> Column:
    """The label that the payment dimension gives to ``payment_type``; no code, no label."""
    label = decode_with_default("payment_type", PAYMENT_METHODS)
    return F.when(F.col("payment_type").isNotNull(), label).alias("payment_method")


def kpis_by_payment(fact: DataFrame) -> DataFrame:
    """Metrics per payment code with its label; codes sharing a label stay apart. Labels are put on the result's rows."""
    per_code = fact.groupBy("payment_type").agg(*kpi_aggregates())
    return per_code.select("payment_type", payment_method(), *KPI_COLUMNS)


def kpis_by_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Metrics per pickup zone (role ``pickup``) and per drop-off zone (role ``dropoff``), with zone names.

    Each trip is read once and emits one (role, zone) row per role, so the fact (and the deduplication behind
    it) is computed once rather than once per role; map-side partial aggregation folds the two rows per trip
    into at most two rows per zone and task before the shuffle.
    """
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
        )
    )
    per_role = fact.select(roles.alias("_r"), *_MEANS.values(), "total_amount").select("_r.*", "*").drop("_r")
    both = per_role.groupBy("role", "location_id").agg(*kpi_aggregates())
    names = bounded_broadcast(zones.select("location_id", "borough", "zone"))
    return both.join(names, "location_id", "left").select("role", "location_id", "borough", "zone", *KPI_COLUMNS)


def kpis_by_date(fact: DataFrame) -> DataFrame:
    """Metrics per pickup date, with its day name and weekend flag."""
    per_date = fact.groupBy(F.to_date("tpep_pickup_datetime").alias("date")).agg(*kpi_aggregates())
    day_name, _ = calendar_names(F.col("date"))
    return per_date.select("date", day_name.alias("day_name"), is_weekend("date").alias("is_weekend"), *KPI_COLUMNS)


def zone_daily_revenue_trend(fact: DataFrame, zones: DataFrame, days: int = 7) -> DataFrame:
    """Trips and revenue per pickup zone and pickup date, with the trips and revenue of the trailing ``days``
    calendar days (the date itself and the days before it that the zone saw) and the zone's names.

    Trips are aggregated per (zone, date) first, so each zone's window partition holds one row per date, not
    one per trip: a zone with a third of all trips is no larger there than any other. The trailing frame is a
    range over day numbers, so missing dates count as zero rather than shifting the frame.
    """
    per_day = fact.groupBy(
        F.col("PULocationID").alias("location_id"), F.to_date("tpep_pickup_datetime").alias("date")
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"))
    trailing = Window.partitionBy("location_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    trend = per_day.select(
        "*",
        F.sum("trip_count").over(trailing).alias("trailing_trip_count"),
        F.sum("total_revenue").over(trailing).alias("trailing_revenue"),
    )
    names = bounded_broadcast(zones.select("location_id", "borough", "zone"))
    return trend.join(names, "location_id", "left").select(
        "location_id", "borough", "zone", "date", "trip_count", "total_revenue", "trailing_trip_count",
        "trailing_revenue",
    )


DURATION_PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000


def trip_duration_percentiles(
    silver: DataFrame, percentiles: tuple[float, ...] = DURATION_PERCENTILES, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Trips and duration quantiles (``p50_duration_minutes`` and so on) per pickup borough and pickup hour.

    Quantiles come from Spark's mergeable quantile sketch: each task summarises its rows and only the summaries
    are shuffled, so a borough holding a third of all trips never gathers its durations in one task. Each value
    is an observed duration whose rank is within ``n / accuracy`` of the exact quantile's rank in its group.
    """
    names = [f"p{round(p * 100):d}_duration_minutes" for p in percentiles]
    sketch = F.percentile_approx("trip_duration_minutes", list(percentiles), accuracy)
    per_group = silver.groupBy("pickup_borough", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"), sketch.alias("q")
    )
    return per_group.select(
        "pickup_borough", "pickup_hour", "trip_count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def tip_percentage_by_payment_hour(fact: DataFrame) -> DataFrame:
    """Trip count and mean tip percentage per payment method label and pickup hour.

    Aggregated per (code, hour) first; codes that share a label are then merged by summing counts and sums,
    which gives the same mean as averaging the trips directly.
    """
    per_code = fact.groupBy("payment_type", F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tip_percentage").alias("tip_sum"),
        F.count("tip_percentage").alias("tip_n"),
    )
    return per_code.groupBy(payment_method(), "pickup_hour").agg(
        F.sum("n").alias("trip_count"),
        (F.sum("tip_sum") / F.sum("tip_n")).alias("avg_tip_percentage"),
    )


def vendor_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean total per vendor and source period."""
    return fact.groupBy("VendorID", "year", "month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Volume, revenue and mean duration per (pickup zone, drop-off zone); a pair and its reverse differ."""
    return fact.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def trip_id_repeats(fact: DataFrame) -> DataFrame:
    """Hash trip ids found in two or more fact rows, with their row counts."""
    counts = fact.groupBy("trip_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def partition_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per pickup year and month (the event-month partitions)."""
    return silver.groupBy("pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("row_count"))


def hourly_demand_by_borough(silver: DataFrame) -> DataFrame:
    """Trips per pickup date, hour and pickup borough; unmatched zones form a NULL-borough group."""
    return silver.groupBy("pickup_date", "pickup_hour", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def airport_trip_share(published: DataFrame) -> DataFrame:
    """Per source period: trips, trips starting or ending in an ``Airport`` service zone, and their share."""
    airport = (F.col("pickup_service_zone") == "Airport") | (F.col("dropoff_service_zone") == "Airport")
    counts = published.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.coalesce(airport, F.lit(False))).alias("airport_trips"),
    )
    return counts.withColumn("airport_share", F.col("airport_trips") / F.col("trip_count"))


def out_of_period_trips(published: DataFrame) -> DataFrame:
    """Per source period: trips, trips picked up outside the file's month, and the pickup range."""
    pickup = F.col("tpep_pickup_datetime")
    outside = (F.year(pickup) != F.col("year")) | (F.month(pickup) != F.col("month"))
    return published.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(outside).alias("out_of_period"),
        F.min(pickup).alias("earliest_pickup"),
        F.max(pickup).alias("latest_pickup"),
    )


def trip_bronze_profile(raw: DataFrame) -> DataFrame:
    """Profile of raw trips: shape, exact repeats, distinct trip keys and the duration range before filtering.

    One aggregate collapses exact repeats (keeping their multiplicity), and a second pass over the deduplicated
    rows yields every figure, so raw rows shuffle once.
    """
    columns = len(raw.columns)
    copies = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    d = with_duration(copies)
    return d.agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.lit(columns).alias("column_count"),
        F.count_distinct(*[F.col(c) for c in TRIP_KEY]).alias("distinct_trip_keys"),
        F.count(F.lit(1)).alias("rows_after_dedupe"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates_removed"),
        F.min("trip_duration_minutes").alias("min_duration_minutes"),
        F.max("trip_duration_minutes").alias("max_duration_minutes"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULL count of every raw column, in one row."""
    return null_profile(raw)


def approx_trip_key_cardinality(raw: DataFrame) -> DataFrame:
    """Exact row count and an approximate count of distinct trip keys (within about 1% typically)."""
    out = approx_key_cardinality(raw, TRIP_KEY, rsd=0.01)
    return out.select("row_count", F.col("approx_distinct_keys").alias("approx_distinct_trip_keys"))


def rejected_trip_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


__all__ = [
    "airport_trip_share",
    "approx_trip_key_cardinality",
    "hourly_demand_by_borough",
    "kpis_by_date",
    "kpis_by_payment",
    "kpis_by_zone",
    "out_of_period_trips",
    "partition_counts",
    "raw_null_profile",
    "rejected_trip_counts",
    "rejected_trips",
    "tip_percentage_by_payment_hour",
    "trip_bronze_profile",
    "trip_id_repeats",
    "trip_kpis",
    "vendor_monthly_revenue",
    "zone_pair_flows",
]
