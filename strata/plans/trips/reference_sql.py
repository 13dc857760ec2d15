"""DuckDB statements of what the trip lakehouse tables and reports return, over the landed tables registered as
views under their own names (cab_trips, cab_zones). They restate the silver, fact and dimension rules in plain SQL,
so a test can compare the Spark jobs with an independent engine.
"""

# Zone lookup: one row per LocationID, the first by Borough, Zone, service_zone ascending, NULLs last.
ZONE_LOOKUP = """
SELECT LocationID, Borough, Zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY LocationID
    ORDER BY Borough ASC NULLS LAST, Zone ASC NULLS LAST, service_zone ASC NULLS LAST) AS _rn
  FROM cab_zones WHERE LocationID IS NOT NULL)
WHERE _rn = 1
"""

# Silver trips with their source period: exact repeats removed, validity filter, calendar parts, zones, fees.
SILVER_WITH_PERIOD = f"""
WITH dedup AS (SELECT DISTINCT * FROM cab_trips),
timed AS (
  SELECT *, (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
             - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0 AS trip_duration_minutes
  FROM dedup),
zl AS ({ZONE_LOOKUP})
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
  CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(day(t.tpep_pickup_datetime) AS INTEGER) AS pickup_day,
  CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(t.tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
  dayofweek(t.tpep_pickup_datetime) IN (0, 6) AS is_weekend,
  t.passenger_count, t.trip_distance, t.trip_duration_minutes, t.RatecodeID, t.store_and_fwd_flag,
  t.PULocationID, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
  t.DOLocationID, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
  t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge,
  t.total_amount, t.congestion_surcharge, t.Airport_fee, t.cbd_congestion_fee,
  0.0 + coalesce(t.congestion_surcharge, 0.0) + coalesce(t.Airport_fee, 0.0)
      + coalesce(t.cbd_congestion_fee, 0.0) AS total_special_fees,
  CASE WHEN t.fare_amount > 0 THEN t.tip_amount / t.fare_amount * 100.0 ELSE 0.0 END AS tip_percentage,
  CAST(nullif(regexp_extract(t.source_file, '([0-9]{{4}})-([0-9]{{2}})', 1), '') AS INTEGER) AS year,
  CAST(nullif(regexp_extract(t.source_file, '([0-9]{{4}})-([0-9]{{2}})', 2), '') AS INTEGER) AS month
FROM timed t
LEFT JOIN zl pz ON t.PULocationID = pz.LocationID
LEFT JOIN zl dz ON t.DOLocationID = dz.LocationID
WHERE t.trip_distance >= 0 AND t.total_amount >= 0
  AND t.trip_duration_minutes >= 0 AND t.trip_duration_minutes <= 1440
"""

SILVER_TRIPS = f"""
SELECT * EXCLUDE (year, month) FROM ({SILVER_WITH_PERIOD})
"""

# Text of a hashed column: doubles in shortest round-trip form, timestamps without a zero fraction.
_HASH_TEXT = """
lower(sha256(concat_ws('||',
  coalesce(CAST(VendorID AS VARCHAR), ''),
  coalesce(CAST(tpep_pickup_datetime AS VARCHAR), ''),
  coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), ''),
  coalesce(CAST(PULocationID AS VARCHAR), ''),
  coalesce(CAST(DOLocationID AS VARCHAR), ''),
  coalesce(CAST(total_amount AS VARCHAR), ''))))
"""

FACT_TAXI_TRIPS = f"""
SELECT {_HASH_TEXT} AS trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  payment_type, RatecodeID, VendorID, passenger_count, trip_distance, trip_duration_minutes,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, Airport_fee, cbd_congestion_fee, total_special_fees, tip_percentage, year, month
FROM ({SILVER_WITH_PERIOD})
"""

DIM_DATE = f"""
SELECT pickup_date AS date, CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
  CAST(day(pickup_date) AS INTEGER) AS day, CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week,
  dayname(pickup_date) AS day_name, monthname(pickup_date) AS month_name,
  dayofweek(pickup_date) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT pickup_date FROM ({SILVER_TRIPS}) WHERE pickup_date IS NOT NULL)
"""

DIM_ZONE = f"""
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM ({ZONE_LOOKUP})
"""

# Label from the payment dimension; a NULL code has no dimension row, so its label is NULL.
_PAYMENT_LABEL = """
CASE WHEN payment_type IS NULL THEN NULL ELSE CASE payment_type
  WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
  WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END END
"""

DIM_PAYMENT = f"""
SELECT payment_type, {_PAYMENT_LABEL} AS payment_method
FROM (SELECT DISTINCT payment_type FROM ({SILVER_TRIPS}) WHERE payment_type IS NOT NULL)
"""

DIM_RATE_CODE = f"""
SELECT RatecodeID,
  CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
    WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE 'Other' END
    AS rate_code_description
FROM (SELECT DISTINCT RatecodeID FROM ({SILVER_TRIPS}) WHERE RatecodeID IS NOT NULL)
"""

_KPIS = """
count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance,
avg(trip_duration_minutes) AS avg_trip_duration_minutes, avg(fare_amount) AS avg_fare_amount,
avg(tip_amount) AS avg_tip_amount, avg(tip_percentage) AS avg_tip_percentage
"""

TRIP_KPIS = f"SELECT {_KPIS} FROM ({FACT_TAXI_TRIPS})"

KPIS_BY_PAYMENT = f"""
SELECT payment_type, {_PAYMENT_LABEL} AS payment_method, {_KPIS} FROM ({FACT_TAXI_TRIPS}) GROUP BY payment_type
"""

KPIS_BY_ZONE = f"""
WITH f AS ({FACT_TAXI_TRIPS}), z AS ({DIM_ZONE}),
g AS (
  SELECT 'pickup' AS role, PULocationID AS location_id, {_KPIS} FROM f GROUP BY PULocationID
  UNION ALL
  SELECT 'dropoff' AS role, DOLocationID AS location_id, {_KPIS} FROM f GROUP BY DOLocationID)
SELECT g.role, g.location_id, z.borough, z.zone, g.trip_count, g.total_revenue, g.avg_trip_distance,
  g.avg_trip_duration_minutes, g.avg_fare_amount, g.avg_tip_amount, g.avg_tip_percentage
FROM g LEFT JOIN z ON g.location_id = z.location_id
"""

KPIS_BY_DATE = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, dayname(CAST(tpep_pickup_datetime AS DATE)) AS day_name,
  dayofweek(CAST(tpep_pickup_datetime AS DATE)) IN (0, 6) AS is_weekend, {_KPIS}
FROM ({FACT_TAXI_TRIPS}) GROUP BY 1, 2, 3
"""

ZONE_DAILY_REVENUE_TREND = f"""
WITH f AS ({FACT_TAXI_TRIPS}), z AS ({DIM_ZONE}),
d AS (
  SELECT PULocationID AS location_id, CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trip_count,
    sum(total_amount) AS total_revenue
  FROM f GROUP BY 1, 2)
SELECT d.location_id, z.borough, z.zone, d.date, d.trip_count, d.total_revenue,
  sum(d.trip_count) OVER w AS trailing_trip_count, sum(d.total_revenue) OVER w AS trailing_revenue
FROM d LEFT JOIN z ON d.location_id = z.location_id
WINDOW w AS (PARTITION BY d.location_id ORDER BY d.date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TIP_PERCENTAGE_BY_PAYMENT_HOUR = f"""
SELECT {_PAYMENT_LABEL} AS payment_method, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  count(*) AS trip_count, avg(tip_percentage) AS avg_tip_percentage
FROM ({FACT_TAXI_TRIPS}) GROUP BY 1, 2
"""

VENDOR_MONTHLY_REVENUE = f"""
SELECT VendorID, year, month, count(*) AS trip_count, sum(total_amount) AS total_revenue,
  avg(total_amount) AS avg_total_amount
FROM ({FACT_TAXI_TRIPS}) GROUP BY VendorID, year, month
"""

ZONE_PAIR_FLOWS = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue,
  avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM ({FACT_TAXI_TRIPS}) GROUP BY PULocationID, DOLocationID
"""

TRIP_ID_REPEATS = f"""
SELECT trip_id, count(*) AS row_count FROM ({FACT_TAXI_TRIPS}) GROUP BY trip_id HAVING count(*) > 1
"""

PARTITION_COUNTS = f"""
SELECT pickup_year, pickup_month, count(*) AS row_count FROM ({SILVER_TRIPS}) GROUP BY pickup_year, pickup_month
"""

HOURLY_DEMAND_BY_BOROUGH = f"""
SELECT pickup_date, pickup_hour, pickup_borough, count(*) AS trip_count
FROM ({SILVER_TRIPS}) GROUP BY pickup_date, pickup_hour, pickup_borough
"""

AIRPORT_TRIP_SHARE = f"""
SELECT year, month, count(*) AS trip_count,
  count(*) FILTER (WHERE pickup_service_zone = 'Airport' OR dropoff_service_zone = 'Airport') AS airport_trips,
  (count(*) FILTER (WHERE pickup_service_zone = 'Airport' OR dropoff_service_zone = 'Airport')) / count(*)
    AS airport_share
FROM ({SILVER_WITH_PERIOD}) GROUP BY year, month
"""

OUT_OF_PERIOD_TRIPS = f"""
SELECT year, month, count(*) AS trip_count,
  count(*) FILTER (WHERE year(tpep_pickup_datetime) <> year OR month(tpep_pickup_datetime) <> month)
    AS out_of_period,
  min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM ({SILVER_WITH_PERIOD}) GROUP BY year, month
"""

_DURATION = """(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
  - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0"""

_TRIP_KEY = "tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID"

TRIP_BRONZE_PROFILE = f"""
WITH d AS (SELECT DISTINCT * FROM cab_trips)
SELECT (SELECT count(*) FROM cab_trips) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE cab_trips)) AS INTEGER) AS column_count,
  (SELECT count(*) FROM (SELECT DISTINCT {_TRIP_KEY} FROM cab_trips
     WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
       AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)) AS distinct_trip_keys,
  count(*) AS rows_after_dedupe,
  (SELECT count(*) FROM cab_trips) - count(*) AS duplicates_removed,
  min({_DURATION}) AS min_duration_minutes, max({_DURATION}) AS max_duration_minutes,
  avg({_DURATION}) AS avg_duration_minutes
FROM d
"""

_RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee", "source_file",
]

NULL_PROFILE = "SELECT " + ", ".join(f"count(*) - count({c}) AS {c}" for c in _RAW_COLUMNS) + " FROM cab_trips"

INVALID_TRIP_QUARANTINE = f"""
WITH d AS (SELECT *, {_DURATION} AS dur FROM (SELECT DISTINCT * FROM cab_trips)),
r AS (
  SELECT CASE
    WHEN trip_distance IS NULL OR total_amount IS NULL OR dur IS NULL THEN 'null_value'
    WHEN trip_distance < 0 THEN 'negative_distance'
    WHEN total_amount < 0 THEN 'negative_total'
    WHEN dur < 0 OR dur > 1440 THEN 'duration_out_of_range' END AS reason
  FROM d)
SELECT reason, count(*) AS rejected_rows FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

REFERENCE_SQL = {
    "trip_silver_build": SILVER_TRIPS,
    "fact_taxi_trips": FACT_TAXI_TRIPS,
    "dim_date": DIM_DATE,
    "dim_zone": DIM_ZONE,
    "dim_payment": DIM_PAYMENT,
    "dim_rate_code": DIM_RATE_CODE,
    "trip_kpis": TRIP_KPIS,
    "kpis_by_payment": KPIS_BY_PAYMENT,
    "kpis_by_zone": KPIS_BY_ZONE,
    "kpis_by_date": KPIS_BY_DATE,
    "tip_percentage_by_payment_hour": TIP_PERCENTAGE_BY_PAYMENT_HOUR,
    "zone_daily_revenue_trend": ZONE_DAILY_REVENUE_TREND,
    "vendor_monthly_revenue": VENDOR_MONTHLY_REVENUE,
    "zone_pair_flows": ZONE_PAIR_FLOWS,
    "trip_id_repeats": TRIP_ID_REPEATS,
    "partition_counts": PARTITION_COUNTS,
    "hourly_demand_by_borough": HOURLY_DEMAND_BY_BOROUGH,
    "airport_trip_share": AIRPORT_TRIP_SHARE,
    "out_of_period_trips": OUT_OF_PERIOD_TRIPS,
    "trip_bronze_profile": TRIP_BRONZE_PROFILE,
    "null_profile": NULL_PROFILE,
    "invalid_trip_quarantine": INVALID_TRIP_QUARANTINE,
}
