"""DuckDB statements of what the positional trip star returns, over the landed export registered as the view
``cab_export``, so a test can compare the Spark jobs with an independent engine.
"""

_EXACT = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

# Distinct trips numbered 0..n-1 in export order: times parsed, then repeats (all but export_seq) counted once.
NUMBERED_TRIPS = f"""
WITH parsed AS (
  SELECT export_seq, VendorID,
    CASE WHEN regexp_full_match(tpep_pickup_datetime, {_EXACT})
      THEN TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) END AS tpep_pickup_datetime,
    CASE WHEN regexp_full_match(tpep_dropoff_datetime, {_EXACT})
      THEN TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) END AS tpep_dropoff_datetime,
    passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag,
    dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount
  FROM cab_export),
firsts AS (
  SELECT min(export_seq) AS export_seq, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
    dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount
  FROM parsed GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY export_seq) - 1 AS BIGINT) AS trip_id, * FROM firsts
"""


def _parts(prefix: str, col: str) -> str:
    return (
        f"CAST(hour({col}) AS INTEGER) AS {prefix}_hour, CAST(day({col}) AS INTEGER) AS {prefix}_day, "
        f"CAST(month({col}) AS INTEGER) AS {prefix}_month, CAST(year({col}) AS INTEGER) AS {prefix}_year, "
        f"CAST(isodow({col}) - 1 AS INTEGER) AS {prefix}_weekday"
    )


DATETIME_DIM = f"""
SELECT trip_id AS datetime_id, tpep_pickup_datetime, {_parts('pickup', 'tpep_pickup_datetime')},
  tpep_dropoff_datetime, {_parts('dropoff', 'tpep_dropoff_datetime')}
FROM ({NUMBERED_TRIPS})
"""

PASSENGER_COUNT_DIM = f"SELECT trip_id AS passenger_count_id, passenger_count FROM ({NUMBERED_TRIPS})"

TRIP_DISTANCE_DIM = f"SELECT trip_id AS trip_distance_id, trip_distance FROM ({NUMBERED_TRIPS})"

_RATE_NAME = """
CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
  WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END
"""

_PAYMENT_NAME = """
CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
  WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
"""

RATE_CODE_DIM = f"SELECT trip_id AS rate_code_id, RatecodeID, {_RATE_NAME} AS rate_code_name FROM ({NUMBERED_TRIPS})"

PICKUP_LOCATION_DIM = f"""
SELECT trip_id AS pickup_location_id, pickup_latitude, pickup_longitude FROM ({NUMBERED_TRIPS})
"""

DROPOFF_LOCATION_DIM = f"""
SELECT trip_id AS dropoff_location_id, dropoff_latitude, dropoff_longitude FROM ({NUMBERED_TRIPS})
"""

PAYMENT_TYPE_DIM = f"""
SELECT trip_id AS payment_type_id, payment_type, {_PAYMENT_NAME} AS payment_type_name FROM ({NUMBERED_TRIPS})
"""

_AMOUNTS = "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount"

FACT_TABLE = f"""
SELECT trip_id, VendorID, trip_id AS datetime_id, trip_id AS passenger_count_id, trip_id AS trip_distance_id,
  trip_id AS rate_code_id, store_and_fwd_flag, trip_id AS pickup_location_id, trip_id AS dropoff_location_id,
  trip_id AS payment_type_id, {_AMOUNTS}
FROM ({NUMBERED_TRIPS})
"""

ANALYTICS_TABLE = f"""
SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  {_RATE_NAME} AS rate_code_name, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
  {_PAYMENT_NAME} AS payment_type_name, {_AMOUNTS}
FROM ({NUMBERED_TRIPS})
"""

TOP_PICKUP_LOCATIONS = f"""
SELECT pickup_latitude, pickup_longitude, count(*) AS pickup_location_count
FROM ({NUMBERED_TRIPS}) GROUP BY pickup_latitude, pickup_longitude
ORDER BY pickup_location_count DESC, pickup_latitude ASC NULLS LAST, pickup_longitude ASC NULLS LAST
LIMIT 10
"""

TRIPS_BY_PASSENGER_COUNT = f"""
SELECT passenger_count, count(trip_id) AS trip_count FROM ({NUMBERED_TRIPS}) GROUP BY passenger_count
ORDER BY trip_count DESC
"""

AVG_FARE_BY_HOUR = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, avg(fare_amount) AS avg_fare
FROM ({NUMBERED_TRIPS}) GROUP BY 1 ORDER BY pickup_hour ASC NULLS LAST
"""

REFERENCE_SQL = {
    "datetime_dim": DATETIME_DIM,
    "passenger_count_dim": PASSENGER_COUNT_DIM,
    "trip_distance_dim": TRIP_DISTANCE_DIM,
    "rate_code_dim": RATE_CODE_DIM,
    "pickup_location_dim": PICKUP_LOCATION_DIM,
    "dropoff_location_dim": DROPOFF_LOCATION_DIM,
    "payment_type_dim": PAYMENT_TYPE_DIM,
    "fact_table": FACT_TABLE,
    "analytics_table": ANALYTICS_TABLE,
    "top_pickup_locations": TOP_PICKUP_LOCATIONS,
    "trips_by_passenger_count": TRIPS_BY_PASSENGER_COUNT,
    "avg_fare_by_hour": AVG_FARE_BY_HOUR,
}
