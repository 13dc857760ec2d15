"""DuckDB statements of what the racing models and reports return, over the landed tables registered as views
under their own names (circuit_rows, race_rows, constructor_docs, driver_docs, result_docs, sprint_docs,
nationality_regions). They restate the silver rules in plain SQL, so a test can compare the Spark jobs with an
independent engine. Lineage columns are left out: they name files and clocks.
"""

# Spark's initcap: split on spaces, upper-case each word's first letter, lower-case the rest.
_TITLE = "array_to_string(list_transform(string_split({c}, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ')"

# Text to int as Spark's cast reads it: optional sign and digits only, after trimming spaces.
_INT = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"

# Text to date: yyyy-MM-dd, or a bare year meaning January 1.
_DATE = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}') THEN make_date(CAST(trim({c}, ' ') AS INTEGER), 1, 1) "
    "WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}, ' ') AS DATE) END"
)

_FLOAT = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}, ' ') AS {t}) END"


def _title(c: str) -> str:
    return _TITLE.format(c=c)


def _int(c: str) -> str:
    return _INT.format(c=c)


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _num(c: str, t: str) -> str:
    return _FLOAT.format(c=c, t=t)


def _first_per_key(source: str, keys: list[str], rest: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in rest)
    part = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join([*keys, *rest])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn "
        f"FROM ({source}) WHERE {not_null}) WHERE _rn = 1"
    )


def typed_results(table: str, extra: str = "") -> str:
    """Result rows of ``table`` typed as silver types them, with ``extra`` columns appended as given."""
    tail = f", {extra}" if extra else ""
    return (
        f"SELECT {_int('season')} AS season, {_int('round')} AS round, constructorId AS constructor_id, "
        f"driverId AS driver_id, CASE WHEN length(trim(date)) > 4 THEN {_date('date')} END AS race_date, {_title('raceName')} AS race_name, "
        f"{_int('grid')} AS grid_position, {_int('laps')} AS completed_laps, {_int('number')} AS car_number, "
        f"{_num('points', 'FLOAT')} AS points, {_int('position')} AS final_position, "
        f"positionText AS final_position_text, status{tail} FROM {table}"
    )


def _results(table: str) -> str:
    return _first_per_key(
        typed_results(table),
        ["season", "round", "constructor_id", "driver_id"],
        ["race_date", "race_name", "grid_position", "completed_laps", "car_number", "points", "final_position",
         "final_position_text", "status"],
    )


SILVER_CIRCUITS = _first_per_key(
    f"SELECT circuitId AS circuit_id, {_title('circuitName')} AS circuit_name, {_num('lat', 'DOUBLE')} AS latitude, "
    f"{_num('long', 'DOUBLE')} AS longitude, {_title('locality')} AS locality, country FROM circuit_rows",
    ["circuit_id"],
    ["circuit_name", "latitude", "longitude", "locality", "country"],
)
SILVER_RACES = _first_per_key(
    f"SELECT {_int('season')} AS season, {_int('round')} AS round, {_title('raceName')} AS race_name, "
    f"{_date('date')} AS race_date, circuitId AS circuit_id FROM race_rows",
    ["season", "round"],
    ["race_name", "race_date", "circuit_id"],
)
SILVER_CONSTRUCTORS = _first_per_key(
    f"SELECT constructorId AS constructor_id, {_title('name')} AS constructor_name, "
    f"{_title('nationality')} AS nationality FROM constructor_docs",
    ["constructor_id"],
    ["constructor_name", "nationality"],
)
_DRIVER_NAME = "concat_ws(' ', name.givenName, name.familyName)"
SILVER_DRIVERS = _first_per_key(
    f"SELECT driverId AS driver_id, "
    f"{_title(_DRIVER_NAME)} AS driver_name, "
    f"{_date('dateOfBirth')} AS date_of_birth, {_title('nationality')} AS nationality FROM driver_docs",
    ["driver_id"],
    ["driver_name", "date_of_birth", "nationality"],
)
SILVER_RESULTS = _results("result_docs")
SILVER_SPRINTS = _results("sprint_docs")

SILVER_CTE = f"""
WITH circuits AS ({SILVER_CIRCUITS}),
races AS ({SILVER_RACES}),
constructors AS ({SILVER_CONSTRUCTORS}),
drivers AS ({SILVER_DRIVERS}),
results AS ({SILVER_RESULTS}),
sprints AS ({SILVER_SPRINTS}),
sessions AS (SELECT *, 'RACE' AS session_type FROM results UNION ALL BY NAME SELECT *, 'SPRINT' AS session_type FROM sprints),
fact AS (
  SELECT * EXCLUDE (race_date, race_name), final_position = 1 AS is_win,
         final_position BETWEEN 1 AND 3 AS is_podium, points > 0 AS has_points
  FROM sessions),
dim_races AS (SELECT * EXCLUDE (circuit_id, latitude, longitude) FROM races JOIN circuits USING (circuit_id)),
dim_drivers AS (SELECT drivers.*, region AS nationality_region FROM drivers LEFT JOIN nationality_regions USING (nationality)),
dim_constructors AS (
  SELECT constructors.*, region AS nationality_region FROM constructors LEFT JOIN nationality_regions USING (nationality))
"""

DIM_RACES_REFERENCE_SQL = SILVER_CTE + "SELECT * FROM dim_races"
DIM_CONSTRUCTORS_REFERENCE_SQL = SILVER_CTE + "SELECT * FROM dim_constructors"
DIM_DRIVERS_REFERENCE_SQL = SILVER_CTE + "SELECT * FROM dim_drivers"
FACT_SESSION_RESULTS_REFERENCE_SQL = SILVER_CTE + "SELECT * FROM fact"

DRIVER_SEASON_STANDINGS_REFERENCE_SQL = SILVER_CTE + """
, per_driver AS (
  SELECT season, driver_id, coalesce(sum(CAST(points AS DOUBLE)), 0.0) AS points,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_win) AS wins,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_podium) AS podiums
  FROM fact GROUP BY season, driver_id)
SELECT season, driver_id, points, wins, podiums,
       CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS season_rank
FROM per_driver
"""

DRIVER_CAREER_SUMMARY_REFERENCE_SQL = SILVER_CTE + """
, per_driver AS (
  SELECT driver_id, min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS seasons,
         count(*) FILTER (WHERE session_type = 'RACE') AS race_entries,
         count(*) FILTER (WHERE session_type = 'SPRINT') AS sprint_entries,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_win) AS wins,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_podium) AS podiums,
         coalesce(sum(CAST(points AS DOUBLE)), 0.0) AS points
  FROM fact GROUP BY driver_id)
SELECT p.driver_id, d.driver_name, p.first_season, p.last_season, p.seasons, p.race_entries, p.sprint_entries,
       p.wins, p.podiums, p.points
FROM per_driver AS p LEFT JOIN drivers AS d ON p.driver_id = d.driver_id
"""

CONSTRUCTOR_SEASON_STANDINGS_REFERENCE_SQL = SILVER_CTE + """
, per_team AS (
  SELECT season, constructor_id, coalesce(sum(CAST(points AS DOUBLE)), 0.0) AS points,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_win) AS wins
  FROM fact GROUP BY season, constructor_id)
SELECT season, constructor_id, points, wins,
       CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS season_rank
FROM per_team
"""

PODIUMS_BY_REGION_REFERENCE_SQL = SILVER_CTE + """
SELECT d.nationality_region, count(*) AS podiums, count(DISTINCT f.driver_id) AS drivers
FROM (SELECT driver_id FROM fact WHERE session_type = 'RACE' AND is_podium) f
LEFT JOIN dim_drivers d ON f.driver_id = d.driver_id
GROUP BY d.nationality_region
"""

CIRCUIT_USAGE_REFERENCE_SQL = SILVER_CTE + """
SELECT circuit_name, locality, country, count(*) AS races, min(season) AS first_season, max(season) AS last_season
FROM dim_races GROUP BY circuit_name, locality, country
"""

POSITIONS_GAINED_REFERENCE_SQL = SILVER_CTE + """
SELECT driver_id, count(*) AS starts, avg(grid_position - final_position) AS avg_positions_gained
FROM fact
WHERE session_type = 'RACE' AND grid_position > 0 AND final_position IS NOT NULL
GROUP BY driver_id
"""

REFERENCE_SQL = {
}
