"""DuckDB statements of the jobs on corrected results, over result_docs and late_result_docs as views."""

from strata.plans.racing.reference_sql import typed_results

_KEY = "season, round, constructor_id, driver_id"
_VALUES = (
    "race_date, race_name, grid_position, completed_laps, car_number, points, final_position, final_position_text, status"
)
_BY_VALUES = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in _VALUES.split(","))
_REGULAR, _LATE = (typed_results(t, "CAST(landed_at AS TIMESTAMP) AS landed_at") for t in ("result_docs", "late_result_docs"))
_KEYED = "season IS NOT NULL AND round IS NOT NULL AND constructor_id IS NOT NULL AND driver_id IS NOT NULL"


def _newest(rows: str) -> str:
    return (
        f"SELECT * FROM ({rows}) WHERE {_KEYED} "
        f"QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY landed_at DESC, {_BY_VALUES}) = 1"
    )


RESULTS_LATE_FILE_REPLAY = _newest(f"{_REGULAR} UNION ALL {_LATE}")

RESULTS_SEASON_REWRITE = f"""
WITH before AS ({_newest(_REGULAR)}), after AS ({RESULTS_LATE_FILE_REPLAY}),
seasons AS (
  SELECT after.season, count(before.season) AS rows_before, count(*) - count(before.season) AS rows_inserted,
    count(*) FILTER (before.season IS NOT NULL AND row({', '.join('before.' + c.strip() for c in _VALUES.split(','))}, before.landed_at)
      IS DISTINCT FROM row({', '.join('after.' + c.strip() for c in _VALUES.split(','))}, after.landed_at)) AS rows_changed,
    count(*) AS rows_after, coalesce(sum(after.points::DOUBLE), 0) AS points_after
  FROM after LEFT JOIN before USING ({_KEY}) GROUP BY after.season)
SELECT *, rows_inserted + rows_changed > 0 AS rewritten FROM seasons
"""

RESULTS_VERSION_HISTORY = f"""
WITH dated AS (
  SELECT * FROM ({_REGULAR} UNION ALL {_LATE}) WHERE {_KEYED}
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, landed_at ORDER BY {_BY_VALUES}) = 1),
starts AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY landed_at) = 1
    OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER (PARTITION BY {_KEY} ORDER BY landed_at))
SELECT * EXCLUDE (landed_at), row_number() OVER (PARTITION BY {_KEY} ORDER BY landed_at)::INT AS version_no, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY {_KEY} ORDER BY landed_at) AS valid_to,
  lead(landed_at) OVER (PARTITION BY {_KEY} ORDER BY landed_at) IS NULL AS is_current
FROM starts
"""


def _standings(rows: str, state: str) -> str:
    return (
        f"SELECT season, driver_id, points AS points_{state}, rank() OVER (PARTITION BY season ORDER BY points DESC)::INT AS standing_{state} "
        f"FROM (SELECT season, driver_id, coalesce(sum(points::DOUBLE), 0) AS points FROM ({rows}) GROUP BY ALL)"
    )


STANDINGS_AFTER_CORRECTIONS = f"""
SELECT *, standing_then IS DISTINCT FROM standing_now AS standing_changed
FROM ({_standings(RESULTS_LATE_FILE_REPLAY, "now")})
LEFT JOIN ({_standings(_newest(f"SELECT * FROM ({_REGULAR} UNION ALL {_LATE}) WHERE landed_at < make_timestamp(season + 1, 1, 1, 0, 0, 0)"), "then")})
  USING (season, driver_id)
"""
