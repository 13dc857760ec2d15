"""Racing reports over the gold tables, and the run-log report.

Every report is a partial + final aggregate on its group key; standings rank within a season, so the rank window
is partitioned by season over already-aggregated rows (one per driver or constructor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.clean import first_by
from strata.operators.star import join_lookup

RACE = "RACE"


def _points() -> F.Column:
    return F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points")


def _rank_in_season() -> F.Column:
    return F.rank().over(Window.partitionBy("season").orderBy(F.col("points").desc())).cast("int")


def driver_season_standings(fact: DataFrame) -> DataFrame:
    """Per season and driver: points over races and sprints, race wins and podiums, and the season rank
    (equal points share a rank)."""
    race = F.col("session_type") == RACE
    per_driver = fact.groupBy("season", "driver_id").agg(
        _points(),
        F.count_if(race & F.col("is_win")).alias("wins"),
        F.count_if(race & F.col("is_podium")).alias("podiums"),
    )
    return per_driver.withColumn("season_rank", _rank_in_season())


def championship_progression(fact: DataFrame) -> DataFrame:
    """Per season and round, each driver's points so far and standing (equal points share one).

    A driver appears from their first round of the season on, and keeps the total in rounds they miss.
    """
    scored = fact.groupBy("season", "round", "driver_id").agg(_points())
    rounds = scored.select("season", "round").distinct()
    entered = scored.groupBy("season", "driver_id").agg(F.min("round").alias("first_round"))
    places = entered.join(rounds, "season").where("round >= first_round").drop("first_round")
    so_far = Window.partitionBy("season", "driver_id").orderBy("round")
    after_round = Window.partitionBy("season", "round").orderBy(F.col("points_to_date").desc())
    totals = places.join(scored, ["season", "round", "driver_id"], "left").withColumn(
        "points_to_date", F.sum(F.coalesce("points", F.lit(0.0))).over(so_far)
    )
    return totals.select(
        "season", "round", "driver_id", "points_to_date", F.rank().over(after_round).cast("int").alias("standing")
    )


def constructor_season_standings(fact: DataFrame) -> DataFrame:
    """Per season and constructor: points of all its drivers over races and sprints, race wins, season rank."""
    race = F.col("session_type") == RACE
    per_team = fact.groupBy("season", "constructor_id").agg(_points(), F.count_if(race & F.col("is_win")).alias("wins"))
    return per_team.withColumn("season_rank", _rank_in_season())


def driver_career_summary(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver over every season: first and last season, seasons raced, race and sprint entries, race wins
    and podiums, and points over races and sprints, with the driver's name.

    Aggregated per (driver, season) first and then per driver, so no distinct-count expansion is needed and a
    driver with many entries meets only partial aggregates. The silver driver table has one row per driver id,
    so the name join keeps one row per driver; it is broadcast only when its size is proven small.
    """
    race = F.col("session_type") == RACE
    per_season = fact.groupBy("driver_id", "season").agg(
        F.count_if(race).alias("race_entries"),
        F.count_if(~race).alias("sprint_entries"),
        F.count_if(race & F.col("is_win")).alias("wins"),
        F.count_if(race & F.col("is_podium")).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
    )
    per_driver = per_season.groupBy("driver_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"),
        *[F.sum(c).alias(c) for c in ("race_entries", "sprint_entries", "wins", "podiums")],
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
    )
    names = drivers.select("driver_id", "driver_name")
    return join_lookup(per_driver, names, "driver_id", "left").select(
        "driver_id", "driver_name", "first_season", "last_season", "seasons", "race_entries", "sprint_entries",
        "wins", "podiums", "points",
    )


def podiums_by_region(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Race podium rows per driver nationality region (NULL for unlisted nationalities or unknown drivers);
    a driver whose nationality has two regions counts in both. The driver dimension is broadcast only when
    its size is proven small."""
    podiums = fact.filter((F.col("session_type") == RACE) & F.col("is_podium")).select("driver_id")
    regions = dim_drivers.select("driver_id", "nationality_region")
    joined = join_lookup(podiums, regions, "driver_id", "left")
    return joined.groupBy("nationality_region").agg(
        F.count(F.lit(1)).alias("podiums"), F.count_distinct("driver_id").alias("drivers")
    )


def circuit_usage(dim_races: DataFrame) -> DataFrame:
    """Races hosted and first and last season per (circuit_name, locality, country)."""
    return dim_races.groupBy("circuit_name", "locality", "country").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def positions_gained(fact: DataFrame) -> DataFrame:
    """Per driver, race starts from a grid slot with a classified finish and the mean places gained."""
    starts = fact.filter(
        (F.col("session_type") == RACE) & (F.col("grid_position") > 0) & F.col("final_position").isNotNull()
    )
    return starts.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(F.col("grid_position") - F.col("final_position")).alias("avg_positions_gained"),
    )


def run_log_report(log: DataFrame) -> DataFrame:
    """Per entity and layer across all refreshes: runs and failures, then the latest run's batch, status, rows
    and duration in seconds (latest by end time)."""
    timed = log.withColumn(
        "duration_sec", (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)
    )
    latest = first_by(
        timed.select("entity", "layer", "end_ts", "start_ts", "batch_id", "status", "rows_written", "duration_sec"),
        ["entity", "layer"],
        order_by=["end_ts", "start_ts", "batch_id"],
        descending=True,
    )
    totals = log.groupBy("entity", "layer").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failures")
    )
    return totals.join(latest, ["entity", "layer"]).select(
        "entity",
        "layer",
        "runs",
        "failures",
        F.col("batch_id").alias("latest_batch_id"),
        F.col("status").alias("latest_status"),
        F.col("rows_written").alias("latest_rows_written"),
        F.col("duration_sec").alias("latest_duration_sec"),
        F.col("end_ts").alias("latest_end_ts"),
    )


def compared_standings(known: DataFrame) -> DataFrame:
    """Points and standings of each season's drivers in two states of the results, told apart by ``state``: ``then`` and
    ``now``. Drivers with equal points share a standing. One that only the present state knows has no earlier standing."""
    points = known.groupBy("season", "driver_id", "state").agg(_points())
    ranked = points.withColumn("standing", F.rank().over(Window.partitionBy("season", "state").orderBy(F.desc("points"))))
    picked = [
        F.max(F.when(F.col("state") == state, F.col(c))).alias(f"{c}_{state}") for state in ("then", "now") for c in ("points", "standing")
    ]
    return ranked.groupBy("season", "driver_id").agg(*picked).withColumn(
        "standing_changed", ~F.col("standing_then").eqNullSafe(F.col("standing_now"))
    )
