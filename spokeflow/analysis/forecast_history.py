"""As-of joins, revision counts and drift metrics over the hourly forecast history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
)

from spokeflow.functions import clock
from spokeflow.operators.joins import join_intervals, lookup_join
from spokeflow.operators.rows import keep_first
from spokeflow.operators.timeline import Timeline
from spokeflow.sinks.scratch import materialize
from spokeflow.sources.schemas import WEATHER_MEASURES


def join_forecast_as_of(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each status row to the latest forecast for its hour, as of the row's ingestion time.

    Of the forecasts ingested before an hour starts, only the latest can match. Together with those ingested during
    the hour, it splits the hour into validity intervals, which reduces the as-of join to a small interval join.
    """
    hour_end = clock.add_micros("time", clock.MICROS_PER_HOUR)
    eligible_forecasts = weather.filter(col("ingested_at") < hour_end).select(
        "time",
        greatest("ingested_at", "time").alias("known_from"),
        col("ingested_at").alias("forecast_at"),
        "temperature_2m",
        "precipitation",
    )
    timeline = Timeline.measure(
        eligible_forecasts, "time", "known_from"
    ).keeping_first_by(desc("forecast_at"))
    intervals = timeline.with_next_time(eligible_forecasts, "known_until")
    snapshots = status.select("station_id", "ingested_at", "num_bikes_available")
    joined = join_intervals(
        snapshots.withColumn("time", clock.truncate_to_utc_hour("ingested_at")),
        materialize(
            intervals.withColumn("known_until", coalesce("known_until", hour_end))
        ),
        key="time",
        at="ingested_at",
        start="known_from",
        end="known_until",
        how="left",
    )
    return joined.select(
        *snapshots.columns, "forecast_at", "temperature_2m", "precipitation"
    )


def revisions(weather: DataFrame) -> DataFrame:
    """Count captures and revisions per forecast hour, and report the first, last, min and max temperature."""
    timeline = Timeline.measure(weather, "time", "ingested_at").keeping_first_by(
        *WEATHER_MEASURES
    )
    forecasts_with_previous = timeline.with_previous(weather, WEATHER_MEASURES)
    return forecasts_with_previous.groupBy("time").agg(
        count("*").alias("captures"),
        count_if(col("previous") != struct(*WEATHER_MEASURES)).alias("revisions"),
        min_by("temperature_2m", "ingested_at").alias("first_temperature"),
        max_by("temperature_2m", "ingested_at").alias("last_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
    )


def compute_drift_by_lead_time(weather: DataFrame) -> DataFrame:
    """Compute the mean absolute error of forecasts by lead time in days.

    The baseline is the provider's latest value ingested at or after the start of the forecast hour.
    """
    latest_records = keep_first(
        weather.filter(col("ingested_at") >= col("time")),
        ["time"],
        [desc("ingested_at")],
    )
    final_values = latest_records.select(
        "time", *(col(name).alias(f"final_{name}") for name in WEATHER_MEASURES)
    )
    forecasts = weather.filter(col("ingested_at") < col("time")).dropDuplicates(
        ["time", "ingested_at"]
    )
    joined = lookup_join(forecasts, materialize(final_values), "time", "inner")
    lead_days = call_function(
        "div", clock.micros_between("ingested_at", "time"), lit(clock.MICROS_PER_DAY)
    ).cast("int")
    mae_exprs = (
        avg(F.abs(col(name) - col(f"final_{name}"))).alias(f"{name.split('_')[0]}_mae")
        for name in WEATHER_MEASURES
    )
    return joined.groupBy(lead_days.alias("lead_days")).agg(
        count("*").alias("forecasts"), *mae_exprs
    )
