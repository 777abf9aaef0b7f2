"""Query entry points that run each report against a source's tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokeflow.analysis import (
    availability,
    dashboard,
    flows,
    forecast_history,
    mart_reads,
    neighbourhoods,
    weather_effects,
)
from spokeflow.sinks.store import Snapshot
from spokeflow.sources.catalog import Source, read_table, read_tables
from spokeflow.warehouse import Warehouse


def station_weather_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each station's hourly availability with forecast temperature and precipitation."""
    return weather_effects.compute_station_correlations(
        *read_tables(spark, source, "station_status", "weather")
    )


def rain_effect_on_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compare bike turnover in wet and dry hours, by local hour and weekday or weekend."""
    return weather_effects.compute_turnover_by_weather(
        *read_tables(spark, source, "station_status", "weather")
    )


def bikes_by_local_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean available bikes by local hour of day."""
    return dashboard.compute_bikes_per_local_hour(
        read_table(spark, source, "station_status")
    )


def volume_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Report ingestion run, station and snapshot counts, and the date range covered."""
    return dashboard.compute_volume_metrics(read_table(spark, source, "station_status"))


def availability_vs_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Build an hourly series of raw and smoothed availability with temperature."""
    return dashboard.build_availability_series(
        *read_tables(spark, source, "station_status", "weather")
    )


def approx_station_counts(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct stations and runs per day, per week and overall."""
    sketches = dashboard.daily_sketches(read_table(spark, source, "station_status"))
    stored_sketches = Warehouse(spark, destination).models.replace(
        dashboard.DAILY_SKETCHES, sketches
    )
    return dashboard.estimate_distinct_counts(stored_sketches)


def forecast_known_at_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Join each snapshot to the latest forecast available at that time."""
    return forecast_history.join_forecast_as_of(
        *read_tables(spark, source, "station_status", "weather")
    )


def forecast_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the revisions to each hour's forecast."""
    return forecast_history.revisions(read_table(spark, source, "weather"))


def forecast_drift_by_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Compute forecast error against the provider's final values, by lead time in days."""
    return forecast_history.compute_drift_by_lead_time(
        read_table(spark, source, "weather")
    )


def station_daily_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily arrivals and departures per station."""
    return flows.compute_daily_flows(read_table(spark, source, "station_status"))


def busiest_stations_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten stations by turnover for each day."""
    return flows.rank_busiest_stations(
        *read_tables(spark, source, "station_status", "station_information")
    )


def likely_rebalancing(spark: SparkSession, source: Source) -> DataFrame:
    """Detect large changes in a station's bike count that suggest a rebalancing visit."""
    return flows.detect_rebalancing_visits(
        *read_tables(spark, source, "station_status", "station_information")
    )


def empty_and_full_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the periods in which a station had no available bikes or no available docks."""
    return availability.find_outage_episodes(
        read_table(spark, source, "station_status")
    )


def station_hourly_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each station's bike counts to a forward-filled hourly series."""
    return availability.build_hourly_grid(read_table(spark, source, "station_status"))


def time_weighted_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each station's daily availability, weighting readings by duration."""
    return availability.compute_time_weighted_availability(
        read_table(spark, source, "station_status")
    )


def station_uptime(spark: SparkSession, source: Source) -> DataFrame:
    """Count each station's hours in and out of service per day."""
    return availability.uptime(read_table(spark, source, "station_status"))


def approx_availability_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each station's p10, p50 and p90 bike counts for weekdays and weekends."""
    return availability.compute_availability_quantiles(
        read_table(spark, source, "station_status")
    )


def bike_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily split of available bikes into mechanical and electric."""
    return availability.compute_fleet_mix(read_table(spark, source, "station_status"))


def nearest_station_with_bikes(spark: SparkSession, source: Source) -> DataFrame:
    """For each snapshot of an empty station, find the nearest station with bikes at that time."""
    return neighbourhoods.find_nearest_stocked_stations(
        *read_tables(spark, source, "station_status", "station_information")
    )


def walkable_station_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster stations into groups connected by short walks."""
    return neighbourhoods.find_walkable_groups(
        read_table(spark, source, "station_information")
    )


def neighbourhood_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each walkable group's daily mean bikes and hours with any or all stations empty."""
    return neighbourhoods.compute_availability_by_group(
        *read_tables(spark, source, "station_status", "station_information")
    )
