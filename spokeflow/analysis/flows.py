"""Bike flows estimated from changes between consecutive readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from spokeflow.functions import clock
from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.models.readings import with_reading_changes
from spokeflow.operators.joins import lookup_join


def compute_daily_flows(status: DataFrame) -> DataFrame:
    """Compute inflow and outflow per station and local day. Trips that cancel out between readings are not counted."""
    variation = col("variation")
    return (
        with_reading_changes(status)
        .groupBy("station_id", clock.local_date("ingested_at").alias("local_date"))
        .agg(
            count("*").alias("readings"),
            sum_or_zero(when(variation > 0, variation)).alias("bikes_in"),
            sum_or_zero(when(variation < 0, -variation)).alias("bikes_out"),
            sum_or_zero(variation).alias("net_change"),
        )
    )


def rank_busiest_stations(
    status: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` stations by turnover per day. Each task shuffles only its local top N per day for ranking."""
    turnover = compute_daily_flows(status).withColumn(
        "turnover", col("bikes_in") + col("bikes_out")
    )
    rank = row_number().over(
        Window.partitionBy("local_date").orderBy(desc("turnover"), "station_id")
    )
    top_stations = turnover.withColumn("place", rank).filter(col("place") <= top_n)
    station_names = stations.groupBy("station_id").agg(F.min("name").alias("name"))
    return top_stations.join(station_names, "station_id", "left").select(
        "local_date", "place", "station_id", "name", "turnover"
    )


def detect_rebalancing_visits(
    status: DataFrame,
    stations: DataFrame,
    max_gap_micros: int = 2 * clock.MICROS_PER_HOUR,
) -> DataFrame:
    """Find changes of at least half a station's capacity within `max_gap_micros`, which riders alone rarely cause."""
    capacities = (
        stations.groupBy("station_id")
        .agg(F.max("capacity").alias("capacity"))
        .filter("capacity > 0")
    )
    short_gap_readings = with_reading_changes(status).filter(
        clock.micros_between("previous_at", "ingested_at") <= max_gap_micros
    )
    changes = short_gap_readings.filter("variation != 0").select(
        "station_id", "ingested_at", "previous_at", "variation"
    )
    large_changes = lookup_join(changes, capacities, "station_id", "inner").filter(
        F.abs("variation") >= col("capacity") / 2
    )
    return large_changes.withColumn(
        "direction", when(col("variation") > 0, "delivery").otherwise("pickup")
    )
