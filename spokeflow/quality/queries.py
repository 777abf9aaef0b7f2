"""Entry points that run the checks and monitors on a source's tables.

A check writes its violations and outcome to the destination. It returns the violating rows even when it
fails; the caller is responsible for acting on the recorded outcome.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.quality import checks, monitors
from spokeflow.quality.outcomes import Severity, record_violations
from spokeflow.sources.catalog import Source, read_table, read_tables
from spokeflow.warehouse import Warehouse


def check_capacity(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Warn about bike counts that are negative or exceed the station's current capacity."""
    violations = checks.capacity_violations(
        *read_tables(spark, source, "station_information", "station_status")
    )
    return _record_check("check_capacity", Severity.WARN, violations, destination)


def check_capacity_as_of(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Warn about bike counts that are negative or exceed the station's capacity as of ingestion."""
    violations = checks.capacity_violations_as_of(
        *read_tables(spark, source, "station_status", "station_versions")
    )
    return _record_check("check_capacity_as_of", Severity.WARN, violations, destination)


def check_one_open_version(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fail on stations with more than one current version."""
    violations = checks.multiple_open_versions(
        read_table(spark, source, "station_versions")
    )
    return _record_check(
        "check_one_open_version", Severity.ERROR, violations, destination
    )


def check_duplicate_snapshots(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fail on stations that are stored more than once in a run."""
    violations = checks.duplicate_snapshots(read_table(spark, source, "station_status"))
    return _record_check(
        "check_duplicate_snapshots", Severity.ERROR, violations, destination
    )


def check_orphan_stations(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fail on stations that report status but are missing from the current station list."""
    tables = read_tables(
        spark, source, "station_status", "station_information", "station_versions"
    )
    return _record_check(
        "check_orphan_stations",
        Severity.ERROR,
        checks.orphan_stations(*tables),
        destination,
    )


def check_fact_keys(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fail on snapshots that would enter the fact table with a null key."""
    violations = checks.missing_fact_keys(
        *read_tables(spark, source, "station_status", "station_versions")
    )
    return _record_check("check_fact_keys", Severity.ERROR, violations, destination)


def check_version_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return gaps and overlaps between validity intervals in the station history."""
    return checks.interval_gaps_and_overlaps(
        read_table(spark, source, "station_versions")
    )


def find_double_loaded_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs that were fully or partially appended more than once."""
    return checks.double_loaded_runs(read_table(spark, source, "station_status"))


def frozen_stations(spark: SparkSession, source: Source, hours: int = 24) -> DataFrame:
    """Return periods of at least `hours` in which a station's reported counts did not change."""
    return checks.frozen_counts(read_table(spark, source, "station_status"), hours)


def missed_hourly_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hour ranges in which the hourly ingestion did not run."""
    return monitors.missed_hours(read_table(spark, source, "station_status"))


def hourly_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of expected stations that reported in each hour."""
    return monitors.completeness_by_hour(read_table(spark, source, "station_status"))


def weather_history_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return gaps in the weather history and the days left to backfill them from the provider."""
    return monitors.weather_gaps(
        *read_tables(spark, source, "station_status", "weather")
    )


def weather_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of snapshots with matching weather for each lookback window that has been used."""
    return monitors.coverage_by_look_back(
        *read_tables(spark, source, "station_status", "weather")
    )


def approx_load_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate daily percentiles of load latency for status rows."""
    return monitors.load_delays(read_table(spark, source, "station_status"))


def _record_check(
    name: str, severity: Severity, violations: DataFrame, destination: str | None
) -> DataFrame:
    return record_violations(
        Warehouse(violations.sparkSession, destination).quality,
        name,
        severity,
        violations,
    )
