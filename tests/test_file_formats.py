"""Tests for the Parquet compression codec and timestamp encoding of stored tables."""

import pyarrow.parquet as pq
import pytest

from spokeflow.warehouse import STATION_STATUS, Warehouse
from tests.frames import make_hourly_status_df


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_files_use_int64_timestamps_and_zstd_unless_overridden(
    spark, tmp_path, chosen, codec
):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    Warehouse(session, str(tmp_path)).stations.replace(
        STATION_STATUS, make_hourly_status_df(session).select("ingested_at")
    )
    column_metadata = (
        pq.read_metadata(next(tmp_path.rglob("part-*.parquet"))).row_group(0).column(0)
    )
    assert (column_metadata.compression, column_metadata.physical_type) == (
        codec,
        "INT64",
    )
