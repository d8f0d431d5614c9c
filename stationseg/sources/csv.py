"""CSV exports of the fact table.

Columns are bound by the header names, never by position, so the file's
column order does not matter and extra columns (such as a record-count
column added by the export tool) are ignored. Identifiers stay strings,
keeping leading zeros; measures are cast to their declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationseg import schemas
from stationseg.sources.tables import conform


def read_member_station_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The 16 fact columns from a headered CSV export; empty fields are NULL, NaN becomes NULL."""
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [c for c in schemas.MEMBER_STATION_NAMES if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return conform(raw, schemas.MEMBER_STATION)
