"""Readers for the four input tables, with declared types and NaN read as NULL.

Each reader takes a path (or an already loaded frame) and returns a frame
with exactly the declared columns. Columns are bound by name and cast to
the declared type, so the projection stays a plain Catalyst ``Project``:
column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationseg import schemas
from stationseg.functions import nan_to_null


def conform(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Select ``schema``'s columns by name, cast them, and (by default) turn NaN into NULL.

    Raises ``ValueError`` naming the missing columns when the frame lacks any.
    Name matching ignores case, as Spark's default resolution does.
    """
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {df.columns}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{have[f.name.lower()]}`").cast(f.dataType)
        if nan_as_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _parquet(spark: SparkSession, path: str, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    return conform(spark.read.parquet(path), schema, nan_as_null)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_member_station(spark: SparkSession, path: str, nan_as_null: bool = True) -> DataFrame:
    """The (station, member) fact table with its 16 declared columns.

    ``nan_as_null=False`` keeps NaN values as stored, for validation and
    exact de-duplication.
    """
    return _parquet(spark, path, schemas.MEMBER_STATION, nan_as_null)


def read_station_master(spark: SparkSession, path: str) -> DataFrame:
    """The merchant master: dbr_reg_no, h_code, retl_nm, brand_cd, upd_dttm."""
    return _parquet(spark, path, schemas.STATION_MASTER)


def master_as_stations(master: DataFrame) -> DataFrame:
    """The master in the report's key terms: reg_no (from dbr_reg_no) and h_code."""
    return master.select(F.col("dbr_reg_no").alias("reg_no"), "h_code")


def read_area_codes(spark: SparkSession, path: str) -> DataFrame:
    """Administrative area codes with province, district and neighbourhood names."""
    return _parquet(spark, path, schemas.AREA_CODES)


def read_fuel_txn(spark: SparkSession, path: str) -> DataFrame:
    """The raw card-approval feed."""
    return _parquet(spark, path, schemas.FUEL_TXN)


class Tables:
    """Lazy access to the tables of one data folder (one Parquet file per table)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """File of table ``name`` in this folder."""
        return table_path(self.data_dir, name)

    def member_station(self, nan_as_null: bool = True) -> DataFrame:
        """The fact table (NaN read as NULL unless asked otherwise)."""
        return read_member_station(self.spark, self.path("member_station"), nan_as_null)

    def member_station_prev(self) -> DataFrame:
        """The fact table of the window one month earlier."""
        return read_member_station(self.spark, self.path("member_station_prev"))

    def report_history(self) -> DataFrame:
        """Station shares and benchmarks as published in earlier months."""
        return _parquet(self.spark, self.path("report_history"), schemas.REPORT_HISTORY)

    def station_master(self) -> DataFrame:
        """The merchant master."""
        return read_station_master(self.spark, self.path("station_master"))

    def stations(self) -> DataFrame:
        """The master as (reg_no, h_code)."""
        return master_as_stations(self.station_master())

    def area_codes(self) -> DataFrame:
        """The administrative area codes."""
        return read_area_codes(self.spark, self.path("area_codes"))

    def fuel_txn(self) -> DataFrame:
        """The card-approval feed."""
        return read_fuel_txn(self.spark, self.path("fuel_txn"))
