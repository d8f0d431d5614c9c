"""Run expected-result SQL in DuckDB over a data folder's Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ["member_station", "station_master", "area_codes", "fuel_txn", "member_station_prev", "report_history"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()
