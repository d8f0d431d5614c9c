"""Relational-database access through Spark's JDBC source.

Reads split the table into ``num_partitions`` ranges of a numeric column
(or into caller-given predicates), one connection per task, so a large
table is fetched in parallel by the executors. Decimal columns are cast
to the declared types by ``conform``. Writes replace the target in
batches and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationseg import schemas
from stationseg.sources.tables import conform


def read_member_station_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
    predicates: list[str] | None = None,
) -> DataFrame:
    """The whole fact table, split into parallel reads, with declared types."""
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    elif partition_column and bounds:
        df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=num_partitions, properties=properties,
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return conform(df, schemas.MEMBER_STATION)


def read_stations_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    mapping: dict[str, str] | None = None,
) -> DataFrame:
    """Station keys and area codes from a query; ``mapping`` renames result columns (any case)."""
    mapping = mapping or {"DBR_REG_NO": "reg_no", "HCODE": "h_code"}
    df = spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for src, dst in mapping.items():
        if src.lower() not in lower:
            raise ValueError(f"query result lacks column {src}; it has {df.columns}")
        cols.append(F.col(f"`{lower[src.lower()]}`").cast("string").alias(dst))
    return df.select(*cols)


def varchar_types(df: DataFrame, width: int = 255) -> str:
    """``createTableColumnTypes`` text that stores every string column as VARCHAR."""
    return ", ".join(
        f"{f.name} VARCHAR({width})" for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    )


def replace_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       batch_size: int = 1000) -> None:
    """Drop and recreate ``table`` with ``df``'s rows, inserting ``batch_size`` rows per batch.

    The caller should materialise ``df`` first: a JDBC overwrite is not
    atomic, so the plan must not fail half-way through the inserts.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", varchar_types(df))
        .options(**properties)
        .mode("overwrite")
        .save()
    )
