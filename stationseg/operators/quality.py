"""Entry validation and exact de-duplication of the input tables.

Each validator returns a report with one row per check (always all of
them, 0 when nothing fails), the rows to quarantine, and the rows to pass
on. Row-level checks are counted in one aggregate pass; repeat checks are
grouped counts with map-side partial aggregation, so hot keys are reduced
inside each task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEN_DIGITS = r"^[0-9]{10}\z"
EDGE_SPACE = "^\\s|\\s$"


@dataclass
class Validation:
    """A validator's outputs."""

    report: DataFrame
    quarantine: DataFrame
    passed: DataFrame


def _report(df: DataFrame, row_checks: dict[str, Column], repeat_counts: dict[str, DataFrame]) -> DataFrame:
    """Stack row-check counts and repeat counts into (check_name, n_rows)."""
    counted = df.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in row_checks.items()])
    parts = [stacked(counted, list(row_checks))]
    for name, extra in repeat_counts.items():
        parts.append(
            extra.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("n_rows")).select(
                F.lit(name).alias("check_name"), "n_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked(counts: DataFrame, names: list[str]) -> DataFrame:
    """One row of counts as (check_name, n_rows) rows, from a single pass over the input."""
    each = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n_rows")) for n in names]
    return counts.select(F.inline(F.array(*each)))


def repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of ``keys`` with their row count (NULL and NaN compare equal)."""
    return df.groupBy(*keys).agg(F.count("*").alias("c"))


def validate_member_station(raw: DataFrame) -> Validation:
    """Checks of the fact table as stored (NaN kept): keys, nulls, NaN, zero denominators, repeats."""
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    measures = [c for c in raw.columns if c not in ("reg_no", "member_no")]
    bad_reg = F.col("reg_no").isNull() | ~F.col("reg_no").rlike(TEN_DIGITS)
    null_member = F.col("member_no").isNull()
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    any_null = F.lit(False)
    for c in measures:
        any_null = any_null | F.col(c).isNull()
    checks = {
        "bad_reg_no": bad_reg,
        "null_member_no": null_member,
        "nan_value": any_nan,
        "null_measure": any_null,
        "zero_all_day": F.col("all_day") == 0,
        "zero_day_total": (F.col("weekday") + F.col("weekend")) == 0,
    }
    rep = {
        "repeated_row": repeats(raw, raw.columns),
        "repeated_key": repeats(raw.where(~null_member), ["reg_no", "member_no"]),
    }
    unkeyed = bad_reg | null_member
    quarantine = raw.where(unkeyed).withColumn(
        "check_name", F.when(bad_reg, F.lit("bad_reg_no")).otherwise(F.lit("null_member_no"))
    )
    return Validation(_report(raw, checks, rep), quarantine, raw.where(~unkeyed))


def validate_station_master(master: DataFrame) -> Validation:
    """Checks of the merchant master: padded or malformed keys, bad area codes, repeats."""
    key = F.col("dbr_reg_no")
    checks = {
        "padded_reg_no": F.coalesce(key.rlike(EDGE_SPACE), F.lit(False)),
        "bad_reg_no": key.isNull() | ~key.rlike(TEN_DIGITS),
        "bad_h_code": F.col("h_code").isNull() | ~F.col("h_code").rlike(TEN_DIGITS),
    }
    rep = {
        "repeated_row": repeats(master, master.columns),
        "repeated_key": repeats(master, ["dbr_reg_no"]),
    }
    # Of equal rows, and of rows with one key, the first stays and the others fail.
    nth_row = F.row_number().over(Window.partitionBy(*master.columns).orderBy(F.lit(1)))
    nth_key = F.row_number().over(Window.partitionBy("dbr_reg_no").orderBy(F.desc("upd_dttm")))
    numbered = master.withColumn("nth_row", nth_row).withColumn("nth_key", nth_key)
    failed = checks | {"repeated_row": F.col("nth_row") > 1, "repeated_key": F.col("nth_key") > 1}
    failing = F.array(*[F.when(c, F.lit(n)) for n, c in failed.items()])
    quarantine = numbered.withColumn("check_name", F.explode(F.array_compact(failing))).drop("nth_row", "nth_key")
    ok = F.lit(True)
    for c in checks.values():
        ok = ok & ~c
    return Validation(_report(master, checks, rep), quarantine, master.where(ok))


def dedupe(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and NaN equals NaN."""
    return df.distinct()
