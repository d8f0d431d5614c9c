"""The card-approval feed in batch: validation, de-duplication and daily station sales.

A transaction can be delivered several times (same content, later arrival
time) or repeated exactly; the first arrival is the one kept. A C row
cancels the A row whose ``txn_id`` equals its ``orig_txn_id``. Cancellation
matching is a join on transaction ids (uniformly spread), after which all
figures are reduced per station and day with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg.operators.quality import Validation, stacked

PRODUCTS = ["GSL", "DSL", "LPG", "KRS", "PGS"]  # gasoline, diesel, LPG, kerosene, premium gasoline
LATE_AFTER = "2 hours"


def product_code(c: str | Column = "product_cd") -> Column:
    """Product code trimmed of white space and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def is_late(late_after: str = LATE_AFTER) -> Column:
    """Arrived more than ``late_after`` after the payment's event time."""
    return F.col("recv_ts") > F.col("txn_ts") + F.expr(f"INTERVAL {late_after}")


def delay_seconds() -> Column:
    """Whole seconds from event time to arrival, rounded down."""
    return F.floor(
        (F.unix_micros(F.col("recv_ts")) - F.unix_micros(F.col("txn_ts"))) / F.lit(1_000_000)
    ).cast("bigint")


def utc_date(ts: str | Column = "txn_ts") -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column = "txn_ts") -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(col) / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekend(ts: str | Column = "txn_ts") -> Column:
    """True on a UTC Saturday or Sunday (day 0 of the epoch was a Thursday)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    dow = F.pmod(F.floor(F.unix_seconds(col) / F.lit(86400)) + F.lit(3), F.lit(7))  # 0 = Monday
    return dow >= 5


def first_arrivals(txn: DataFrame) -> DataFrame:
    """One row per txn_id: the copy that arrived first (redeliveries differ only in arrival time)."""
    cols = [c for c in txn.columns]
    g = txn.groupBy("txn_id").agg(F.min_by(F.struct(*cols), F.col("recv_ts")).alias("r"))
    return g.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def cancelled_ids(txn: DataFrame) -> DataFrame:
    """Distinct approval ids named by a cancellation."""
    return (
        txn.where((F.col("apprv_cd") == "C") & F.col("orig_txn_id").isNotNull())
        .select(F.col("orig_txn_id").alias("txn_id"))
        .distinct()
    )


def approvals_with_status(txn: DataFrame) -> DataFrame:
    """De-duplicated A rows with ``cancelled`` true when some C row names them."""
    dedup = first_arrivals(txn)
    approvals = dedup.where(F.col("apprv_cd") == "A")
    flagged = approvals.join(cancelled_ids(dedup).withColumn("cancelled", F.lit(True)), "txn_id", "left")
    return flagged.withColumn("cancelled", F.coalesce("cancelled", F.lit(False)))


def txn_daily_station_sales(txn: DataFrame) -> DataFrame:
    """Per station and UTC day: kept (not cancelled) approvals, litres, amount, diesel count, cancellations."""
    needed = ["txn_id", "reg_no", "txn_ts", "recv_ts", "apprv_cd", "orig_txn_id", "product_cd", "litres", "amount"]
    rows = approvals_with_status(txn.select(*needed)).withColumn("day", utc_date("txn_ts"))
    kept = ~F.col("cancelled")
    g = rows.groupBy("reg_no", "day").agg(
        F.count(F.when(kept, 1)).alias("n_visits"),
        F.sum(F.when(kept, F.col("litres"))).alias("litres"),
        F.sum(F.when(kept, F.col("amount"))).cast("bigint").alias("amount"),
        F.count(F.when(kept & (product_code() == "DSL"), 1)).alias("n_diesel"),
        F.count(F.when(F.col("cancelled"), 1)).alias("n_cancelled"),
    )
    return g.where(F.col("n_visits") > 0)


def validate_fuel_txn(txn: DataFrame, late_after: str = LATE_AFTER) -> Validation:
    """Eight checks of the feed; rows with no amount, no litres or an orphan cancellation are quarantined."""
    approval_ids = txn.where(F.col("apprv_cd") == "A").select(
        F.col("txn_id").alias("orig_txn_id"), F.lit(True).alias("has_approval")
    ).distinct()
    # Only C rows are matched, so the A rows (whose orig_txn_id is NULL)
    # never meet in one join partition.
    is_c = F.coalesce(F.col("apprv_cd") == "C", F.lit(False))
    cancels = txn.where(is_c).join(approval_ids, "orig_txn_id", "left")
    matched = txn.where(~is_c).withColumn("has_approval", F.lit(None).cast("boolean")).unionByName(cancels)
    orphan = (F.col("apprv_cd") == "C") & (F.col("orig_txn_id").isNull() | F.col("has_approval").isNull())
    product = product_code()
    checks = {
        "late_arrival": is_late(late_after),
        "early_arrival": F.col("recv_ts") < F.col("txn_ts"),
        "bad_product": product.isNull() | ~product.isin(PRODUCTS),
        "null_amount": F.col("amount").isNull(),
        "zero_litres": F.coalesce(F.col("litres") <= 0, F.lit(False)),
        "orphan_cancel": orphan,
        "null_member": F.col("member_no").isNull(),
    }
    counted = matched.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in checks.items()])
    repeated = txn.groupBy("txn_id").agg(F.count("*").alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("n_rows")
    )
    report = repeated.select(F.lit("repeated_txn").alias("check_name"), "n_rows").unionByName(stacked(counted, list(checks)))
    bad = checks["null_amount"] | checks["zero_litres"] | checks["orphan_cancel"]
    quarantine = matched.where(bad).drop("has_approval")
    passed = matched.where(~bad).drop("has_approval")
    return Validation(report, quarantine, passed)
