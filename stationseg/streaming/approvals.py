"""Structured Streaming jobs over the card-approval feed.

Three chained streams, each with its own checkpoint, so any of them can be
stopped and restarted without emitting a row twice or losing one:

* ``start_dedupe``: the raw feed (files arriving in order of ``recv_ts``)
  to an append-only table of first arrivals, one row per ``txn_id``: a
  streaming aggregation per transaction under an event-time watermark,
  which emits the earliest copy once the transaction can no longer be
  redelivered, so the result does not depend on how the feed is cut into
  batches.
* ``start_hourly_sales``: first arrivals to closed hourly windows per
  station (event-time watermark on ``txn_ts``), cancellations netted in
  their own hour, late rows (arrived more than two hours after the
  payment) left out and written to a side table instead.
* ``start_pair_ledger``: first arrivals to a ledger of approvals and
  cancellations, keyed by approval. Reading it nets the cancellations and
  gives running counts per (station, member).

Two kinds of rows also go to an overflow table (``start_overflow``): those that arrive
later than the watermark allows, and those dated ahead of their arrival. The latter
never reach the main stream, as one wrong clock would move its watermark past all
payments still to come. ``corrections`` tells what the overflow table changes in the
results of the main one, and ``all_*`` apply it on reading.

The first-arrival table grows in bands of event time (each micro-batch
emits the transactions whose ``txn_ts`` the watermark has just passed), so
the downstream streams' event-time watermarks never drop a row of it, even
one that reached the feed two days late.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationseg import schemas
from stationseg.streaming.feed import LATE_AFTER, delay_seconds, first_arrivals, is_late, utc_date, utc_hour, utc_weekend

FEED_COLUMNS = [f.name for f in schemas.FUEL_TXN.fields]


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of Parquet files with the declared schema."""
    r = spark.readStream.schema(schemas.FUEL_TXN)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


#: Event time for which copies of a transaction are awaited.
MAX_DELAY = "3 days"
#: Clocks may be ahead by this much; it must stay below the margin of ``start_overflow``.
MAX_AHEAD = "10 minutes"


def is_ahead() -> Column:
    """Dated later than its arrival by more than clocks usually differ."""
    return F.col("txn_ts") > F.col("recv_ts") + F.expr(f"INTERVAL {MAX_AHEAD}")


def first_arrivals_stream(feed: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """One row per txn_id, the earliest copy, emitted once its event time is ``max_delay`` old.

    Copies of a transaction share ``txn_ts``, so grouping by (txn_id,
    txn_ts) under an event-time watermark on ``txn_ts`` keeps every copy
    in one group until the watermark passes, then emits the copy with the
    smallest ``recv_ts`` exactly once and drops the state. The result does
    not depend on how the feed is cut into micro-batches. ``max_delay``
    bounds the state; rows that come later, and rows dated ahead of their
    arrival, are in the overflow table.
    """
    cols = [f.name for f in schemas.FUEL_TXN.fields]
    return (
        feed.where(~is_ahead()).withWatermark("txn_ts", max_delay)
        .groupBy("txn_id", "txn_ts")
        .agg(F.min_by(F.struct(*cols), F.col("recv_ts")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_dedupe(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append first arrivals to ``out_path`` (exactly once through the file sink's log)."""
    stream = first_arrivals_stream(read_feed(spark, feed_path, max_files_per_trigger))
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return w.start(out_path)


def start_overflow(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str,
                   max_delay: str = MAX_DELAY) -> StreamingQuery:
    """Append to ``out_path`` the rows that ``start_dedupe`` leaves out: dated ahead, or too late (with an hour's margin)."""
    late = F.col("recv_ts") > F.col("txn_ts") + F.expr(f"INTERVAL {max_delay}") - F.expr("INTERVAL 1 hour")
    return (
        read_feed(spark, feed_path).where(late | is_ahead()).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(out_path)
    )


def corrections(first: DataFrame, overflow: DataFrame) -> DataFrame:
    """What the overflow rows change in the main table: rows to add (``sign`` 1) and to take back (-1).

    A transaction that the main table lacks is added. If the overflow table has an earlier
    copy than the main one, it takes that one's place. Only ids that occur in the small
    overflow table are looked up in the main table.
    """
    main = first.select("txn_id", F.struct(*FEED_COLUMNS).alias("main"))
    both = first_arrivals(overflow).select("txn_id", F.struct(*FEED_COLUMNS).alias("extra")).join(main, "txn_id", "left")
    both = both.where(F.col("main").isNull() | (F.col("extra.recv_ts") < F.col("main.recv_ts")))
    signed = F.array_compact(F.array(F.struct(F.lit(1).alias("sign"), F.col("extra").alias("row")),
                                     F.when(F.col("main").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("main").alias("row")))))
    return both.select(F.inline(signed)).select("sign", "row.*")


def all_first_arrivals(first: DataFrame, changes: DataFrame) -> DataFrame:
    """The first arrivals of the whole feed: those of the main table with its ``corrections``."""
    back = changes.where("sign < 0").select("txn_id")
    return first.join(back, "txn_id", "left_anti").select(*FEED_COLUMNS).unionByName(changes.where("sign > 0").select(*FEED_COLUMNS))


def all_hourly_sales(windows: DataFrame, changes: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """The hourly windows with the ``corrections`` of the first arrivals added to them."""
    signed = lambda c: (F.col("sign") * F.when(F.col("apprv_cd") == "C", -1).otherwise(1) * F.coalesce(c, F.lit(0)))
    extra = changes.where(~is_late(late_after)).select(
        "reg_no", F.window("txn_ts", "1 hour").start.alias("window_start"),
        *[F.when(F.col("apprv_cd") == code, F.col("sign")).otherwise(0).cast("long").alias(name) for code, name in (("A", "n_approvals"), ("C", "n_cancels"))],
        signed("litres").alias("net_litres"), signed("amount").cast("long").alias("net_amount"))
    sums = [F.sum(c).alias(c) for c in ("n_approvals", "n_cancels", "net_litres", "net_amount")]
    return windows.unionByName(extra).groupBy("reg_no", "window_start").agg(*sums).where("n_approvals + n_cancels > 0")


def all_late_rows(late: DataFrame, changes: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """The late rows with the ``corrections`` of the first arrivals."""
    back = changes.where("sign < 0").select("txn_id")
    return late.join(back, "txn_id", "left_anti").select(*FEED_COLUMNS, "delay_s").unionByName(late_rows(changes.where("sign > 0").select(*FEED_COLUMNS), late_after))


def hourly_sales(first: DataFrame, watermark: str = LATE_AFTER, late_after: str = LATE_AFTER) -> DataFrame:
    """Closed UTC-hour windows per station of non-late first arrivals, cancellations netted."""
    on_time = first.where(~is_late(late_after))
    a = F.col("apprv_cd") == "A"
    c = F.col("apprv_cd") == "C"
    return (
        on_time.withWatermark("txn_ts", watermark)
        .groupBy("reg_no", F.window("txn_ts", "1 hour"))
        .agg(
            F.count(F.when(a, 1)).alias("n_approvals"),
            F.count(F.when(c, 1)).alias("n_cancels"),
            (F.coalesce(F.sum(F.when(a, F.col("litres"))), F.lit(0.0))
             - F.coalesce(F.sum(F.when(c, F.col("litres"))), F.lit(0.0))).alias("net_litres"),
            (F.coalesce(F.sum(F.when(a, F.col("amount"))), F.lit(0))
             - F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0))).cast("bigint").alias("net_amount"),
        )
        .select(
            "reg_no",
            F.col("window.start").alias("window_start"),
            "n_approvals",
            "n_cancels",
            "net_litres",
            "net_amount",
        )
    )


def late_rows(first: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """First arrivals that came more than ``late_after`` after their event time, with the delay."""
    return first.where(is_late(late_after)).withColumn("delay_s", delay_seconds())


def _read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(schemas.FUEL_TXN).parquet(path)


def start_hourly_sales(spark: SparkSession, first_path: str, out_path: str, late_path: str, checkpoint: str,
                       watermark: str = LATE_AFTER, late_after: str = LATE_AFTER) -> list[StreamingQuery]:
    """Two queries over the first-arrival table: closed hourly windows, and the late-row side output."""
    first = _read_table_stream(spark, first_path)
    windows = (
        hourly_sales(first, watermark, late_after)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )
    side = (
        late_rows(_read_table_stream(spark, first_path), late_after)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(late_path)
    )
    return [windows, side]


def late_row_audit(late: DataFrame) -> DataFrame:
    """Per station and UTC day: late rows and the largest delay in whole seconds."""
    return late.groupBy("reg_no", utc_date("txn_ts").alias("day")).agg(
        F.count("*").alias("n_late"), F.max("delay_s").cast("bigint").alias("max_delay_s")
    )


def _visit_terms(prefix: str = "") -> list:
    ts = F.col(f"{prefix}txn_ts")
    return [
        F.col(f"{prefix}amount").alias("amount"),
        F.col(f"{prefix}litres").alias("litres"),
        utc_hour(ts).isin(7, 8, 18, 19).cast("int").alias("commute"),
        utc_weekend(ts).cast("int").alias("weekend"),
    ]


def pair_ledger(first: DataFrame) -> DataFrame:
    """Approvals and cancellations as rows of one table, keyed by the approval's id.

    Nothing is matched here, so a cancellation may come at any time.
    """
    cancels = F.col("apprv_cd") == "C"
    return first.select(F.when(cancels, F.col("orig_txn_id")).otherwise(F.col("txn_id")).alias("approval_id"),
                        cancels.alias("cancels"), "reg_no", "member_no", "txn_ts", *_visit_terms())


def start_pair_ledger(spark: SparkSession, first_path: str, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append the visit ledger of the first-arrival table to ``out_path``."""
    ledger = pair_ledger(_read_table_stream(spark, first_path))
    return (
        ledger.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )


def pair_visit_counts(ledger: DataFrame) -> DataFrame:
    """Current month-to-date counts per (station, member) from the ledger, in fact-table terms.

    An approval counts unless a cancellation names it, however often. Cancellations
    of approvals from before the feed change nothing.
    """
    figures = ["reg_no", "member_no", "amount", "litres", "commute", "weekend"]
    visit = F.max(F.when(~F.col("cancels"), F.struct(*figures))).alias("visit")
    kept = ledger.where("approval_id IS NOT NULL").groupBy("approval_id").agg(visit, F.max("cancels").alias("cancelled"))
    g = kept.where("NOT cancelled AND visit.member_no IS NOT NULL").select("visit.*").groupBy("reg_no", "member_no").agg(
        F.count("*").alias("app_cnt"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("app_amt"),
        F.sum("litres").alias("oil_amt"),
        F.sum("commute").cast("bigint").alias("commute"),
        F.sum("weekend").cast("bigint").alias("weekend"),
    )
    return g.where(F.col("app_cnt") > 0).select(
        "reg_no", "member_no", "app_cnt", "app_amt", "oil_amt", "commute",
        (F.col("app_cnt") - F.col("weekend")).alias("weekday"), "weekend",
    )


def new_repeat_customers(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Members who become a station's repeat customers, with the visit that makes them one.

    A pair starts with the visits and litres of its fact row and gains those of the
    ledger, in order of payment. A visit that is cancelled later does not count, whenever
    the cancellation comes.
    """
    figures = ["reg_no", "member_no", "txn_ts", "amount", "litres"]
    kept = ledger.where("approval_id IS NOT NULL").groupBy(F.col("approval_id").alias("txn_id")).agg(
        F.max(F.when(~F.col("cancels"), F.struct(*figures))).alias("visit"), F.max("cancels").alias("cancelled"))
    visits = kept.where("NOT cancelled AND visit.member_no IS NOT NULL AND visit.amount IS NOT NULL AND visit.litres > 0").select("txn_id", "visit.*")
    start = facts.where(F.col("member_no").isNotNull()).groupBy("reg_no", "member_no").agg(
        F.max(F.struct("app_cnt", F.coalesce("oil_amt", F.lit(0.0)).alias("oil_amt"))).alias("start"))
    so_far = Window.partitionBy("reg_no", "member_no").orderBy("txn_ts", "txn_id").rowsBetween(Window.unboundedPreceding, 0)
    before = [F.coalesce("start.app_cnt", F.lit(0)), F.coalesce("start.oil_amt", F.lit(0.0))]
    running = visits.join(start, ["reg_no", "member_no"], "left").select(
        "reg_no", "member_no", "txn_ts", "txn_id", _is_repeat(*before).alias("was"),
        (before[0] + F.count("*").over(so_far)).alias("app_cnt"), (before[1] + F.sum("litres").over(so_far)).alias("oil_amt"))
    first = F.min(F.struct("txn_ts", "txn_id", "app_cnt", "oil_amt")).alias("v")
    reached = running.where(~F.col("was") & _is_repeat(F.col("app_cnt"), F.col("oil_amt"))).groupBy("reg_no", "member_no").agg(first)
    return reached.select("reg_no", "member_no", "v.txn_id", "v.txn_ts", "v.app_cnt", "v.oil_amt")


def _is_repeat(visits: Column, litres: Column) -> Column:
    each = litres / F.when(visits > 0, visits)
    enough = (visits >= schemas.MIN_VISITS) & (each >= schemas.MIN_LITRES) & (each <= schemas.MAX_LITRES)
    return F.coalesce(enough, F.lit(False))


def run_to_end(queries: list[StreamingQuery] | StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for available-now queries to finish (by default without a limit), re-raising a query's failure."""
    qs = queries if isinstance(queries, list) else [queries]
    for q in qs:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
        if q.isActive:
            q.stop()
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")
