"""Declared schemas of the inputs and outputs, and the four segment axes.

Every reader binds these schemas by column name, so a source with extra
columns or another column order still yields the same typed frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MEMBER_STATION_COLUMNS = [
    ("reg_no", T.StringType()),
    ("app_amt", T.LongType()),
    ("app_cnt", T.LongType()),
    ("all_day", T.LongType()),
    ("member_no", T.StringType()),
    ("weekday", T.LongType()),
    ("weekend", T.LongType()),
    ("avg_app_amt", T.DoubleType()),
    ("avg_oil_amt", T.DoubleType()),
    ("avg_oil_prc", T.DoubleType()),
    ("commute", T.LongType()),
    ("gungu_avg_prc", T.DoubleType()),
    ("max_reg_use_cnt", T.LongType()),
    ("oil_amt", T.DoubleType()),
    ("oil_prc_diff", T.DoubleType()),
    ("use_reg_cnt", T.LongType()),
]
MEMBER_STATION = T.StructType([T.StructField(n, t, True) for n, t in MEMBER_STATION_COLUMNS])
MEMBER_STATION_NAMES = [n for n, _ in MEMBER_STATION_COLUMNS]

STATION_MASTER = T.StructType(
    [
        T.StructField("dbr_reg_no", T.StringType(), True),
        T.StructField("h_code", T.StringType(), True),
        T.StructField("retl_nm", T.StringType(), True),
        T.StructField("brand_cd", T.StringType(), True),
        T.StructField("upd_dttm", T.TimestampType(), True),
    ]
)

STATIONS = T.StructType(
    [T.StructField("reg_no", T.StringType(), True), T.StructField("h_code", T.StringType(), True)]
)

SHARE_COLUMNS = [
    "regular_rto", "commute_rto", "full_rto", "week_end_rto",
    "regular_std_rto", "commute_std_rto", "full_std_rto", "weekend_std_rto",
]
REPORT_HISTORY = T.StructType(
    [
        T.StructField("reg_no", T.StringType(), True),
        T.StructField("md_yearmonth", T.StringType(), True),
        T.StructField("pub_dttm", T.TimestampType(), True),
        *[T.StructField(c, T.DoubleType(), True) for c in SHARE_COLUMNS],
    ]
)

AREA_CODES = T.StructType(
    [
        T.StructField("h_code", T.StringType(), True),
        T.StructField("sido_nm", T.StringType(), True),
        T.StructField("gungu_nm", T.StringType(), True),
        T.StructField("dong_nm", T.StringType(), True),
        T.StructField("valid_yn", T.StringType(), True),
    ]
)

FUEL_TXN = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("card_no", T.StringType(), True),
        T.StructField("member_no", T.StringType(), True),
        T.StructField("reg_no", T.StringType(), True),
        T.StructField("txn_ts", T.TimestampType(), True),
        T.StructField("recv_ts", T.TimestampType(), True),
        T.StructField("apprv_cd", T.StringType(), True),
        T.StructField("orig_txn_id", T.LongType(), True),
        T.StructField("product_cd", T.StringType(), True),
        T.StructField("litres", T.DoubleType(), True),
        T.StructField("unit_price", T.LongType(), True),
        T.StructField("amount", T.LongType(), True),
    ]
)

STATION_PROFILE_COLUMNS = [
    ("md_yearmonth", T.StringType()),
    ("reg_no", T.StringType()),
    ("gungu_cd", T.StringType()),
    ("app_amt", T.LongType()),
    ("app_cnt", T.LongType()),
    ("avg_app_amt", T.DoubleType()),
    ("avg_app_cnt", T.DoubleType()),
    ("avg_oil_amt", T.DoubleType()),
    ("avg_oil_prc", T.DoubleType()),
    ("oil_prc_diff", T.DoubleType()),
    ("commute_rto", T.DoubleType()),
    ("full_rto", T.DoubleType()),
    ("week_end_rto", T.DoubleType()),
    ("regular_rto", T.DoubleType()),
    ("commute_std_rto", T.DoubleType()),
    ("full_std_rto", T.DoubleType()),
    ("weekend_std_rto", T.DoubleType()),
    ("regular_std_rto", T.DoubleType()),
]
STATION_PROFILE_NAMES = [n for n, _ in STATION_PROFILE_COLUMNS]


@dataclass(frozen=True)
class Axis:
    """One behaviour axis: its features in model order, rule, anchor and report names.

    ``features`` are the column names in the order a model sees them.
    ``anchor`` is the 0-based feature position whose higher k-means centre
    marks class 1. ``rule_feature``/``rule_cut`` give the stand-in scorer:
    class 1 when that feature is at least the cut. ``class_names`` are the
    report names of the class-0 and class-1 counts, ``share`` the report
    name of the station share and ``median`` that of its benchmark.
    ``distinct_members`` says whether a station counts distinct members
    (regular) or rows (the other axes).
    """

    name: str
    features: tuple[str, ...]
    anchor: int
    rule_feature: str
    rule_cut: float
    class_names: tuple[str, str]
    share: str
    median: str
    distinct_members: bool = False


# The four axes, their features in model order, and the stand-in rule cuts.
REGULAR = Axis(
    "regular",
    ("use_reg_cnt", "max_reg_use_cnt", "max_reg_use_rto"),
    2,
    "max_reg_use_rto",
    0.7,
    ("regular_n", "regular_y"),
    "regular_rto",
    "regular_std_rto",
    distinct_members=True,
)
COMMUTE = Axis(
    "commute",
    ("commute", "all_day", "commute_rto"),
    2,
    "commute_rto",
    0.5,
    ("all_day_n", "commute_n"),
    "commute_rto",
    "commute_std_rto",
)
FULL = Axis(
    "full",
    ("avg_app_amt", "avg_oil_amt", "oil_prc_diff", "avg_oil_prc"),
    1,
    "avg_oil_amt",
    35.0,
    ("chip_n", "full_n"),
    "full_rto",
    "full_std_rto",
)
WEEKEND = Axis(
    "weekend",
    ("weekday", "weekend", "holy_rto"),
    2,
    "holy_rto",
    0.5,
    ("weekday_n", "weekend_n"),
    "week_end_rto",
    "weekend_std_rto",
)

AXES: tuple[Axis, ...] = (REGULAR, COMMUTE, FULL, WEEKEND)
AXIS_BY_NAME = {a.name: a for a in AXES}

# Eligibility bounds: at least this many visits, litres per visit within [low, high].
MIN_VISITS = 6
MIN_LITRES = 8.0
MAX_LITRES = 80.0

# Probability cut that turns P(class 1) into a segment flag.
PROBABILITY_CUT = 0.9
