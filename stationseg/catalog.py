"""Named jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file per table (``member_station``,
``station_master``, ``area_codes``, ``fuel_txn``). Each function reads the
tables it needs with declared schemas and runs one job of the package over
the whole tables. Jobs that write (models, reports, quarantine tables)
write under a fresh folder in the session's checkpoint root.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseg.ml import features as feat
from stationseg.ml import registry, scoring
from stationseg.ml import training as tr
from stationseg.operators import approx
from stationseg.operators import quality as qa
from stationseg.operators import segments as seg
from stationseg.operators import stations as st
from stationseg.plans import analytics as an
from stationseg.plans import movement as mv
from stationseg.plans import profile as pf
from stationseg.plans import report_parts as rp
from stationseg.plans import suggestions as sug
from stationseg.schemas import AXES, AXIS_BY_NAME, MEMBER_STATION, SHARE_COLUMNS
from stationseg.operators.medians import approx_medians
from stationseg.session import run_concurrently, work_dir
from stationseg.sources.published import read_published, replace_month, replace_months
from stationseg.sources.sinks import read_confusion_csv, write_confusion_csv
from stationseg.sources.tables import Tables, read_member_station

# The report month of the fact window (the month before the batch date).
REPORT_MONTH = "202612"
# The month under which the segment models are trained and saved.
MODEL_MONTH = "202612"
# The report month of the earlier fact window.
PREVIOUS_REPORT_MONTH = "202611"
# The model month a retrain is compared against (trained with other seeds).
PREVIOUS_MODEL_MONTH = "202611"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.rule_flagged(_t(spark, data_dir).member_station())


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.station_counts(_flagged(spark, data_dir))


def _profile(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, medians: bool = True) -> DataFrame:
    t = _t(spark, data_dir)
    return pf.station_profile(t.member_station(), t.stations(), month, medians=medians)


# --- the report and its parts -------------------------------------------------


def station_profile(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """The 18-column monthly station report, with the rule scorers standing in for models."""
    return _profile(spark, data_dir, month)


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of repeat visitors (6+ visits) buying 8 to 80 litres per visit, all 16 columns."""
    return seg.filter_eligible(_t(spark, data_dir).member_station(nan_as_null=False))


def member_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's total visits over all their fact rows, eligible or not."""
    return seg.member_visit_totals(_t(spark, data_dir).member_station())


def join_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows with their member's total visits (the loyalty-ratio denominator)."""
    return rp.eligible_with_totals(_t(spark, data_dir).member_station())


def loyalty_ratio_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring form of the loyalty ratio: top-station visits over the member's total visits."""
    return rp.loyalty_ratio_member(_t(spark, data_dir).member_station())


def loyalty_ratio_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training form of the loyalty ratio: top-station visits over the pair's own visits."""
    return rp.loyalty_ratio_pair(_t(spark, data_dir).member_station())


def commute_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each eligible pair's visits made in commuting hours (NULL on a zero denominator)."""
    return rp.commute_ratio(_t(spark, data_dir).member_station())


def weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each eligible pair's visits made at weekends (NULL on a zero denominator)."""
    return rp.weekend_ratio(_t(spark, data_dir).member_station())


def threshold_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment flags at 0.9 from the weekend ratio used as a probability: inclusive and strict."""
    return rp.threshold_probability(_t(spark, data_dir).member_station())


def district_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master row's five-character district code, from its area code."""
    return rp.district_codes(_t(spark, data_dir).station_master())


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible row's four rule-scorer flags, carried on the row's own keys."""
    return rp.attach_predictions(_flagged(spark, data_dir))


def distinct_members_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members per station and regular-customer class."""
    return rp.distinct_members_by_class(_counts(spark, data_dir))


def count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per station and class on the commute, full-tank and weekend axes."""
    return rp.count_by_class(_counts(spark, data_dir))


def pivot_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-0 and class-1 counts per axis and station, missing classes as 0."""
    return seg.pivot_rows(_counts(spark, data_dir))


def positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 share per axis and station."""
    return rp.positive_share(_counts(spark, data_dir))


def replace_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commute and weekend ratios with IEEE division, infinities set to 0, NaN and NULL kept."""
    return rp.replace_infinite_ratios(_t(spark, data_dir).member_station())


def _share(spark: SparkSession, data_dir: str, axis: str) -> DataFrame:
    return seg.axis_share(_counts(spark, data_dir), AXIS_BY_NAME[axis])


def regular_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of regular customers per station (distinct members)."""
    return _share(spark, data_dir, "regular")


def commute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of commuters per station (scored rows)."""
    return _share(spark, data_dir, "commute")


def full_tank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of full-tank buyers per station (scored rows)."""
    return _share(spark, data_dir, "full")


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of weekend customers per station (scored rows)."""
    return _share(spark, data_dir, "weekend")


def join_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four shares of every station scored on all four axes."""
    return seg.segment_shares(_counts(spark, data_dir))


def median_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact all-station median of each share, one vote per station, before the master join."""
    return rp.median_benchmarks(spark, _counts(spark, data_dir))


def join_station_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station shares with the district code of each matching master row."""
    return rp.join_station_master(_counts(spark, data_dir), _t(spark, data_dir).stations())


def station_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station sums and plain means over all fact rows, eligible or not."""
    return st.station_sales(_t(spark, data_dir).member_station())


def join_station_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-coded station shares with the station's sales figures."""
    t = _t(spark, data_dir)
    return rp.join_station_sales(_counts(spark, data_dir), t.stations(), t.member_station())


# --- analyses -----------------------------------------------------------------


def member_segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, whether any eligible row falls in each segment."""
    return an.member_segment_flags(_flagged(spark, data_dir))


def segment_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, members and stations per combination of the four segment classes."""
    return an.segment_combinations(_flagged(spark, data_dir))


def district_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: reported stations, mean shares and total sales."""
    return an.district_segment_profile(_profile(spark, data_dir, medians=False))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per district, province and nation, with area names."""
    return an.area_rollup(_profile(spark, data_dir, medians=False), _t(spark, data_dir).area_codes())


def top_regular_stations_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stations with the highest regular share in each district."""
    return an.top_regular_stations_by_district(_profile(spark, data_dir, medians=False))


def brand_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean segment shares and total sales of reported stations per brand."""
    return an.brand_segment_profile(_profile(spark, data_dir, medians=False), _t(spark, data_dir).station_master())


def station_rank_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported station's sales rank within its district."""
    return an.station_rank_in_district(_profile(spark, data_dir, medians=False))


def member_main_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's most-used station and the share of their visits it takes."""
    return an.member_main_station(_t(spark, data_dir).member_station())


def station_benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report row's shares minus the all-station medians, and how many are above."""
    return an.station_benchmark_gap(_profile(spark, data_dir))


def district_price_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's price per litre from the facts, beside the stored district price."""
    t = _t(spark, data_dir)
    return an.district_price_recompute(t.member_station(), t.station_master())


def use_reg_cnt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by the number of distinct stations among their rows."""
    return an.use_reg_cnt_histogram(_t(spark, data_dir).member_station())


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: all rows, eligible rows and the three reasons for the others."""
    return an.eligibility_funnel(_t(spark, data_dir).member_station())


def check_member_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose stored station count or top-station visits disagree with their rows."""
    return an.check_member_derived(_t(spark, data_dir).member_station())


# --- month to month -----------------------------------------------------------


def member_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and axis, the segments entered or left since the month before."""
    t = _t(spark, data_dir)
    before, after = (an.member_segment_flags(pf.rule_flagged(facts)) for facts in (t.member_station_prev(), t.member_station()))
    return mv.segment_transitions(before, after)


def station_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the repeat customers kept, won, lost and lost to another station since the month before."""
    t = _t(spark, data_dir)
    return mv.station_churn(t.member_station_prev(), t.member_station())


def station_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stations with common members, and the share of the first one's members."""
    return mv.station_overlap(_t(spark, data_dir).member_station())


def recommend_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five stations for each member and month that the member doesn't use but may take up.

    ``started`` tells for the earlier month whether the member used the station in the later one.
    """
    t = _t(spark, data_dir)
    before, after = t.member_station_prev(), t.member_station()
    then = sug.with_uptake(sug.suggest_stations(before), after).withColumn("md_yearmonth", F.lit(PREVIOUS_REPORT_MONTH))
    now = sug.suggest_stations(after).withColumns({"started": F.lit(None).cast("int"), "md_yearmonth": F.lit(REPORT_MONTH)})
    return then.unionByName(now).select("md_yearmonth", "member_no", "rank", "reg_no", "started")


def station_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the two latest reports to a stored history and follows each station's gap to the medians."""
    t = _t(spark, data_dir)
    target = work_dir(spark, "history", "station_report")
    history = t.report_history()
    months = [r[0] for r in history.select("md_yearmonth").distinct().collect()]
    replace_months(mv.latest_publication(history).select("md_yearmonth", "reg_no", *SHARE_COLUMNS), target, months)
    for month, facts in ((PREVIOUS_REPORT_MONTH, t.member_station_prev()), (REPORT_MONTH, t.member_station())):
        report = pf.station_profile(facts, t.stations(), month).select("md_yearmonth", "reg_no", *SHARE_COLUMNS)
        replace_month(report.dropDuplicates(["reg_no"]), target, month)
    return mv.segment_trend(read_published(spark, target))


def build_member_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the fact table from the card approvals; unusable ones go to a quarantine table."""
    from stationseg.operators.fact_build import member_station_facts

    t = _t(spark, data_dir)
    facts, unusable = member_station_facts(t.fuel_txn(), t.station_master())
    unusable.write.parquet(work_dir(spark, "quarantine", "approvals"))
    target = work_dir(spark, "facts", "member_station")
    facts.write.parquet(target)
    return spark.read.schema(MEMBER_STATION).parquet(target)


def repair_member_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs and stores the fact table: station numbers, re-extracted rows and member columns."""
    from stationseg.operators.fact_repair import repair_member_station as repair

    target = work_dir(spark, "facts", "member_station_repaired")
    repair(_t(spark, data_dir).member_station()).write.parquet(target)
    return spark.read.schema(MEMBER_STATION).parquet(target)


def station_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily pump price per product beside those of its district."""
    from stationseg.plans.prices import price_position

    t = _t(spark, data_dir)
    return price_position(t.fuel_txn(), t.station_master())


# --- input quality ------------------------------------------------------------


def dedupe_member_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with exact repeated rows removed (NULL equals NULL, NaN equals NaN)."""
    return qa.dedupe(_t(spark, data_dir).member_station(nan_as_null=False))


def validate_member_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check counts of the fact table; rows that cannot be keyed go to a quarantine table."""
    v = qa.validate_member_station(_t(spark, data_dir).member_station(nan_as_null=False))
    v.quarantine.write.parquet(work_dir(spark, "quarantine", "member_station"))
    return v.report


def validate_station_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check counts of the merchant master; failing rows go to a quarantine table with their check."""
    v = qa.validate_station_master(_t(spark, data_dir).station_master())
    v.quarantine.write.parquet(work_dir(spark, "quarantine", "station_master"))
    return v.report


# --- approximate aggregates ---------------------------------------------------


def approx_median_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate all-station medians of the shares, within 1% of n in rank."""
    shares = seg.segment_shares(_counts(spark, data_dir))
    out = approx_medians(shares, [a.share for a in AXES])
    return out.select(
        F.col("n_stations").cast("bigint").alias("n_stations"),
        *[F.col(a.share).alias(a.median) for a in AXES],
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per station (HyperLogLog++), with exact row counts."""
    return approx.approx_distinct_members(_t(spark, data_dir).member_station())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every axis feature over the scorable eligible rows."""
    rows = seg.segment_rows(_t(spark, data_dir).member_station())
    assembled = feat.assemble_features(rows)
    names = F.create_map(
        *[
            x
            for a in AXES
            for i, f in enumerate(a.features)
            for x in (F.lit(f"{a.name}:{i}"), F.lit(f))
        ]
    )
    long = assembled.select("axis", F.posexplode("features").alias("position", "value"))
    q = approx.approx_quantiles(long, ["axis", "position"])
    return q.select(
        "axis",
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.concat_ws(":", "axis", F.col("position").cast("string"))).alias("feature"),
        "q",
        "value",
    )


# --- model features -----------------------------------------------------------


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each axis's ordered feature vector for every eligible row scorable on that axis."""
    return feat.assemble_features(seg.segment_rows(_t(spark, data_dir).member_station()))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each axis's features scaled to [0, 1] by that axis's own range, as clustering input."""
    assembled = assemble_features(spark, data_dir)
    return feat.minmax_scale(assembled).select("axis", "reg_no", "member_no", "scaled")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded md5 hold-out flag of every eligible row."""
    return feat.train_test_split(_t(spark, data_dir).member_station())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out confusion counts with the rule classes as labels and the axis ratios as probabilities."""
    rows = rp.rule_probabilities(seg.segment_rows(_t(spark, data_dir).member_station()))
    test = rows.where(feat.is_test())
    return tr.confusion_counts(test, actual="actual", p="p")


def sink_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each axis's rule confusion counts as CSV under <root>/<axis>/<month> and reads them back."""
    root = work_dir(spark, "metrics")
    cm = confusion_matrix(spark, data_dir)
    write_confusion_csv(cm, root, MODEL_MONTH)
    write_confusion_csv(cm, root, MODEL_MONTH)
    return read_confusion_csv(spark, root)


# --- trained models -----------------------------------------------------------

_TRAINED: dict[tuple, dict] = {}
_LOCK = threading.Lock()


def _files(facts: DataFrame) -> tuple:
    """Number, size and latest change of the files behind a table."""
    files = facts.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.sum("file_size"), F.max("file_modification_time")).first())


def trained(spark: SparkSession, data_dir: str, month: str = MODEL_MONTH,
            params: tr.TrainParams = tr.TrainParams(), table: str = "member_station") -> dict:
    """Train (once per session, content of ``table``, month and settings) and save the four axis models.

    Returns ``{"root", "month", "models", "metrics"}``: the model root, the
    month, the in-session ``AxisModel`` objects and the metric CSV folder.
    """
    from stationseg.jobs import train_and_save

    path = _t(spark, data_dir).path(table)
    key = (id(spark), path, _files(spark.read.parquet(path)), month, params)
    with _LOCK:
        if key in _TRAINED:
            return _TRAINED[key]
        root = work_dir(spark, "models")
        models, metrics = train_and_save(spark, read_member_station(spark, path), root, month, params)
        _TRAINED[key] = {"root": root, "month": month, "models": models, "metrics": metrics}
        return _TRAINED[key]


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, saves and evaluates the four axis models; returns the 16 hold-out confusion cells."""
    info = trained(spark, data_dir)
    return read_confusion_csv(spark, info["metrics"]).select("axis", "actual", "predicted", "n")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two oriented k-means centres per axis, their sizes and the axis cost."""
    info = trained(spark, data_dir)
    rows = []
    for name, m in info["models"].items():
        for k in (0, 1):
            rows.append((name, k, [float(x) for x in m.centres[k]], int(m.sizes[k]), float(m.cost)))
    return spark.createDataFrame(rows, "axis string, cluster int, centre array<double>, size bigint, cost double")


def kmeans_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scaled row's nearest-centre label, the forest's training target."""
    info = trained(spark, data_dir)
    parts = [m.labelled.select("axis", "reg_no", "member_no", "label") for m in info["models"].values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kmeans_best_of_n(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """Cost of each of ``n_init`` seeded k-means starts per axis, and the chosen (lowest) one."""
    params = tr.TrainParams()
    prepared = tr.prepare(_t(spark, data_dir).member_station(), params)
    seeds = list(range(1, n_init + 1))

    def one_axis(a):
        starts = tr.kmeans_starts(tr.axis_rows(prepared, a), a, params, seeds)
        best = tr.best_start(starts)[0]
        return [(a.name, s, float(c), s == best) for s, c, _ in starts]

    rows = [r for part in run_concurrently(one_axis, list(AXES)) for r in part]
    return spark.createDataFrame(rows, "axis string, seed int, cost double, chosen boolean")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per axis: training rows, trees and features of the fitted forest."""
    info = trained(spark, data_dir)
    rows = [
        (name, int(m.n_train), int(m.forest.getNumTrees), int(m.forest.numFeatures))
        for name, m in info["models"].items()
    ]
    return spark.createDataFrame(rows, "axis string, n_train bigint, n_trees int, n_features int")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    info = trained(spark, data_dir)
    parts = [tr.holdout_scores(m).select("axis", "reg_no", "member_no", "label", "p") for m in info["models"].values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forest_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's class-1 probability for each hold-out row."""
    return _holdout(spark, data_dir).select("axis", "reg_no", "member_no", "p")


def forest_holdout_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per axis: hold-out rows where the thresholded forest agrees with k-means."""
    h = _holdout(spark, data_dir)
    agree = (F.col("label") == (F.col("p") > 0.9).cast("int")).cast("int")
    return h.groupBy("axis").agg(
        F.count("*").alias("n_test"), F.sum(agree).cast("bigint").alias("n_agree")
    ).withColumn("agreement", F.col("n_agree") / F.col("n_test"))


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the four models; returns the metadata read back from each model folder."""
    info = trained(spark, data_dir)
    parts = [
        registry.read_meta(spark, registry.model_dir(info["root"], a.name, info["month"])) for a in AXES
    ]
    return spark.createDataFrame(
        [(p["axis"], p["model_month"], p["features"], int(p["n_trees"])) for p in parts],
        "axis string, model_month string, features string, n_trees int",
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with in-session and loaded models and counts rows whose probabilities differ."""
    info = trained(spark, data_dir)
    loaded = registry.load_axis_models(spark, info["root"], info["month"])
    rows = seg.segment_rows(_t(spark, data_dir).member_station())
    first = scoring.score_rows(rows, {n: m.forest for n, m in info["models"].items()})
    first = first.select(
        *[c for c in first.columns if not c.startswith(("p_", "flag_"))],
        *[F.col(f"p_{a.name}").alias(f"ref_p_{a.name}") for a in AXES],
    )
    return rp.compare_scores(scoring.score_rows(first, loaded))


def score_member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible row scored on all four axes with the saved models."""
    info = trained(spark, data_dir)
    models = registry.load_axis_models(spark, info["root"], info["month"])
    rows = seg.segment_rows(_t(spark, data_dir).member_station())
    return scoring.member_scores(scoring.score_rows(rows, models))


def monthly_report(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH,
                   model_month: str = MODEL_MONTH) -> DataFrame:
    """Scores with the saved models and replaces the month's rows of the published report."""
    from stationseg.jobs import run_monthly_report

    info = trained(spark, data_dir, model_month)
    target = work_dir(spark, "published", "station_report")
    return run_monthly_report(spark, _t(spark, data_dir), info["root"], month, model_month, target)


def next_month_model_check(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """Whether last month's segment models still hold on this month's customers.

    Models trained and saved on the earlier facts are set against clusters of the later
    ones. Every clustering is the best of ``n_init`` starts.
    """
    from stationseg.jobs import check_models

    params = tr.TrainParams(n_init=n_init)
    info = trained(spark, data_dir, PREVIOUS_MODEL_MONTH, params, "member_station_prev")
    return check_models(spark, _t(spark, data_dir).member_station(), info["root"], info["month"], params)


def predict_customer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a station loses each of its repeat customers by the next month; saves the model."""
    from stationseg.ml.customer_loss import LOSS_MODEL, predict_loss

    t = _t(spark, data_dir)
    scored, forest = predict_loss(t.member_station_prev(), t.member_station(), (PREVIOUS_REPORT_MONTH, REPORT_MONTH))
    registry.save_model(spark, work_dir(spark, "models"), LOSS_MODEL, PREVIOUS_REPORT_MONTH, forest)
    return scored


def segment_drift_between_model_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station shares under two model months, side by side, with the change.

    The two model sets are trained on the same facts with different seeds,
    which is what a monthly retrain on a stable customer base looks like;
    the comparison shows whether a retrain moves or flips segments.
    """
    from stationseg.jobs import segment_drift

    a = trained(spark, data_dir, MODEL_MONTH)
    b = trained(spark, data_dir, PREVIOUS_MODEL_MONTH, tr.TrainParams(kmeans_seed=2, forest_seed=2))
    return segment_drift(spark, _t(spark, data_dir), (a["root"], a["month"]), (b["root"], b["month"]))


# --- the card-approval feed ---------------------------------------------------


def validate_fuel_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check counts of the feed; rows with no amount, no litres or an orphan cancellation are quarantined."""
    from stationseg.streaming.feed import validate_fuel_txn as validate

    v = validate(_t(spark, data_dir).fuel_txn())
    v.quarantine.write.parquet(work_dir(spark, "quarantine", "fuel_txn"))
    return v.report


def txn_daily_station_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net sales per station from the feed, cancelled approvals removed."""
    from stationseg.streaming.feed import txn_daily_station_sales as daily

    return daily(_t(spark, data_dir).fuel_txn())
