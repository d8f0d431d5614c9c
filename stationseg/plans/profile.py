"""The 18-column monthly station report.

``station_profile`` is one plan over a flagged frame (rule flags or model
flags). The station-level class counts are kept once (cached, or written to the
checkpoint folder): the exact medians read them three times and the final
join once, so the fact table is scanned for them only once.

Order of evaluation, which the report's figures depend on:

* member totals and station sales see **all** fact rows;
* shares see only eligible, scorable rows;
* the medians are taken over stations scored on all four axes **before**
  the master join, one vote per station, so stations missing from the
  master still move them and repeated master rows cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.operators import medians as med
from stationseg.operators import segments as seg
from stationseg.operators import stations as st
from stationseg.schemas import AXES, STATION_PROFILE_NAMES
from stationseg.session import cut_lineage


@dataclass
class Benchmarks:
    """The all-station medians of the four shares and the station count behind them."""

    n_stations: int | None
    values: dict[str, float | None]


def benchmarks(shares: DataFrame, count_stations: bool = True) -> Benchmarks:
    """Exact median of each share over the stations in ``shares`` (and their count, if asked)."""
    n, values = med.exact_medians(shares, [a.share for a in AXES], count_rows=count_stations)
    return Benchmarks(n, {a.median: values[a.share] for a in AXES})


def benchmark_frame(spark, b: Benchmarks) -> DataFrame:
    """The benchmarks as a one-row frame: n_stations and the four medians."""
    cols = ["regular_std_rto", "commute_std_rto", "full_std_rto", "weekend_std_rto"]
    return spark.createDataFrame(
        [tuple([b.n_stations] + [b.values[c] for c in cols])],
        "n_stations bigint, regular_std_rto double, commute_std_rto double, "
        "full_std_rto double, weekend_std_rto double",
    )


def rule_flagged(facts: DataFrame) -> DataFrame:
    """Eligible rows with the stand-in rule flags on all four axes."""
    return seg.rule_flags(seg.segment_rows(facts))


def station_counts(flagged: DataFrame, materialise: str = "cache") -> DataFrame:
    """Per-station class counts of all axes, kept for reuse.

    ``"cache"`` keeps the table (one row per station) in executor memory,
    recomputed from its short lineage if an executor is lost;
    ``"checkpoint"`` writes it to the shared checkpoint folder instead;
    ``"none"`` leaves it lazy.
    """
    counts = seg.station_class_counts(flagged)
    if materialise == "checkpoint":
        return cut_lineage(counts)
    if materialise == "cache":
        return counts.persist()
    return counts


def assemble_profile(
    facts: DataFrame, stations: DataFrame, counts: DataFrame, month: str, medians: bool = True
) -> DataFrame:
    """Report rows from materialised station counts, the facts and the master.

    Without ``medians`` the benchmark columns stay NULL and are not computed.
    """
    shares = seg.segment_shares(counts)
    b = benchmarks(shares, count_stations=False) if medians else Benchmarks(None, {a.median: None for a in AXES})
    coded = st.join_station_master(shares, stations)
    rows = st.join_station_sales(coded, st.station_sales(facts))
    rows = rows.withColumns(
        {
            "md_yearmonth": F.lit(month),
            **{name: F.lit(value).cast("double") for name, value in b.values.items()},
        }
    )
    return rows.select(*STATION_PROFILE_NAMES)


def station_profile(facts: DataFrame, stations: DataFrame, month: str, flagged: DataFrame | None = None,
                    medians: bool = True) -> DataFrame:
    """The monthly station report for ``month``.

    ``flagged`` supplies segment flags (``flag_<axis>`` per eligible row);
    by default the stand-in rule scorers are used. ``medians=False`` leaves the
    benchmarks out, for analyses that do not use them.
    """
    flagged = rule_flagged(facts) if flagged is None else flagged
    # Only the medians read the station counts several times.
    counts = station_counts(flagged, "cache" if medians else "none")
    return assemble_profile(facts, stations, counts, month, medians)
