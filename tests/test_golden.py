"""A hand-worked report: the filter bounds and the order of totals, medians and sales.

The rows are made up for the test. Member A's total includes a row that is
not eligible (so A is not a regular), station 003 is missing from the
master but still moves the medians, 004 has no eligible row, 009 has no
facts, and station 005's short area code is kept whole.
"""

from __future__ import annotations

import pandas as pd
from builders import facts, from_lines, stations
from framecheck import assert_same_rows

from stationseg.plans.profile import station_profile
from stationseg.schemas import STATION_PROFILE_NAMES

FACTS = """
001,A,6,8,1000,-10,3,6,6,0,6,2
001,B,10,80,1000,-10,1,10,2,8,10,1
001,C,8,81,1000,-10,8,8,8,0,8,1
002,A,5,40,1100,20,5,5,5,0,6,2
002,D,8,20,1100,20,6,8,7,1,8,1
003,E,6,50,1200,0,0,6,0,6,6,1
004,F,7,7,1000,0,0,7,7,0,7,1
005,G,9,40,1000,0,9,9,9,0,9,1
"""

MASTER = [("001", "0111012345"), ("002", "1168010100"), ("004", "2611010100"), ("005", "411"), ("009", "5011010100")]

EXPECTED = [
    ("202011", "001", "01110", 1496000, 24, 56333.333333, 8.0, 56.333333, 1000.0, -10.0, 0.5, 0.5, 0.5, 0.5, 0.75, 0.75, 0.25, 1.0),
    ("202011", "002", "11680", 396000, 13, 33000.0, 6.5, 30.0, 1100.0, 20.0, 1.0, 0.0, 0.0, 1.0, 0.75, 0.75, 0.25, 1.0),
    ("202011", "005", "411", 360000, 9, 40000.0, 9.0, 40.0, 1000.0, 0.0, 1.0, 1.0, 0.0, 1.0, 0.75, 0.75, 0.25, 1.0),
]


def test_golden_report(spark):
    got = station_profile(facts(spark, from_lines(FACTS)), stations(spark, MASTER), "202011").toPandas()
    assert_same_rows(got, pd.DataFrame(EXPECTED, columns=STATION_PROFILE_NAMES))
