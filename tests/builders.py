"""Small fact and master frames built by the tests; all their rows are made up for the tests."""

from __future__ import annotations

from stationseg import schemas


def facts(spark, rows: list[dict]):
    """member_station rows from partial dicts; litres, prices and amounts follow from the given ones.

    Keys: reg_no, member_no, app_cnt, avg_oil_amt, avg_oil_prc, oil_prc_diff, commute, all_day,
    weekday, weekend, max_reg_use_cnt, use_reg_cnt. Missing keys are NULL.
    """
    out = []
    for r in rows:
        cnt, litres, prc = r.get("app_cnt"), r.get("avg_oil_amt"), r.get("avg_oil_prc")
        oil = cnt * litres if cnt is not None and litres is not None else None
        amt = int(round(oil * prc)) if oil is not None and prc is not None else None
        avg_amt = litres * prc if litres is not None and prc is not None else None
        diff = r.get("oil_prc_diff")
        gungu = prc - diff if prc is not None and diff is not None else None
        full = {
            "reg_no": r.get("reg_no"), "app_amt": amt, "app_cnt": cnt, "all_day": r.get("all_day"),
            "member_no": r.get("member_no"), "weekday": r.get("weekday"), "weekend": r.get("weekend"),
            "avg_app_amt": None if avg_amt is None else float(avg_amt),
            "avg_oil_amt": None if litres is None else float(litres),
            "avg_oil_prc": None if prc is None else float(prc), "commute": r.get("commute"),
            "gungu_avg_prc": None if gungu is None else float(gungu),
            "max_reg_use_cnt": r.get("max_reg_use_cnt"),
            "oil_amt": None if oil is None else float(oil),
            "oil_prc_diff": None if diff is None else float(diff), "use_reg_cnt": r.get("use_reg_cnt"),
        }
        full.update({k: v for k, v in r.items() if k in ("app_amt", "avg_app_amt", "oil_amt", "gungu_avg_prc")})
        out.append(tuple(full[n] for n in schemas.MEMBER_STATION_NAMES))
    return spark.createDataFrame(out, schemas.MEMBER_STATION)


def stations(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.STATIONS)


COLS = ["reg_no", "member_no", "app_cnt", "avg_oil_amt", "avg_oil_prc", "oil_prc_diff", "commute",
        "all_day", "weekday", "weekend", "max_reg_use_cnt", "use_reg_cnt"]


def from_lines(text: str) -> list[dict]:
    """Parse 'a,b,...' lines in COLS order into dicts (numbers as int or float)."""
    out = []
    for line in text.strip().splitlines():
        vals = line.split(",")
        d = {}
        for k, v in zip(COLS, vals):
            if k in ("reg_no", "member_no"):
                d[k] = v
            else:
                d[k] = float(v) if k in ("avg_oil_amt", "avg_oil_prc", "oil_prc_diff") else int(v)
        out.append(d)
    return out
