"""Expected-result SQL for the relational queries, as plain text over the input tables.

Each ``<query>.sql`` file holds the final ``SELECT`` of one query. Its first
line may name shared common-table-expression files to put in front of it
(``-- include: a b c``); ``query_sql`` joins them into one ``WITH`` clause.
The text is standard SQL over tables named ``member_station``,
``station_master``, ``area_codes`` and ``fuel_txn``, used by the tests to
check the Spark plans against an independent engine.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include:"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def query_sql(name: str) -> str:
    """The complete SQL text of query ``name``."""
    text = _text(name)
    first = text.splitlines()[0] if text else ""
    body = _body(name)
    if not first.startswith(_INCLUDE):
        return body
    parts = first[len(_INCLUDE) :].split()
    ctes = ",\n".join(_body(p) for p in parts)
    if body.startswith(","):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    out = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql") and entry.read_text(encoding="utf-8").startswith(_INCLUDE):
            out.append(n[: -len(".sql")])
    return sorted(out)
