"""DuckDB SQL stating the expected result of some queries, as independent checks.

Each ``<query>.sql`` file is a SELECT over the raw feeds (registered as views
under their table names) that reads the clean layer from the shared
``clean_layer.sql`` prelude of common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "clean_layer")


BUILDS_ON = "-- builds on: "
KPI_FINAL = "\nSELECT l.date, l.date_key, l.kpi_name"


def _as_cte(name: str) -> str:
    """The body of ``name`` turned into extra common table expressions ending in ``name``."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    ctes, final = body.rsplit(KPI_FINAL, 1)
    return f"{ctes}, {name} AS ({KPI_FINAL.strip()}{final})"


def statement(name: str) -> str:
    """Full SQL for ``name``: the clean-layer prelude followed by the query body.

    A body whose first line is ``-- builds on: kpi_daily`` reads the daily
    KPI table, whose statement is inlined as a common table expression.
    """
    prelude = (_HERE / "clean_layer.sql").read_text().strip()
    body = (_HERE / f"{name}.sql").read_text().strip()
    if body.startswith(BUILDS_ON):
        first, body = body.split("\n", 1)
        prelude = f"{prelude}\n{_as_cte(first[len(BUILDS_ON):].strip())}"
    return f"{prelude}\n{body}"
