"""DuckDB SQL that states what a query returns, kept beside each operator
module as ``<query>.sql``.

The SQL reads the stored tables registered as views under their own names.
Shared CTE chains live in ``<name>.cte.sql`` and are spliced in as
``${name}``; ``${r4(expr)}`` expands to the four-place half-away rounding
used by the operators; ``${as_of}`` is the build instant, or the incident
check instant when the file starts with ``-- as_of: incidents``.  A file that
starts with ``-- history: whole`` reads the history without a lookback.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_R4 = re.compile(r"\$\{r4\((.*?)\)\}", re.S)


def _r4(match: re.Match) -> str:
    x = match.group(1)
    return f"(sign(({x})) * floor(abs(({x})) * 10000.0 + 0.5000001) / 10000.0 + 0.0)"


def _instants() -> dict[str, str]:
    from velodock.plans.jobs import BUILD_AS_OF, INCIDENTS_AS_OF

    fmt = "%Y-%m-%d %H:%M:%S+00"
    return {"build": BUILD_AS_OF.strftime(fmt), "incidents": INCIDENTS_AS_OF.strftime(fmt)}


def _render(text: str, fragments: dict[str, str], as_of: str, lookback_days: int = 2) -> str:
    for name, body in fragments.items():
        text = text.replace("${" + name + "}", body)
    text = _R4.sub(_r4, text)
    return text.replace("${as_of}", as_of).replace("${lookback_us}", str(lookback_days * 86_400_000_000))


def _fragments() -> dict[str, str]:
    return {p.name[: -len(".cte.sql")]: p.read_text() for p in sorted(_ROOT.rglob("*.cte.sql"))}


def render_sql(text: str) -> str:
    """Expand shared CTEs, rounding and instants in one SQL text."""
    which = "incidents" if text.startswith("-- as_of: incidents") else "build"
    if text.startswith("-- history: whole"):
        return _render(text, _fragments(), "9999-01-01 00:00:00+00", lookback_days=10_000_000)
    return _render(text, _fragments(), _instants()[which])


def oracle_queries() -> dict[str, str]:
    """Every query's oracle SQL, keyed by query name."""
    files = sorted(p for p in _ROOT.rglob("*.sql") if not p.name.endswith(".cte.sql"))
    return {p.stem: render_sql(p.read_text()) for p in files}
