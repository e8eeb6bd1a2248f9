"""Named queries that are ready to run over a folder of the standard tables.

Each takes a session and that folder and returns a DataFrame. The logic lives in the other
packages; a plan only chooses the tables and the default parameters.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from clickledger.plans import dashboard, events, jobs, reports

_USES_PREFIX = "-- uses: "


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Every plan by its name."""
    return {
        name: function
        for module in (jobs, events, dashboard, reports)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def reference_sql(name: str) -> str | None:
    """What a plan returns with its default parameters, in DuckDB's SQL; None if SQL cannot say.

    The statements are naive on purpose and serve to check the plans. ``cart_decisions`` and
    ``user_figures`` state the exact columns of two learned results. A first line
    ``-- uses: a, b`` brings in the common table expressions of ``sql/_a.sql`` and ``sql/_b.sql``.
    """
    folder = resources.files(__name__) / "sql"
    if not (folder / f"{name}.sql").is_file():
        return None
    text = (folder / f"{name}.sql").read_text("utf-8")
    header, _, statement = text.partition("\n")
    if not header.startswith(_USES_PREFIX):
        return text
    parts = header.removeprefix(_USES_PREFIX).split(", ")
    shared = ", ".join((folder / f"_{part}.sql").read_text("utf-8") for part in parts)
    return f"WITH {shared}SELECT * FROM (\n{statement})"
