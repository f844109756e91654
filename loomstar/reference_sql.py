"""Plain-SQL statements of what several jobs compute, kept beside the code they describe.

Each ``.sql`` file in a package folder's ``sql/`` directory states one job's result
directly over the table names (``f_order``, ``d_customer``, ...), in portable SQL.
They are the yardstick the test suite compares the Spark jobs with.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("loomstar.plans", "loomstar.sources", "loomstar.operators")


def statements() -> dict[str, str]:
    """Every statement by name (the file name without ``.sql``)."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out


def statement(name: str) -> str:
    return statements()[name]
