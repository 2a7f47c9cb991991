"""SQL statements of what jobs compute, kept beside them as ``sql/*.sql``.

Each file states a job's result in plain SQL over the staged tables as
views named after them; tests run it with DuckDB on small data and compare
it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


#: Shared common-table-expression fragments, spliced in where a statement
#: writes ``/*name*/``: the sales fact, the per-customer RFM steps, and row
#: counts of the staged and the warehouse tables.
FRAGMENTS = ("fact", "days", "counts", "wcounts")


def _read(name: str) -> str:
    return resources.files("spokewise.plans").joinpath("sql", f"{name}.sql").read_text()


def job_sql(name: str) -> str:
    """Full text of ``sql/<name>.sql`` with its shared fragments spliced in."""
    return expand(_read(name))


def expand(text: str) -> str:
    """``text`` with every ``/*fragment*/`` marker replaced by its CTEs."""
    for frag in FRAGMENTS:
        marker = f"/*{frag}*/"
        if marker in text:
            name = "warehouse_counts" if frag == "wcounts" else frag
            text = text.replace(marker, _read(f"_{name}").strip())
    return text


def all_job_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    folder = resources.files("spokewise.plans").joinpath("sql")
    return {p.name[:-4]: job_sql(p.name[:-4]) for p in folder.iterdir()
            if p.name.endswith(".sql") and not p.name.startswith("_")}
