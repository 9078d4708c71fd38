"""Reference SQL for DuckDB: the same results stated as plain SQL over the raw tables.

`cleaned_admissions.sql` re-states the cleaning and both star schemas as common
table expressions; each `<query>.sql` beside it selects one result from them.
They serve as an independent check of the Spark jobs: the tests run both
over the same Parquet tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources

BASE = "cleaned_admissions.sql"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def names() -> list[str]:
    """Queries with a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != BASE)


def with_base(body: str) -> str:
    """A select over the shared cleaned-admissions and star expressions."""
    base = "\n".join(l for l in _text(BASE).splitlines() if not l.startswith("--"))
    return f"WITH {base}\n{body}"


def expected_sql(name: str) -> str:
    """The full statement for one query: the shared base followed by its select."""
    return with_base("\n".join(l for l in _text(f"{name}.sql").splitlines() if not l.startswith("--")))


def all_expected_sql() -> dict[str, str]:
    return {n: expected_sql(n) for n in names()}
