"""Reference SQL, in DuckDB's dialect, stating what each query returns over the
model tables registered as views under their names. Tests compare the Spark
jobs with these statements; the parameters written in them are the jobs'
standing parameters."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
