"""Jobs: one function per analysis, taking ``(spark, data_dir)``.

Every job reads the raw tables below ``data_dir`` and returns a DataFrame;
nothing is collected.  Constants from the original analyses are the default
parameters.  ``statement(name)`` returns the DuckDB statement that states a
job's result independently, for cross-checking the Spark plan in tests.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL file ``{name}.sql`` stored next to the job modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """All stored statements by job name."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
