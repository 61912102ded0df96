"""DuckDB reference queries for some jobs, over views named after the tables. Tests compare job output against them."""

from importlib import resources


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the given job."""
    return (
        resources.files(__name__)
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
