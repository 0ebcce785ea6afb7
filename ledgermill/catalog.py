"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module, resources

from pyspark.sql import DataFrame

_PACKAGES = (
    "operators.ingest",
    "operators.revenue",
    "operators.users",
    "operators.features",
    "operators.kpis",
    "operators.reports",
    "operators.compliance",
    "operators.network",
    "operators.experiments",
    "operators.models",
    "streaming",
)


@dataclass(frozen=True)
class Job:
    """A public function in a ``queries`` module that takes a session and a data directory."""

    run: Callable[..., DataFrame]

    @property
    def name(self) -> str:
        return self.run.__name__

    @property
    def package(self) -> str:
        return self.run.__module__.rpartition(".")[0]

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def options(self) -> list[inspect.Parameter]:
        """The job's additional parameters. Without an ``output_dir``, output is written to a new shared directory."""
        return list(inspect.signature(self.run).parameters.values())[2:]

    @property
    def plain_sql(self) -> str | None:
        """The equivalent DuckDB query, not optimised for scale, or None if the job cannot be expressed in SQL."""
        path = resources.files(self.package) / f"{self.name}.sql"
        return path.read_text(encoding="utf-8") if path.is_file() else None


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in _PACKAGES:
        module = import_module(f"ledgermill.{package}.queries")
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = Job(value)
    return jobs
