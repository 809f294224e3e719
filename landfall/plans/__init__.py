"""End-to-end jobs over an export directory (see ``sources.export``), grouped into subpackages by workload.

Every job takes a SparkSession and the export directory, and returns a DataFrame. Jobs that write also
accept a ``lake_root``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be
expressed in plain SQL, the equivalent query is in a ``.sql`` file of the same name next to the job.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name. A job is any public function defined in one of this package's subpackages."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        if module.__package__ != __name__:
            functions = inspect.getmembers(module, inspect.isfunction)
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and name[0] != "_"
            }
    return jobs


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to ``job``, if any. It reads views named after the export's tables."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
