"""Job entry points. Each reads its tables from ``data_dir``, runs a plan and returns the result.

Jobs that write tables also accept ``output_dir``. Rerunning with the same directory overwrites
those tables. If it is unset, each run writes to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries. The tests
compare the results of the two.
"""

from panelwright.jobs import (
    downloads,
    figures,
    indicators,
    models,
    policy,
    sample,
    sources,
)
from panelwright.jobs.registry import JOBS

__all__ = [
    "JOBS",
    "downloads",
    "figures",
    "indicators",
    "models",
    "policy",
    "sample",
    "sources",
]
