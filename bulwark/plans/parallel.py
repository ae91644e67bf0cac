"""Submitting independent Spark jobs together.

Stages that do not depend on each other (normalising separate sources,
checking separate snapshots, writing separate marts) are small jobs at the
start of a run; submitting them from a few threads lets the scheduler run
their tasks side by side instead of leaving executors idle between jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_WORKERS = 6


def run_concurrently(tasks: Mapping[str, Callable[[], T]],
                     workers: int = DEFAULT_WORKERS) -> dict[str, T]:
    """Run each task in a thread pool; return results by name (errors re-raised)."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
