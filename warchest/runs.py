"""Helpers for running job steps: concurrent execution, a single retry and persistent progress tracking."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from warchest.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)

MAX_CONCURRENT_STEPS = 10


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``step`` on the items concurrently, so that small tables use the cores a large one leaves idle.

    Every item is processed even if another fails; the first exception is re-raised at the end.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(inherit_job_group(step), item) for item in items]
    return [future.result() for future in futures]


def run_sequentially(
    step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``step`` on each item in order, with the same error handling as ``run_concurrently``."""
    results, errors = [], []
    for item in items:
        try:
            results.append(step(item))
        except Exception as error:
            errors.append(error)
    if errors:
        raise errors[0]
    return results


def run_with_retry(step: Callable[[], Result], label: str) -> Result:
    """Run an idempotent ``step``, retrying once on failure."""
    try:
        return step()
    except Exception:
        log.warning("%s failed; trying once more", label, exc_info=True)
        return step()


class ProgressTracker:
    """Track a job's completed steps with one empty marker file each, so that a restart can skip them."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._finished = set(folder.names())

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._finished))

    def __contains__(self, step: str) -> bool:
        return step in self._finished

    def finish(self, step: str) -> None:
        self._folder.write_text(step, "")
        self._finished.add(step)
