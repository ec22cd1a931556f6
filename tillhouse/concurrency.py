"""Run independent Spark jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Submit = Callable[..., Future]

MAX_CONCURRENT_JOBS = 12


@contextmanager
def concurrent_jobs(spark: SparkSession) -> Iterator[Submit]:
    """Yield ``submit(func, *args)``, which runs a job in a thread pool after resolving any futures in ``args``.

    A job's exception is raised when its result is requested. Exiting the context waits for all jobs.
    """

    def run_job(func: Callable[..., Result], *args: object) -> Result:
        return func(*(arg.result() if isinstance(arg, Future) else arg for arg in args))

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(run_job), func, *args
        )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    with concurrent_jobs(spark) as submit:
        futures = [submit(job, item) for item in items]
        return [future.result() for future in futures]
