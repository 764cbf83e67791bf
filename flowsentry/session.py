"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JIT compiler skips larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Whole-stage codegen emits one method per stage, which takes the JVM seconds to optimise for a flow
# table. Pass this to ``build_session`` to avoid that warm-up in short jobs. Long jobs are faster
# without it, since it also disables columnar scans of wide tables.
QUICK_START_SETTINGS = {"spark.sql.codegen.maxFields": "32"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("flowsentry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group and are cancelled with it."""

    def __init__(self, spark: SparkSession, threads: int = MAX_CONCURRENT_JOBS):
        super().__init__(threads)
        self._spark = spark

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.shutdown(cancel_futures=exc_value is not None)

    def submit(self, job: Callable[..., Result], /, *args, **kwargs) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so small jobs use cores that large ones leave idle."""
    with JobPool(spark) as pool:
        return list(pool.map(job, items))
