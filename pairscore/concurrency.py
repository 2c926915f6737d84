"""Run independent Spark jobs concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the actions in threads (one each by default) under the caller's job group. Return results in input order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
