"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from innledger.schema.spec import TableSpec

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    items: Sequence[Item],
    func: Callable[[Item], Result],
    get_dependencies: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> dict[Item, Result]:
    """Call ``func`` on each item in its own thread, once the item's dependencies have finished.

    Only dependencies listed earlier in ``items`` are awaited. If an item fails, its dependents are
    skipped, and the error is raised after the remaining items have finished.
    """

    def run_after(dependencies: list[Future[Result]], item: Item) -> Result:
        for future in dependencies:
            future.result()
        return func(item)

    futures: dict[Item, Future[Result]] = {}
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        for item in items:
            dependencies = [
                futures[dep] for dep in get_dependencies(item) if dep in futures
            ]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_after), dependencies, item
            )
    return {item: future.result() for item, future in futures.items()}


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``compute`` on first use and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def get() -> Result:
        with lock:
            return cached_compute()

    return get


def load_in_dependency_order(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    load_table: Callable[[TableSpec], Result],
) -> list[Result]:
    """Load each table as soon as its parents are loaded. ``specs`` must list parents first."""
    return list(
        run_concurrently(spark, specs, load_table, lambda spec: spec.parents).values()
    )
