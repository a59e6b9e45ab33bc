"""Helpers for running Spark actions concurrently and shipping Python code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all actions concurrently, so that each can use cores the others leave idle.

    Waits for all of them, then returns their results or raises the first failure.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
