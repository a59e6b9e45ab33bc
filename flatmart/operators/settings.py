"""Temporary session config overrides for settings that Spark does not expose per query."""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_active_overrides: defaultdict[tuple[SparkSession, str], list[int]] = defaultdict(list)


@contextmanager
def override_default_conf(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    """Override `setting` unless the user has set it. Overlapping overrides use the largest `value`."""
    key = spark, setting
    with _lock:
        should_override = (
            key in _active_overrides or spark.conf.get(setting, None) is None
        )
        if should_override:
            _active_overrides[key].append(value)
            spark.conf.set(setting, max(_active_overrides[key]))
    try:
        yield
    finally:
        if should_override:
            with _lock:
                _active_overrides[key].remove(value)
                if _active_overrides[key]:
                    spark.conf.set(setting, max(_active_overrides[key]))
                else:
                    del _active_overrides[key]
                    spark.conf.unset(setting)
