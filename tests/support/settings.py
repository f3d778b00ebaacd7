"""Context manager for temporarily overriding Spark session configuration."""

from __future__ import annotations

from contextlib import contextmanager


@contextmanager
def settings(spark, overrides: dict):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
