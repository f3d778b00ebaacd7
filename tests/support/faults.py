"""Fault injection helpers that simulate job crashes and lost shuffle output."""

from __future__ import annotations

import threading
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping(cls: type, method_name: str, at_call: int = 1, after_it: bool = False):
    """Inject a failure into call number ``at_call`` of a method and expect the block to raise it.

    The error is raised before the method runs, or after it completes if ``after_it`` is set.
    """
    original = getattr(cls, method_name)
    call_counter = count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after_it:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(cls, method_name, failing_method)
        yield


@contextmanager
def losing_shuffles(spark, every_seconds: float, times: int):
    """Periodically unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
