"""Fault injection helpers for commit failures and shuffle output loss."""

import threading
from contextlib import contextmanager
from unittest.mock import patch

from flowglass.sources import filesystem


class Stopped(Exception):
    """Raised to simulate an application crash."""


def fail_at_commit(table_name: str, after: bool = False):
    """Raise ``Stopped`` just before, or just ``after``, the table in directory ``table_name`` publishes a commit."""
    original_publish = filesystem.publish_text

    def publish_with_failure(spark, path, text):
        should_fail = f"/{table_name}/commits/" in path
        if after or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise Stopped(path)

    return patch.object(filesystem, "publish_text", publish_with_failure)


@contextmanager
def losing_shuffle_output(spark, times: int = 20, every_seconds: float = 0.15):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def unregister_shuffle_output():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    injector_thread = threading.Thread(target=unregister_shuffle_output)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
