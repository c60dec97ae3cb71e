"""Temporarily override Spark session configuration within a ``with`` block."""

from contextlib import contextmanager

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
