"""Reuse of large column expressions across DataFrames."""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(builder):
    """Memoize a Column builder per active SparkContext.

    A Column built from column names is an unresolved expression, valid for
    any DataFrame that has those columns; building the larger ones takes
    thousands of calls into the JVM, which every micro-batch would otherwise
    repeat.  Results are keyed by the JVM context, so a new session rebuilds.
    """
    cache: dict = {}

    @functools.wraps(builder)
    def wrapped(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc._jsc) if sc is not None else None, args)
        if key not in cache:
            cache[key] = builder(*args)
        return cache[key]

    return wrapped
