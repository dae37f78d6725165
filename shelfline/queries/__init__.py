"""Expose every job and report as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of input tables. If a job publishes files, its query is a dry run that runs the
whole job and writes to a scratch folder; use ``shelfline.jobs`` or the command line to keep the files.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.queries import (
    audit_steps,
    audits,
    extract_steps,
    extracts,
    feed_steps,
    feeds,
    insights,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        extracts,
        feeds,
        audits,
        quality,
        insights,
        streams,
        extract_steps,
        feed_steps,
        audit_steps,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
