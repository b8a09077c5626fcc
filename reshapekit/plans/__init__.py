"""Built-in jobs for a feed archive (see :mod:`reshapekit.sources.archive`), grouped by feed.

A *job* takes a session and the archive directory and returns a DataFrame. Jobs that write files
use a new working directory unless ``output`` is given. A *stream* takes a session, a landing
directory for incoming files and an output directory. Each ``*_sql`` module holds DuckDB reference
queries that the tests use to independently verify the corresponding module's results.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from reshapekit.plans import (
    codes,
    deliveries,
    devices,
    exports,
    messages,
    people,
    places,
    postings,
    products,
    versions,
)
from reshapekit.streaming.streams import Stream

FEED_MODULES = (
    codes,
    deliveries,
    devices,
    exports,
    messages,
    people,
    places,
    postings,
    products,
    versions,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return _discover_public_functions(["spark", "data_dir"])


def all_streams() -> dict[str, Callable[..., Stream]]:
    """Return all streams, keyed by function name without the ``follow_`` prefix."""
    functions = _discover_public_functions(["spark", "landing", "output"])
    return {
        name.removeprefix("follow_"): function for name, function in functions.items()
    }


def _discover_public_functions(leading_params: list[str]) -> dict[str, Callable]:
    return {
        name: function
        for module in FEED_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(signature(function).parameters)[: len(leading_params)]
        == leading_params
    }
