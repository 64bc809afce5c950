"""Registry of predefined queries, keyed by name for the CLI."""

import inspect

from tillhouse.queries import (
    analytics,
    extract,
    incremental,
    jobs,
    loading,
    metrics,
    models,
    predictions,
    quality,
    streams,
)

QUERIES = {
    name: function
    for module in (
        jobs,
        extract,
        loading,
        models,
        quality,
        metrics,
        analytics,
        incremental,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
