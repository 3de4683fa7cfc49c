"""Registry of all named queries, used by the CLI."""

import inspect

from cabinpulse.plans import (
    candidates,
    holdout,
    preparation,
    profiling,
    search,
    serving,
    splitting,
    streams,
    synthesis,
    tracking,
    training,
)

_QUERY_MODULES = (
    preparation,
    splitting,
    profiling,
    training,
    candidates,
    search,
    holdout,
    tracking,
    synthesis,
    serving,
    streams,
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
