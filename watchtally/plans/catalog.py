"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from watchtally.plans import (
    estimates,
    intake,
    metrics,
    predictions,
    recomputes,
    store,
    streams,
    users,
    viewing,
)

_JOB_MODULES = (intake, store, metrics, recomputes, streams)
_REPORT_MODULES = (users, viewing, estimates, predictions)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES + _REPORT_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
