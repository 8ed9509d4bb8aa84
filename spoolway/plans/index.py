"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spoolway.plans import (
    formats,
    live,
    reading,
    reports,
    scanning,
    sinks,
    streams,
    transfers,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (scanning, reading, formats, sinks, transfers, reports, streams, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
