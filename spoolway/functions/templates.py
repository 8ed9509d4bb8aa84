"""File name templates such as ``%HOST/part-%FILENUM_%TIME.txt``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spoolway.functions.paths import ColumnOrName, null_if_empty

# Template variables in substitution order, and the default format for %TIME.
VARIABLES = ("%HOST", "%PROCID", "%PEID", "%PELAUNCHNUM", "%TIME", "%FILENUM")
DEFAULT_TIME_FORMAT = "yyyyMMdd_HHmmss"

# Operator config columns that supply the first four variables.
RUNTIME_COLUMNS = (
    "runtime.host_name",
    "runtime.process_name",
    "runtime.element_no",
    "runtime.launch_count",
)

_TIME_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss", "SSS")


def format_time(
    timestamp: ColumnOrName, time_format: ColumnOrName | None = None
) -> Column:
    """Format a timestamp with a per-row pattern. Anything other than yyyy, MM, dd, HH, mm, ss and SSS is literal."""
    if time_format is None:
        return F.date_format(timestamp, DEFAULT_TIME_FORMAT)
    formatted = F.coalesce(null_if_empty(time_format), F.lit(DEFAULT_TIME_FORMAT))
    for field in _TIME_FIELDS:
        formatted = F.replace(formatted, F.lit(field), F.date_format(timestamp, field))
    return formatted


def expand_template(
    template: ColumnOrName,
    file_num: ColumnOrName,
    formatted_time: Column | None = None,
    runtime_columns: Sequence[ColumnOrName] | None = None,
) -> Column:
    """Substitute the variables that have a value provided; null values become empty strings.

    ``runtime_columns`` supplies the host name, process name, element number and launch count.
    """
    values = [
        *(runtime_columns or [None] * len(RUNTIME_COLUMNS)),
        formatted_time,
        file_num,
    ]
    for variable, value in zip(VARIABLES, values):
        if value is not None:
            template = F.replace(template, F.lit(variable), F.concat_ws("", value))
    return template


def is_invalid_template(template: ColumnOrName) -> Column:
    """True if a template contains ``%`` but no known variable. Unknown variables are allowed alongside a known one."""
    return F.contains(template, F.lit("%")) & ~F.rlike(
        template, F.lit("|".join(VARIABLES))
    )


def validate_template(template: str) -> None:
    """Raise ``ValueError`` if the template is empty or ``is_invalid_template`` would flag it."""
    if not template or (
        "%" in template and not any(variable in template for variable in VARIABLES)
    ):
        raise ValueError(
            f"{template!r} is not a file name template; the variables are {', '.join(VARIABLES)}"
        )
