"""Numbers and instants given as text. Spark's casts alone accept more than a
feed may mean: ``1.5d`` and ``NaN`` as numbers, ``12:30`` as a time of today."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def decimal_number(text: Column) -> Column:
    """The text as a double, NULL unless it is a decimal number."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def instant(text: Column) -> Column:
    """The text as a timestamp, NULL unless it is an ISO-8601 date or instant."""
    return F.when(text.rlike(_INSTANT), text.try_cast("timestamp"))
