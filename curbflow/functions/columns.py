"""General-purpose helpers for column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(and_, conditions)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows in a group that match the condition; return 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))
