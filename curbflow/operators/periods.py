"""Build range predicates that prune scans to the times in a batch, even when faulty clocks produce outliers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Range = tuple[int, int]


def compute_covering_ranges(rows: DataFrame, column: str) -> list[Range]:
    """Cover all values of ``column`` with at most 64 closed ranges, doubling in width away from the maximum."""
    age = rows.agg(F.max(column)).scalar() - F.col(column)
    by_age = rows.withColumn("_age", F.floor(F.log2(age + 1))).groupBy("_age")
    return [
        (low, high)
        for _, low, high in by_age.agg(F.min(column), F.max(column)).collect()
    ]


def overlaps_any_range(start_col: str, end_col: str, ranges: list[Range]) -> Column:
    """Return whether the interval between two columns overlaps any range. Supports Parquet predicate pushdown."""
    return reduce(
        or_,
        ((F.col(start_col) <= high) & (F.col(end_col) >= low) for low, high in ranges),
        F.lit(False),
    )
