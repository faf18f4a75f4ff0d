"""Join a large, possibly skewed table to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from curbflow.workspace import materialize, get_target_parallelism

# Lookup tables are narrow, so broadcasting this many rows takes a few tens of megabytes.
BROADCAST_ROWS = 500_000

# No key outside the 1,000 most frequent can account for more than 0.1% of the rows.
HOT_KEYS = 1000

_SALT_COLUMN = "_lookup_salt"


class LookupTable:
    """The smaller side of a join, materialized in ``rows`` with its row count in ``size``.

    Up to ``BROADCAST_ROWS`` it is broadcast. Beyond that, both sides are shuffled, except for rows with hot keys,
    which are broadcast-joined to the matching subset of the lookup. If that subset is also too large to
    broadcast, they use a salted join.

    For rows that contain arrays, ``weight`` gives the equivalent number of narrow rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: Column | None = None
    ):
        self.keys = list(keys)
        self.rows = materialize(rows)
        self.size = (
            self.rows.count()
            if weight is None
            else self.rows.agg(F.sum(weight)).first()[0] or 0
        )
        self._weight = weight

    def joined_to(
        self, rows: DataFrame, join_type: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Join ``rows``, as the left side, to the lookup. Supports inner joins and all left join types.

        For a large lookup, ``rows`` is scanned three times unless the caller passes ``skewed=False``.
        """
        if self.size <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self.rows), self.keys, join_type)
        if not skewed:
            return rows.join(self.rows.hint("merge"), self.keys, join_type)

        top_key_counts = (
            rows.groupBy(*self.keys).count().orderBy(F.desc("count")).limit(HOT_KEYS)
        )
        hot_keys = F.broadcast(materialize(top_key_counts.select(*self.keys)))
        hot_lookup = LookupTable(
            self.rows.join(hot_keys, self.keys, "left_semi"), self.keys, self._weight
        )
        hot_rows, other_rows = (
            rows.join(hot_keys, self.keys, how) for how in ("left_semi", "left_anti")
        )
        join_hot = (
            hot_lookup.joined_to
            if hot_lookup.size <= BROADCAST_ROWS
            else hot_lookup._salted_join
        )
        return join_hot(hot_rows, join_type).unionByName(
            self.joined_to(other_rows, join_type, skewed=False)
        )

    def _salted_join(self, rows: DataFrame, join_type: str) -> DataFrame:
        """Salt ``rows`` across all tasks and replicate the lookup per salt. Salts are stable across task retries."""
        num_salts = get_target_parallelism(rows.sparkSession)
        hash_columns = (
            rows[index]
            for index, field in enumerate(rows.schema)
            if isinstance(field.dataType, AtomicType)
        )
        salted = rows.withColumn(
            _SALT_COLUMN,
            F.pmod(F.hash(F.spark_partition_id(), *hash_columns), F.lit(num_salts)),
        )
        replicated = self.rows.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return salted.join(
            replicated.hint("merge"), [*self.keys, _SALT_COLUMN], join_type
        ).drop(_SALT_COLUMN)
