"""MinHash LSH banding: find items whose signatures match on an entire band.

Most buckets contain a single item, and each item belongs to dozens of buckets. Entries are therefore packed into
arrays for the shuffle, and only entries in buckets with multiple items are expanded into rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import (
    RaggedArray,
    group_indices,
    random_odd_multipliers,
    run_start_mask,
    mix64,
)
from curbflow.llm.frames import shard_count, stored
from curbflow.llm.tasks import map_groups, map_partitions
from curbflow.workspace import get_target_parallelism

ENTRIES_PER_SHARD = 500_000

# An entry's role within a batch: its bucket's only entry, the bucket's representative, or one of its other entries.
_ALONE, _DELEGATE, _FOLLOWER = range(3)
_BUCKET_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("member", "<i8"), ("role", "i1")])
_LEADER_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "member": pa.int64(), "leader": pa.int64()}
)

BucketFunction = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` coordinates each."""

    bands: int
    rows: int

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit bucket key."""
        weighted = signatures * random_odd_multipliers(
            self.coordinates, np.uint64, seed=0
        )
        return mix64(
            sum(weighted[:, row :: self.rows] for row in range(self.rows))
        ).view(np.int64)


def find_candidate_groups(
    items: DataFrame, buckets_of: BucketFunction, entries: int
) -> DataFrame:
    """Return candidate groups as ``leader`` and ``member`` rows. Items that share a bucket always share a group.

    ``items`` contains the id column ``member``, which duplicates may share, and the columns ``buckets_of`` needs to
    compute a batch's bucket keys. ``entries`` is the row count times the number of bands. A bucket's leader is its
    smallest member. Buckets with the same leader form one group, so similar items are not compared once per band.

    Each batch sends only one representative per bucket to that bucket's shard. The remaining members get their
    leader through a join, so no task has to hold an entire skewed bucket.
    """
    num_tasks = get_target_parallelism(items.sparkSession)
    shard_fn = partial(
        _shard_bucket_entries,
        buckets_of,
        num_tasks * shard_count(entries, num_tasks * ENTRIES_PER_SHARD),
    )
    # Sorting makes duplicates adjacent and keeps batches deterministic across task retries.
    packed = map_partitions(
        items.sortWithinPartitions("member"), shard_fn, "shard INT, entries BINARY"
    )
    packed = packed.repartitionById(num_tasks, "shard")
    results = stored(
        map_groups(
            packed,
            "shard",
            _find_leaders,
            "bucket BIGINT, member BIGINT, leader BIGINT",
        )
    )
    resolved, leaders, followers = (
        results.where(F.isnull(name)).drop(name)
        for name in ("bucket", "member", "leader")
    )
    pairs = resolved.unionByName(followers.join(leaders, "bucket").drop("bucket"))
    return stored(
        pairs.select(
            "leader", F.explode(F.array("leader", "member")).alias("member")
        ).distinct()
    )


def _shard_bucket_entries(
    buckets_of: BucketFunction, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(run_start_mask(batch["member"].to_numpy()))
        buckets = buckets_of(batch)
        by_bucket = group_indices(buckets.ravel())
        entries = np.empty(buckets.size, _BUCKET_ENTRY_DTYPE)
        entries["bucket"] = buckets.ravel()[by_bucket.values]
        entries["member"] = batch["member"].to_numpy()[
            by_bucket.values // buckets.shape[1]
        ]
        is_min_member = by_bucket.values == np.repeat(
            by_bucket.reduce(np.minimum, np.intp), by_bucket.sizes
        )
        entries["role"] = _FOLLOWER
        entries["role"][is_min_member] = np.where(
            by_bucket.sizes > 1, _DELEGATE, _ALONE
        )

        shard_keys = np.where(
            entries["role"] == _FOLLOWER, entries["member"], entries["bucket"]
        )
        shard_ids = (shard_keys % shards).astype(np.int32)
        by_shard = group_indices(shard_ids)
        packed = [
            group.tobytes()
            for group in by_shard.with_values(entries.take(by_shard.values)).rows()
        ]
        yield pa.record_batch(
            {
                "shard": shard_ids[by_shard.values[by_shard.offsets[:-1]]],
                "entries": packed,
            }
        )


def _find_leaders(parcels: pa.Table) -> pa.Table:
    """Return (member, leader), (bucket, leader) and (bucket, follower) rows, each with the unused column null."""
    entries = RaggedArray.of_bytes(parcels["entries"].combine_chunks()).values.view(
        _BUCKET_ENTRY_DTYPE
    )
    is_follower = entries["role"] == _FOLLOWER
    followers = entries.compress(is_follower)
    entries = entries.compress(~is_follower)
    by_bucket = group_indices(entries["bucket"])
    entries = entries.take(by_bucket.values)
    starts = by_bucket.offsets[:-1]
    leaders = np.minimum.reduceat(entries["member"], starts)
    has_followers = np.maximum.reduceat(entries["role"], starts) == _DELEGATE
    entry_leaders = np.repeat(leaders, by_bucket.sizes)
    is_non_leader = entries["member"] != entry_leaders
    results = (
        {
            "member": entries["member"][is_non_leader],
            "leader": entry_leaders[is_non_leader],
        },
        {
            "bucket": entries["bucket"][starts[has_followers]],
            "leader": leaders[has_followers],
        },
        {"bucket": followers["bucket"].copy(), "member": followers["member"].copy()},
    )
    return pa.concat_tables(
        [_LEADER_SCHEMA.empty_table(), *map(pa.table, results)],
        promote_options="default",
    )
