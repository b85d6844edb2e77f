"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from duebook.session import run_concurrently
from duebook.sizing import (
    get_broadcast_threshold,
    estimate_bytes,
    estimate_broadcast_chunks,
    cache_metadata,
    get_shuffle_partitions,
)
from duebook.sources.scratch import materialize

# Skewed keys are split into salt buckets; this many buckets fill a balanced shuffle partition.
_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 50_000
_SAMPLE_BYTES_PER_BUCKET = 4 << 10
# Average rows per key combination above which it is cheaper to deduplicate keys before joining.
_MIN_ROWS_PER_KEY = 10
# Each chunk rescans the input, so the number of chunks must stay bounded as the data grows.
_MAX_BROADCAST_CHUNKS = 16
# Headroom for estimation error when sizing chunks.
_CHUNK_SAFETY_FACTOR = 1.2


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with one row per ``key``. Unmatched rows are dropped only if ``mandatory``.

    ``sized_by`` optionally gives its in-memory size in bytes, or a DataFrame that is at least as
    large and cheaper to measure.
    """

    table: DataFrame
    key: str
    mandatory: bool = False
    sized_by: DataFrame | int | None = None

    @property
    def how(self) -> str:
        """The join type."""
        return "inner" if self.mandatory else "left"

    @cached_property
    def parts(self) -> float:
        """The estimated number of broadcast-sized chunks needed to hold the table in memory."""
        if isinstance(self.sized_by, int):
            return self.sized_by / get_broadcast_threshold(self.table)
        sizing_df = self.table if self.sized_by is None else self.sized_by
        return estimate_broadcast_chunks(
            sizing_df, at_most=get_shuffle_partitions(sizing_df)
        )


def attach(
    rows: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[Column | str],
    regroup_by: tuple[str, ...] = (),
) -> DataFrame:
    """Join each lookup table to ``rows``.

    Tables within the broadcast threshold are broadcast. Larger tables use shuffle joins, which run
    first, while the rows are still narrow. Skewed keys are salted by the ``spread_by`` columns to
    distribute their rows across tasks.

    Shuffling breaks the input's clustering, so a partitioned write would produce a small file per
    task and partition. ``regroup_by`` names the columns to rebalance by after a shuffle join; a
    large group is still split across many tasks.
    """
    if large_lookups := _find_oversized_lookups(rows, lookups):
        sampling_jobs = (
            partial(frequent_keys, rows, lookup.key) for lookup in large_lookups
        )
        skewed_key_dfs = run_concurrently(rows.sparkSession, *sampling_jobs)
        rows = rows.withColumn("_spread", xxhash64(*spread_by) % _MAX_BUCKETS)
        for lookup, skewed_keys_df in zip(large_lookups, skewed_key_dfs, strict=True):
            rows = _salted_join(rows, lookup, skewed_keys_df)
        rows = rows.drop("_spread")
        rows = rows.hint("rebalance", *regroup_by) if regroup_by else rows
    for lookup in lookups:
        if lookup not in large_lookups:
            rows = rows.join(broadcast(lookup.table), lookup.key, lookup.how)
    return rows


def attach_lazily(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Like ``attach``, but for views, which must not scan ``rows`` before a query filters them.

    Skewed keys are therefore left to adaptive query execution, which splits them at runtime.
    """
    large_lookups = _find_oversized_lookups(rows, lookups)
    for lookup in sorted(lookups, key=lambda x: x not in large_lookups):
        lookup_df = lookup.table if lookup in large_lookups else broadcast(lookup.table)
        rows = rows.join(lookup_df, lookup.key, lookup.how)
    return rows


def attach_repeating(
    rows: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[Column | str],
    regroup_by: tuple[str, ...] = (),
) -> DataFrame:
    """Like ``attach``, but optimized for repeated join keys, as in daily contract snapshots.

    Each large table requires a full shuffle. With several large tables and frequently repeated
    keys, only the distinct key combinations go through those shuffles, and ``rows`` through one.
    """
    large_lookups = _find_oversized_lookups(rows, lookups)
    join_keys = tuple(lookup.key for lookup in large_lookups)
    if len(large_lookups) < 3 or not _estimate_key_cardinality(rows, join_keys):
        return attach(rows, *lookups, spread_by=spread_by, regroup_by=regroup_by)

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_keys", struct(*join_keys)).drop(*join_keys)

    enriched_keys_df = attach(
        materialize(rows.select(*join_keys).distinct()),
        *large_lookups,
        spread_by=join_keys,
    )
    combined_lookup = Lookup(
        materialize(pack_keys(enriched_keys_df)), "_keys", mandatory=True
    )
    small_lookups = (lookup for lookup in lookups if lookup not in large_lookups)
    joined_df = attach(
        pack_keys(rows),
        combined_lookup,
        *small_lookups,
        spread_by=spread_by,
        regroup_by=regroup_by,
    )
    return joined_df.select("*", "_keys.*").drop("_keys")


def split_for_broadcast(
    rows: DataFrame, *lookups: Lookup, into: str
) -> list[tuple[DataFrame, list[DataFrame]]]:
    """Split ``rows`` into chunks, each paired with lookup tables small enough to broadcast.

    Rows are hash-partitioned by their join keys, and each chunk gets the subset of every large
    table that it references. The subsets are written to the new directory ``into``. Joining chunk
    by chunk then avoids shuffling ``rows``. If keys rarely repeat or too many chunks are needed, a
    shuffle is cheaper and everything is returned as a single chunk.
    """
    large_lookups = _find_oversized_lookups(rows, lookups)
    join_keys = tuple(lookup.key for lookup in large_lookups)
    num_chunks = 0
    if large_lookups and (cardinality := _estimate_key_cardinality(rows, join_keys)):
        chunks_per_row = max(
            lookup.parts / max(lookup.table.count(), 1) for lookup in large_lookups
        )
        num_chunks = ceil(cardinality * chunks_per_row * _CHUNK_SAFETY_FACTOR)
    if not 0 < num_chunks <= _MAX_BROADCAST_CHUNKS:
        return [(rows, [lookup.table for lookup in lookups])]

    chunk_id = pmod(xxhash64(*join_keys), lit(num_chunks)).cast("int")
    keys_df = materialize(
        rows.select(*join_keys).distinct(), f"{into}/keys"
    ).withColumn("_part", chunk_id)

    def split_lookup(lookup: Lookup) -> list[DataFrame]:
        if lookup not in large_lookups:
            return [lookup.table] * num_chunks
        matched_df = lookup.table.join(
            keys_df.select(lookup.key, "_part").distinct(), lookup.key
        )
        matched_df.write.partitionBy("_part").parquet(
            path := f"{into}/table-{large_lookups.index(lookup)}"
        )
        matched_df = rows.sparkSession.read.schema(matched_df.schema).parquet(path)
        return [
            matched_df.where(col("_part") == i).drop("_part") for i in range(num_chunks)
        ]

    lookup_chunks = run_concurrently(
        rows.sparkSession, *(partial(split_lookup, lookup) for lookup in lookups)
    )
    return [
        (rows.where(chunk_id == i), [chunks[i] for chunks in lookup_chunks])
        for i in range(num_chunks)
    ]


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the skewed keys (``_frequent``) and the number of salt buckets for each (``_ways``).

    A key is skewed if it exceeds one bucket's share of a sample, so there are always fewer than
    ``_MAX_BUCKETS`` such keys. Sampling affects only load balancing, never the join result.
    """
    num_buckets = min(
        get_shuffle_partitions(rows) * _BUCKETS_PER_PARTITION, _MAX_BUCKETS
    )
    keys_df = rows.select(col(key).alias("_frequent"))
    fraction = num_buckets * _SAMPLE_BYTES_PER_BUCKET / max(estimate_bytes(keys_df), 1)
    counts_df = keys_df.sample(min(fraction, 1.0), seed=0).groupBy("_frequent").count()
    share = col("count") / counts_df.agg(F.sum("count")).scalar()
    return cache_metadata(
        counts_df.select("_frequent", F.ceil(share * num_buckets).alias("_ways")).where(
            "_ways > 1"
        )
    )


def _find_oversized_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    chunk_counts = run_concurrently(
        rows.sparkSession, *(partial(getattr, lookup, "parts") for lookup in lookups)
    )
    return [
        lookup for lookup, count in zip(lookups, chunk_counts, strict=True) if count > 1
    ]


def _estimate_key_cardinality(
    rows: DataFrame, join_keys: tuple[str, ...]
) -> int | None:
    """Estimate the number of distinct key combinations; return ``None`` if they rarely repeat."""
    num_rows, cardinality = rows.agg(
        F.count("*"), approx_count_distinct(xxhash64(*join_keys))
    ).first()
    return cardinality if num_rows > cardinality * _MIN_ROWS_PER_KEY else None


def _salted_join(
    rows: DataFrame, lookup: Lookup, skewed_keys_df: DataFrame
) -> DataFrame:
    def with_bucket_count(df: DataFrame) -> DataFrame:
        join_condition = col(lookup.key).eqNullSafe(col("_frequent"))
        return df.join(broadcast(skewed_keys_df), join_condition, "left").drop(
            "_frequent"
        )

    num_buckets = coalesce("_ways", lit(1))
    salted_df = with_bucket_count(rows).withColumn(
        "_salt", pmod("_spread", num_buckets)
    )
    replicated_df = with_bucket_count(lookup.table).withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    # A shuffle hash join avoids sorting, but each partition of the lookup must fit in task memory.
    if lookup.parts <= get_shuffle_partitions(rows):
        replicated_df = replicated_df.hint("shuffle_hash")
    joined_df = salted_df.drop("_ways").join(
        replicated_df.drop("_ways"), [lookup.key, "_salt"], lookup.how
    )
    return joined_df.drop("_salt")
