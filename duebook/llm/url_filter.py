"""Allow or block URLs by host and path rules, using a sort-merge range join.

The join key is the host with its labels reversed: ``www.example.com`` becomes ``com.example.www.``.
A host and its subdomains therefore form one key interval, and intervals nest. URLs and rules are
range-partitioned on the same bounds and sorted together. Each range is then scanned with a stack of
the hosts whose interval contains the current key.

Neither side is broadcast. Each rule is replicated to every range its interval overlaps, and one
host's URLs may span several ranges, which avoids skew. A task only keeps the rules for the hosts on
its stack in memory.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from duebook.llm.sampling import hashed_sample
from duebook.llm.tasks import PassthroughColumns, Columns, with_computed_columns
from duebook.llm.texts import ascii_lower
from duebook.sizing import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 20_000

# A range boundary: the host key and a hash salt that orders URLs within that host.
Bound = tuple[str, int]


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains when
    its path is a prefix of the URL's. The longest match (host plus path) wins, with ties broken by
    the longer host, then in favour of ``block``. Unmatched URLs get the ``default`` verdict. A null
    rule path is treated as empty, and rules with a null host or verdict are ignored. Every input
    row gets a verdict, including duplicates.
    """
    passthrough = PassthroughColumns(pages)
    url = coalesce(passthrough.alias("url"), lit(""))
    other_cols = passthrough.all_but(["host", "path", "rule", "verdict"])
    # Salt with the partition id too: it spreads duplicate rows and is stable across task retries.
    salt = xxhash64(
        *(col(name).cast("string") for name in other_cols), spark_partition_id()
    )
    urls = passthrough.rows.select(
        *other_cols,
        ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        salt.alias("draw"),
    ).withColumn("key", _reverse_host_key("host"))
    rules = (
        rules.dropna(subset=["host", "verdict"])
        .fillna("", "path")
        .groupBy(ascii_lower(col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("says"))
        .withColumn("key", _reverse_host_key("host"))
    )

    combined_df = urls.unionByName(rules, allowMissingColumns=True)
    combined_df = combined_df.withColumn("place", struct("key", "draw"))
    ranges_df = with_computed_columns(
        combined_df,
        "place",
        partial(_find_overlapping_ranges, _sample_range_bounds(urls)),
        "ranges array<int>",
    )
    sorted_df = (
        ranges_df.withColumn("range", explode("ranges"))
        .drop("place", "ranges", "draw")
        .repartition("range")
        .sortWithinPartitions("range", "key", isnull("says"), "path")
    )
    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL("rule string, verdict string")]
    )
    verdicts_df = sorted_df.mapInArrow(_sweep_rules, schema).fillna(default, "verdict")
    return passthrough.restore(
        verdicts_df.select(*other_cols, "host", "path", "rule", "verdict")
    )


def _reverse_host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _sample_range_bounds(urls: DataFrame) -> list[Bound]:
    """Estimate bounds for evenly sized key ranges. Sampling affects balance, not correctness."""
    sample_size = (
        min(4 * get_shuffle_partitions(urls), _MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    keys_df = urls.select("key", "draw", monotonically_increasing_id().alias("row"))
    sample = hashed_sample(keys_df, sample_size, xxhash64("row")).drop("row").collect()
    return sorted(map(tuple, sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_overlapping_ranges(bounds: list[Bound], places: pa.StructArray) -> Columns:
    def get_range_ids(key: str, salt: int | None) -> list[int]:
        if salt is not None:
            return [bisect_right(bounds, (key, salt))]
        # ``com/`` is the exclusive upper bound for keys with the prefix ``com.``.
        return list(
            range(
                bisect_left(bounds, (key,)), bisect_left(bounds, (f"{key[:-1]}/",)) + 1
            )
        )

    return {
        "ranges": list(
            map(get_range_ids, *(array.to_pylist() for array in places.flatten()))
        )
    }


@dataclass
class _HostRules:
    """One host's rules sorted by path, each with the index of its longest-prefix parent rule."""

    key: str
    host: str
    paths: list[str] = field(default_factory=list)
    verdicts: list[str] = field(default_factory=list)
    enclosing: list[int] = field(default_factory=list)

    def add(self, path: str, verdict: str) -> None:
        self.enclosing.append(self.longest(path))
        self.paths.append(path)
        self.verdicts.append(verdict)

    def longest(self, path: str) -> int:
        """Return the index of the longest prefix match for ``path``, or -1 if there is none."""
        index = bisect_right(self.paths, path) - 1
        while index >= 0 and not path.startswith(self.paths[index]):
            index = self.enclosing[index]
        return index


def _sweep_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    current_range = None
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("range", "key", "host", "path", "says")
        )
        for range_id, key, host, path, rule_verdict in zip(*columns):
            if range_id != current_range:
                stack, current_range = [], range_id
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule_verdict is None:
                matches.append(_match_rule(stack, path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, rule_verdict)
        urls = batch.filter(batch["says"].is_null())
        for index, name in enumerate(("rule", "verdict")):
            urls = urls.append_column(
                name, pa.array([match[index] for match in matches], "string")
            )
        yield urls


def _match_rule(stack: list[_HostRules], path: str) -> tuple[str | None, str | None]:
    best_rule = verdict = None
    for rules in stack:
        if (index := rules.longest(path)) >= 0:
            if len(candidate := rules.host + rules.paths[index]) >= len(
                best_rule or ""
            ):
                best_rule = candidate
                verdict = rules.verdicts[index]
    return best_rule, verdict
