"""Line-level deduplication across documents, run in batches against an index.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. Only key
hashes are stored and shuffled. Each batch reduces a key to its first document before the index
lookup, so even a hot key that appears in a third of all documents costs no more than any other.
"""

from functools import partial
from itertools import pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    percentile_approx,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from duebook.llm.line_index import LineIndex
from duebook.llm.tasks import (
    NULL_ID_SENTINEL,
    PassthroughColumns,
    Columns,
    map_batches,
    dedup_priority,
)
from duebook.llm.texts import Texts
from duebook.sources.scratch import materialize, get_scratch_folder

MIN_CHARACTERS = 10
BATCHES = 5


def remove_repeated_lines(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS, batches: int = BATCHES
) -> DataFrame:
    """Drop lines whose key has at least ``min_characters`` and also occurs under a smaller ``doc_id``.

    Returns the rows of ``docs`` with the remaining ``text``, ``n_lines`` (before deduplication) and
    ``n_dropped``. The corpus is added to a new index in ``batches`` id ranges; the number of batches
    does not affect the result. The first document containing a key keeps all lines with that key.

    A null text stays null and, like an empty text, counts as one empty line. Texts are never
    truncated. Rows that share a ``doc_id`` are not deduplicated against each other, and rows with a
    null ``doc_id`` are ordered last.
    """
    lines = materialize(_extract_line_keys(docs, min_characters))
    percentiles = [i / batches for i in range(1, batches + 1)]
    split_points = lines.agg(percentile_approx("doc_id", percentiles)).first()[0] or []
    boundaries = [
        -NULL_ID_SENTINEL - 2,
        *sorted({*split_points[:-1], NULL_ID_SENTINEL}),
    ]
    with get_scratch_folder(docs.sparkSession).temporary_entry("lines") as path:
        index = LineIndex(docs.sparkSession, path)
        for batch, (lower_bound, upper_bound) in enumerate(pairwise(boundaries)):
            index.add(
                lines.where(col("doc_id").between(lower_bound + 1, upper_bound)), batch
            )
        return _drop_duplicate_lines(docs, lines, index.entries())


def remove_seen_lines(
    docs: DataFrame, index: LineIndex, batch: int, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Deduplicate lines like ``remove_repeated_lines``, but incrementally, e.g. in ``foreachBatch``.

    Documents from earlier batches take precedence regardless of their ids. Replaying a batch is
    idempotent.
    """
    lines = materialize(_extract_line_keys(docs, min_characters))
    return _drop_duplicate_lines(docs, lines, index.add(lines, batch))


def _extract_line_keys(docs: DataFrame, min_characters: int) -> DataFrame:
    """Return the lines eligible for deduplication. ``version`` distinguishes texts that share an id."""
    texts = docs.select(
        dedup_priority().alias("doc_id"), xxhash64("text").alias("version"), "text"
    )
    output_schema = "doc_id long, version long, place int, key binary"
    return map_batches(texts, partial(_hash_lines, min_characters), output_schema)


def _hash_lines(min_characters: int, batch: pa.RecordBatch) -> Columns:
    doc_lines = pc.split_pattern(
        Texts.of(batch["text"]).lower().to_arrow(pa.string()), "\n"
    )
    keys = pc.ascii_trim(doc_lines.flatten(), whitespace)
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
    row_indices = doc_lines.value_parent_indices().to_numpy()[line_indices]
    keys = keys.take(line_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "version": batch["version"].take(row_indices),
        "place": line_indices - doc_lines.offsets.to_numpy()[row_indices],
        "key": list(map(xxhash.xxh3_128_digest, keys)),
    }


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Remove from ``docs`` the ``lines`` with no matching key and ``doc_id`` in ``index_entries``."""
    line_positions = sort_array(collect_set("place")).alias("places")
    duplicate_lines = lines.join(index_entries, ["key", "doc_id"], "left_anti")
    # Build a flag for every line up to the last dropped one, so that filtering a text takes linear time.
    drop_flags_expr = """flatten(transform(places, (place, i) ->
        array_append(array_repeat(false, place - coalesce(get(places, i - 1), -1) - 1), true)))"""
    drop_flags = materialize(
        duplicate_lines.groupBy("doc_id", "version")
        .agg(line_positions)
        .selectExpr(
            "doc_id",
            "version",
            "size(places) AS n_dropped",
            f"{drop_flags_expr} AS flags",
        )
    )
    passthrough = PassthroughColumns(docs)
    text_column = passthrough.alias("text")
    join_keys = {
        "doc_id": dedup_priority(passthrough.alias("doc_id")),
        "version": xxhash64(text_column),
    }
    joined = passthrough.rows.withColumns(join_keys).join(
        drop_flags, [*join_keys], "left"
    )

    doc_lines = split(coalesce(text_column, lit("")), "\n")
    retained_lines = zip_with(
        doc_lines, "flags", lambda line, flag: when(flag, None).otherwise(line)
    )
    deduplicated = joined.select(
        *passthrough.all_but(["text", "n_lines", "n_dropped"]),
        when(isnull("flags"), col(text_column))
        .otherwise(array_join(retained_lines, "\n"))
        .alias("text"),
        size(doc_lines).cast("long").alias("n_lines"),
        zeroifnull("n_dropped").cast("long").alias("n_dropped"),
    )
    return passthrough.restore(deduplicated)
