"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are reduced to a few dimensions by a hash-based random projection.
Documents are range-sorted by the Hilbert key of that point, concatenated in that order, and split
every ``length`` tokens, so only the last sequence of the corpus needs padding. Only document ids
and sizes are sorted; the tokens are materialized once and joined to their positions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from duebook.llm.arrays import splitmix64
from duebook.llm.hilbert import compute_hilbert_keys
from duebook.llm.tasks import Columns, map_batches, with_computed_columns
from duebook.llm.texts import Texts
from duebook.llm.token_ids import TokenEncoder
from duebook.sizing import broadcast_if_small, cache_metadata
from duebook.sources.scratch import materialize

SEQUENCE_TOKENS = 1024

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PROJECTION_DIMENSIONS = 6
_BITS_PER_DIMENSION = 10


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Split documents, each terminated by ``end_id``, into chunks filling sequences of ``length``.

    Returns one row per chunk: ``doc_id``, its ``start`` in the document, its ``length``, its
    ``ids`` as little-endian uint32 values, the document's ``doc_tokens``, the 0-based
    ``sequence_id``, its ``offset`` in that sequence, and the document's ``curve_key``. The result
    is independent of the input partitioning.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Ties on ``curve_key`` are broken by ``doc_id``, nulls first. All rows are packed, including
    duplicates. Other columns are ignored.
    """
    tokenizer = TokenEncoder(tokenizer_path)
    # Store and shuffle token ids in the smallest dtype that fits the vocabulary until chunked.
    narrow = np.min_scalar_type(max(tokenizer.largest_id, end_id))
    encoded_df = map_batches(
        docs_df.select("doc_id", "text"),
        partial(
            _tokenize_batch,
            docs_df.sparkSession.sparkContext.broadcast(tokenizer),
            end_id,
            narrow,
        ),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )
    identity_cols = {"row": monotonically_increasing_id(), "version": xxhash64("ids")}
    tokens_df = materialize(encoded_df.withColumns(identity_cols), compression="zstd")
    positioned_df = tokens_df.join(_compute_token_offsets(tokens_df), "row")

    position = col("position")
    doc_tokens = col("doc_tokens")
    sequence_ids = expr(
        f"sequence(position div {length}, (position + doc_tokens - 1) div {length})"
    )
    sequence_start = col("sequence_id") * length - position
    chunk_start = greatest(sequence_start, lit(0))
    chunk_length = least(sequence_start + length, doc_tokens) - chunk_start
    byte_offset, num_bytes = (
        (value * narrow.itemsize).cast("int") for value in (chunk_start, chunk_length)
    )
    chunks_df = positioned_df.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        chunk_start.alias("start"),
        chunk_length.alias("length"),
        substring("ids", byte_offset + 1, num_bytes).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        "curve_key",
    )
    widened_df = with_computed_columns(
        chunks_df, "ids", partial(_widen_token_ids, narrow), "ids binary"
    )
    return widened_df.select(chunks_df.columns)


def assemble_sequences(
    chunks_df: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence.

    Each row has ``ids`` padded to ``length``, and the ``doc_ids`` and ``lengths`` of its chunks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    padding = lit(np.full(length, pad_id, _TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            substring(
                concat(concatenated_ids, padding), 1, length * _TOKEN_ID_DTYPE.itemsize
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenize_batch(
    tokenizer: Broadcast, end_id: int, narrow: np.dtype, batch: pa.RecordBatch
) -> Columns:
    encoded = tokenizer.value(Texts.of(batch["text"]))
    raw_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), raw_offsets[1:], end_id).astype(narrow)
    offsets = raw_offsets + np.arange(len(raw_offsets))
    return {
        "doc_id": batch["doc_id"],
        "curve_key": _compute_curve_keys(ids, offsets),
        "doc_tokens": np.diff(offsets),
        "ids": Texts(ids.view(np.uint8), offsets * narrow.itemsize).to_arrow(),
    }


def _widen_token_ids(narrow: np.dtype, column: pa.Array) -> Columns:
    chunks = Texts.of(column)
    ids = chunks.data.view(narrow).astype(_TOKEN_ID_DTYPE)
    offsets = chunks.offsets // narrow.itemsize * _TOKEN_ID_DTYPE.itemsize
    return {"ids": Texts(ids.view(np.uint8), offsets).to_arrow()}


def _compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Hilbert key of each document's normalized token-count projection."""
    hashes = splitmix64(np.arange(int(ids.max()) + 1))
    projection_matrix = (
        hashes.view(np.int8)
        .reshape(-1, 8)
        .T[:_PROJECTION_DIMENSIONS]
        .astype(np.float32)
        + 0.5
    )
    projections = np.column_stack(
        [np.add.reduceat(row.take(ids), offsets[:-1]) for row in projection_matrix]
    )
    points = projections / np.maximum(
        np.linalg.norm(projections, axis=1, keepdims=True), 0.5
    )
    return compute_hilbert_keys(
        np.rint((points + 1) / 2 * ((1 << _BITS_PER_DIMENSION) - 1)),
        _BITS_PER_DIMENSION,
    )


def _compute_token_offsets(tokens_df: DataFrame) -> DataFrame:
    """Compute the global token offset of each ``row`` with a prefix sum over range partitions.

    The partitions are materialized first because their bounds are sampled and could change on
    recomputation.
    """
    sort_keys = "curve_key", "doc_id", "version", "row"
    partitioned_df = tokens_df.drop("ids").repartitionByRange(*sort_keys)
    partitioned_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    doc_tokens = col("doc_tokens")
    totals_df = partitioned_df.groupBy("range").agg(
        F.sum(doc_tokens).alias("doc_tokens")
    )
    base_offset = F.sum(doc_tokens).over(Window.orderBy("range")) - doc_tokens
    base_offsets_df = totals_df.select("range", base_offset.alias("base"))
    local_offset = (
        F.sum(doc_tokens).over(Window.partitionBy("range").orderBy(*sort_keys))
        - doc_tokens
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(cache_metadata(base_offsets_df)), "range"
    )
    return joined_df.select("row", (col("base") + local_offset).alias("position"))
