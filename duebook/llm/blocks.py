"""Corpus partitioning into size-bounded blocks, with shuffle-based lookups of hashed keys.

Deduplication needs a lookup for every few bytes of text, to check whether a window, anchor or
signature occurs elsewhere. One Spark row per lookup would shuffle ten times the corpus size.
Instead, each block deduplicates its keys and sends them to their *shards* as packed arrays. Shards
respond in request order, so responses omit the keys and the block recomputes them.

A key is sent to its shard once per block, regardless of how many documents contain it. The texts
are shuffled once, and Spark reuses that shuffle for every pass. Blocks depend only on the input
rows, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.arrays import Groups, ranges, run_starts
from duebook.llm.tasks import (
    BATCH_BYTES,
    PassthroughColumns,
    Columns,
    dedup_priority,
    ship_package,
)
from duebook.llm.texts import Texts
from duebook.sources.scratch import materialize

MESSAGE_SCHEMA = "receiver int, sender int, records binary"
# A fingerprint (an address plus 64 check bits) and the ID of the first document containing it.
FINGERPRINT_DTYPE = np.dtype([("code", "<u4"), ("check", "<u8"), ("doc_id", "<i8")])

_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 64 << 10


@dataclass(frozen=True)
class Block:
    """Block ``number`` of ``count``: its rows in deterministic order, with their IDs and texts."""

    number: int
    count: int
    rows: pa.Table
    doc_ids: np.ndarray
    column: pa.ChunkedArray
    texts: Texts

    def address(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to addresses: shard ID in the high 32 bits, hash code in the low 32."""
        shards = ((hashes >> 32) * np.uint64(self.count)) >> 32
        return (shards << 32) | (hashes & 0xFFFFFFFF)

    def edited(self, texts: Texts) -> pa.ChunkedArray:
        """Convert ``texts`` to a string column, preserving nulls from the block's original text."""
        return pc.if_else(self.column.is_valid(), texts.to_arrow(pa.string()), None)


@dataclass(frozen=True)
class BlockResponses:
    """Response messages (``MESSAGE_SCHEMA``) for the blocks, with records of dtype ``kind``."""

    parcels: DataFrame
    kind: np.dtype


class Blocks:
    """The rows of ``docs`` (``doc_id``, ``text``), hash-partitioned into blocks of ``block_bytes``.

    Hashing cannot separate identical rows. If the duplicates of one ID would overflow a block, all
    rows first get a unique row ID and are materialized to shared storage to keep those IDs stable.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BATCH_BYTES):
        ship_package(docs.sparkSession)
        self._carried = PassthroughColumns(docs)
        id_col = self._carried.alias("doc_id")
        self._text = self._carried.alias("text")
        df = self._carried.rows.withColumn(self._text, col(self._text).cast("string"))
        total_bytes, max_duplicate_bytes = _measure_size_and_skew(
            df, id_col, self._text
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            total_bytes // block_bytes + 1,
            min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
        )
        row_hash = xxhash64(id_col, self._text)
        if max_duplicate_bytes > block_bytes:
            df = materialize(df.withColumn("_number", monotonically_increasing_id()))
            row_hash = xxhash64("_number")
        block_id = pmod(row_hash, lit(self.count)).cast("int")
        self._rows = df.withColumns(
            {"_id": dedup_priority(id_col), "_draw": row_hash, "_block": block_id}
        )

    def apply(
        self,
        func: Callable[..., Columns],
        schema: StructType | str,
        *responses: BlockResponses,
    ) -> DataFrame:
        """Apply ``func`` to each block, passing the block's records from each of ``responses``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        num_blocks = self.count
        text_col = self._text
        dtypes = [response.kind for response in responses]

        def process_block(rows: pa.Table, messages: pa.Table | None) -> pa.Table:
            rows = rows.sort_by([("_id", "ascending"), ("_draw", "ascending")])
            block_id = rows["_block"][0].as_py()
            doc_ids = rows["_id"].to_numpy()
            block = Block(
                block_id,
                num_blocks,
                rows,
                doc_ids,
                rows[text_col],
                Texts.of(rows[text_col]),
            )
            response_records = (
                unpack_messages(
                    messages.filter(pc.equal(messages["topic"], topic)), dtype
                )[1]
                for topic, dtype in enumerate(dtypes)
            )
            return pa.table(func(block, *response_records), arrow_schema)

        blocks = self._rows.groupBy("_block")
        if not responses:
            return blocks.applyInArrow(lambda rows: process_block(rows, None), schema)
        topic_dfs = (
            response.parcels.withColumn("topic", lit(n))
            for n, response in enumerate(responses)
        )
        grouped_messages = reduce(DataFrame.union, topic_dfs).groupBy("receiver")
        return blocks.cogroup(grouped_messages).applyInArrow(process_block, schema)

    def extend(
        self, func: Callable[..., Columns], ddl: str, *responses: BlockResponses
    ) -> DataFrame:
        """Like ``apply``, but add the result columns to the block's input rows."""
        added_schema = StructType.fromDDL(ddl)
        passthrough_cols = self._carried.all_but(added_schema.names)
        schema = StructType(
            [*(self._rows.schema[name] for name in passthrough_cols), *added_schema]
        )

        def add_columns(block: Block, *response_records: np.ndarray) -> Columns:
            return {name: block.rows[name] for name in passthrough_cols} | func(
                block, *response_records
            )

        return self._carried.restore(self.apply(add_columns, schema, *responses))

    def ask(
        self,
        build_requests: Callable[..., tuple[np.ndarray, Columns]],
        request_dtype: np.dtype,
        handle_requests: Callable[[np.ndarray, np.ndarray], np.ndarray],
        response_dtype: np.dtype,
        *prior_responses: BlockResponses,
    ) -> BlockResponses:
        """Send each block's requests to their shards and route the responses back.

        ``build_requests`` returns a block's addresses in ascending order, and the fields of
        ``request_dtype`` other than ``code``. ``handle_requests`` takes a shard's records and their
        sender block IDs, and returns one ``response_dtype`` record per request.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(MESSAGE_SCHEMA))

        def send_requests(block: Block, *response_records: np.ndarray) -> Columns:
            addresses, columns = build_requests(block, *response_records)
            codes = addresses.astype(np.uint32)
            return pack_messages(
                addresses >> 32,
                block.number,
                build_records(request_dtype, code=codes, **columns),
            )

        def send_responses(messages: pa.Table) -> pa.Table:
            senders, records = unpack_messages(messages, request_dtype)
            shard = messages["receiver"][0].as_py()
            return pa.table(
                pack_messages(senders, shard, handle_requests(records, senders)),
                arrow_schema,
            )

        requests_df = self.apply(send_requests, MESSAGE_SCHEMA, *prior_responses)
        return BlockResponses(
            requests_df.groupBy("receiver").applyInArrow(
                send_responses, MESSAGE_SCHEMA
            ),
            np.dtype(response_dtype),
        )


def _measure_size_and_skew(
    df: DataFrame, id_col: str, text_col: str
) -> tuple[int, int]:
    """Return the total bytes, and the maximum bytes for any one ID excluding its largest row."""
    row_bytes = zeroifnull(octet_length(text_col)).cast("long") + _ROW_BYTES
    sizes_df = df.groupBy(id_col).agg(
        F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("longest")
    )
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "sum(size)", "max(size - longest)"
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def build_records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from one array per field."""
    records = np.empty(len(fields[kind.names[0]]), kind)
    for name in kind.names:
        records[name] = fields[name]
    return records


def min_doc_id_per_fingerprint(
    fingerprints: np.ndarray, senders: np.ndarray
) -> np.ndarray:
    """For each ``FINGERPRINT_DTYPE`` record, return the minimum ``doc_id`` for its fingerprint."""
    groups = Groups(fingerprints["code"], fingerprints["check"])
    return groups.spread(groups.reduce(np.minimum, fingerprints["doc_id"]))


def pack_messages(receivers: np.ndarray, sender: int, records: np.ndarray) -> Columns:
    """Serialize records into one message per run of equal ``receivers``.

    Each message is stored as byte planes: the first byte of every record, then the second, and so
    on. This lets shuffle compression remove the unused high-order bytes of numeric fields.
    """
    starts = run_starts(receivers)
    size = records.itemsize
    offsets = np.append(starts, len(records))
    data = np.empty(len(records) * size, np.uint8)
    for byte_index, positions in enumerate(_iter_byte_planes(offsets, size)):
        data[positions] = records.view(np.uint8)[byte_index::size]
    return {
        "receiver": receivers[starts].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
        "records": Texts(data, offsets * size).to_arrow(),
    }


def unpack_messages(
    messages: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and records, sorted by sender."""
    messages = messages.sort_by("sender")
    size = kind.itemsize
    packed = Texts.of(messages["records"])
    records = np.empty(len(packed.data) // size, kind)
    for byte_index, positions in enumerate(
        _iter_byte_planes(packed.offsets // size, size)
    ):
        records.view(np.uint8)[byte_index::size] = packed.data[positions]
    return np.repeat(messages["sender"].to_numpy(), packed.lengths // size), records


def _iter_byte_planes(offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the packed buffer positions for each of the ``size`` byte planes.

    ``offsets`` holds the message boundaries, measured in records.
    """
    counts = np.diff(offsets)
    positions = ranges(offsets[:-1] * size, counts)
    strides = np.repeat(counts, counts)
    for _ in range(size):
        yield positions
        positions += strides
