import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from duebook.llm.arrays import Groups, spans_to_mask, splitmix64, rolling_hash
from duebook.llm.blocks import (
    FINGERPRINT_DTYPE,
    Blocks,
    pack_messages,
    build_records,
    unpack_messages,
)
from duebook.llm.tasks import map_groups
from duebook.llm.texts import Texts, Words
from tests.llm.corpora import documents, assert_same_rows


@pytest.mark.parametrize("width", [1, 2, 5, 13, 25])
def test_rolling_hash_depends_only_on_window_contents(width):
    values = splitmix64(np.random.default_rng(0).integers(0, 2, 400))
    hashes = rolling_hash(values, width).tolist()
    windows = [
        values[start : start + width].tobytes()
        for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hashes_match_iff_words_are_equal():
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice([*"aaaaaab\1"], rng.integers(1, 40))) for _ in range(20_000)
    ]
    words = [word.replace("\1", "\0") for word in words]
    hashes = (
        Words(Texts.of(pa.array([" ".join(words[:900]), *words[900:]])))
        .hashes()
        .tolist()
    )
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_spans_to_mask_handles_overlapping_nested_and_unsorted_spans():
    mask = spans_to_mask(12, np.array([8, 1, 2, 4, 7]), np.array([10, 5, 3, 6, 7]))
    assert np.flatnonzero(mask).tolist() == [1, 2, 3, 4, 5, 8, 9]


@pytest.mark.parametrize("receivers", [[], [4], [0, 0, 0, 3, 7, 7]])
def test_pack_and_unpack_messages_round_trip(receivers):
    values = splitmix64(np.arange(len(receivers)))
    records = build_records(
        FINGERPRINT_DTYPE, code=values >> 32, check=values, doc_id=values.view(np.int64)
    )
    senders, unpacked = unpack_messages(
        pa.table(pack_messages(np.array(receivers), 9, records)), FINGERPRINT_DTYPE
    )
    assert unpacked.tolist() == records.tolist() and senders.tolist() == [9] * len(
        receivers
    )


def test_hot_key_is_sent_to_shard_once_per_block_despite_task_retries(spark):
    def fail_first_attempt(func):
        def wrapper(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return func(*args)

        return wrapper

    def get_distinct_word_keys(block):
        return Groups(block.address(Words(block.texts).hashes())).keys[0], {}

    def count_requests(records, senders):
        groups = Groups(records["code"])
        return groups.spread(groups.sizes)

    blocks = Blocks(
        documents(spark, [(n, f"hot word{n}") for n in range(600)]), block_bytes=8000
    )
    request_dtype = np.dtype([("code", "<u4")])
    responses = blocks.ask(
        fail_first_attempt(get_distinct_word_keys),
        request_dtype,
        fail_first_attempt(count_requests),
        np.dtype("<i8"),
    )
    get_hot_key_counts = fail_first_attempt(
        lambda block, counts: {"times": counts[counts > 1]}
    )
    assert blocks.count > 4
    assert_same_rows(
        blocks.apply(get_hot_key_counts, "times long", responses),
        [(blocks.count,)] * blocks.count,
    )


def test_map_groups_bounds_batch_size_without_splitting_groups(spark):
    def compute_group_sizes(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return {"key": keys, "size": counts, "batch": np.full(len(keys), len(batch))}

    df = spark.range(6000).selectExpr("id % 200 AS key")
    result_df = map_groups(
        df,
        "key",
        compute_group_sizes,
        "key long, size long, batch long",
        batch_bytes=800,
    )
    assert_same_rows(
        result_df.selectExpr("key", "size", "batch < 200"),
        [(k, 30, True) for k in range(200)],
    )


@pytest.mark.parametrize("repeated", [(7, "one row, many times over"), (None, None)])
def test_duplicate_rows_do_not_skew_block_sizes(spark, repeated):
    rows = [(n, f"word{n}") for n in range(600)] + [repeated] * 1200
    blocks = Blocks(documents(spark, rows), block_bytes=8000)
    sizes = [
        row.n
        for row in blocks.apply(lambda b: {"n": [len(b.rows)]}, "n long").collect()
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 2 * len(rows) / blocks.count
