import random
import zlib
from collections import defaultdict
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from duebook.llm import queries
from duebook.llm.hilbert import compute_hilbert_keys
from duebook.llm.packing import assemble_sequences, pack_documents
from duebook.llm.texts import Texts
from duebook.llm.token_ids import TokenEncoder
from duebook.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import (
    generate_edge_case_texts,
    documents,
    prose,
    generate_duplicate_corpus,
    with_conflicting_columns,
    with_edge_case_ids,
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.PACKING_VOCABULARY)


def encode_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sort_and_check_pieces(pieces_df, sequence_length):
    """Return the sorted pieces, asserting that they fill sequences contiguously from position 0."""
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        position += row.length
    return rows


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = TokenEncoder(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts(3000)
    batches = (
        encoder(Texts.of(pa.array(batch)))
        for batch in (texts[:1], texts[1:900], texts[900:])
    )
    assert pa.concat_arrays(list(batches)).to_pylist() == encode_token_ids(
        resolve_tokenizer_path(name), texts
    )


def test_every_token_is_packed_once_regardless_of_partitioning(
    spark, vocabulary, as_if_large
):
    rows = [
        *with_edge_case_ids(generate_duplicate_corpus(3)),
        (900, prose(random.Random(0), 8000)),
    ]
    docs_df, _ = with_conflicting_columns(documents(spark, rows), "ids", "start")
    pieces_df = pack_documents(docs_df, vocabulary, length=100, end_id=7)
    sorted_pieces, packed_docs = sort_and_check_pieces(pieces_df, 100), []
    for piece in sorted_pieces:
        packed_docs += [(piece.doc_id, [])] * (piece.start == 0)
        assert (piece.doc_id, piece.start) == (
            packed_docs[-1][0],
            len(packed_docs[-1][1]),
        )
        packed_docs[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    token_ids = encode_token_ids(vocabulary, [text or "" for _, text in rows])
    expected = [(doc_id, [*ids, 7]) for (doc_id, _), ids in zip(rows, token_ids)]
    assert sorted(packed_docs, key=repr) == sorted(expected, key=repr)
    assert (
        sort_and_check_pieces(
            pack_documents(docs_df.coalesce(1), vocabulary, 100, 7), 100
        )
        == sorted_pieces
    )

    sequences = (
        assemble_sequences(pieces_df, 100, pad_id=9).orderBy("sequence_id").collect()
    )
    token_stream = [token for _, ids in packed_docs for token in ids]
    padded_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert padded_ids == token_stream + [9] * (-len(token_stream) % 100)


def test_documents_on_same_topic_are_packed_together(spark, vocabulary):
    rng = random.Random(1)
    topics = [
        "cat dog bird fish",
        "red green blue pink",
        "one two six ten",
        "sun moon star sky",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 4].split(), k=150))) for n in range(200)
    ]
    pieces = sort_and_check_pieces(
        pack_documents(documents(spark, rows), vocabulary), 1024
    )
    assert len(list(groupby(piece.doc_id % 4 for piece in pieces))) < 20


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_query_checksums_match_piece_token_ids(spark, data_dir, vocabulary):
    dataset_dir = str(data_dir / "sf0.001")
    docs = queries.read_table(spark, dataset_dir, "documents").collect()
    token_ids_by_doc = dict(
        zip(
            (doc.doc_id for doc in docs),
            encode_token_ids(vocabulary, [d.text for d in docs]),
        )
    )
    packed_token_counts = defaultdict(int)
    for piece in sort_and_check_pieces(queries.curve_packing(spark, dataset_dir), 1024):
        ids = np.array([*token_ids_by_doc[piece.doc_id], 0], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in token_ids_by_doc.items()
    }
