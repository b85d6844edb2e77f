import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from duebook.llm import queries
from duebook.llm.piece_codec import decode_pieces, encode_pieces
from duebook.llm.piece_model import PieceModel
from duebook.llm.word_cache import resolve_tokenizer_path
from duebook.sizing import create_local_df
from tests.llm.corpora import (
    generate_edge_case_texts,
    documents,
    prose,
    assert_same_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


def encode_texts(spark, model, texts):
    encoded_df = encode_pieces(documents(spark, list(enumerate(texts))), model).select(
        "doc_id", "ids"
    )
    return [ids for _, ids in sorted(encoded_df.collect())]


def test_bpe_encoding_matches_sentencepiece(spark, path, model):
    long_text = prose(random.Random(0), 30_000)
    source_code = Path(__file__).read_text(encoding="utf-8")
    texts = [
        *generate_edge_case_texts(3000),
        long_text,
        long_text.replace(" ", ""),
        "=" * 700,
        source_code,
    ]
    texts += [f"{' ' * count}the{' ' * count}" for count in range(40)]
    assert encode_texts(spark, model, texts) == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_encoding_matches_sentencepiece(spark, path, tmp_path, byte_fallback):
    # Build a unigram model from the existing vocabulary with random scores.
    proto = ModelProto.FromString(Path(path).read_bytes())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.randrange(256, 4096) / 256
    (model_file := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    texts = generate_edge_case_texts(1500)
    processor = SentencePieceProcessor(model_file=str(model_file))
    assert encode_texts(spark, PieceModel(str(model_file)), texts) == processor.encode(
        texts
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, path, model):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=path)
    candidate_ids = [0, *range(3, 300), 28705]
    id_sequences = [
        [1, *rng.choices(candidate_ids, k=rng.randrange(6)), 2] for _ in range(1500)
    ]
    ids_df = create_local_df(
        spark,
        list(enumerate([*id_sequences, None, [-1, None]])),
        "n long, ids array<int>",
    )
    expected = [*processor.decode(id_sequences), None, processor.decode([0, 0])]
    assert_same_rows(
        decode_pieces(ids_df, model).drop("ids"), list(enumerate(expected))
    )


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "the"), (None, "the")]
    docs_df, conflicting_cols = with_conflicting_columns(documents(spark, rows), "ids")
    result_df = encode_pieces(docs_df, model).select(
        "doc_id", "ids", conflicting_cols[0]
    )
    assert_same_rows(
        result_df,
        [
            (1, None, conflicting_cols[0]),
            (2, [], conflicting_cols[0]),
            *[(None, [272], conflicting_cols[0])] * 2,
        ],
    )
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).count() == 0


def test_query_round_trips_every_document(spark, data_dir, path):
    dataset_dir = str(data_dir / "sf0.001")
    docs = (
        queries.read_table(spark, dataset_dir, "documents").orderBy("doc_id").collect()
    )
    rows = sorted(queries.sentencepiece_round_trip(spark, dataset_dir).collect())
    processor = SentencePieceProcessor(model_file=path)
    assert [row.ids for row in rows] == processor.encode([doc.text for doc in docs])
    assert all(row.round_trip for row in rows)
