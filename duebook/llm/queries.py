"""Queries that run each operator with production settings on a full table in a given folder.

The operators return texts, spans and token ids. Where those are large, the query returns a digest
instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from duebook.llm.html_extraction import extract_main_text, train_general_extractor
from duebook.llm.jaccard_join import JaccardJoin
from duebook.llm.line_dedup import remove_repeated_lines
from duebook.llm.neighbours import NeighbourIndex
from duebook.llm.packing import pack_documents
from duebook.llm.piece_codec import decode_pieces, encode_pieces
from duebook.llm.piece_model import PieceModel
from duebook.llm.quality import calibrate, apply_quality_rules
from duebook.llm.suffix_dedup import remove_repeated_strings
from duebook.llm.texts import WHITE_SPACE
from duebook.llm.url_filter import ALLOW, BLOCK, filter_urls
from duebook.llm.window_dedup import remove_repeated_windows
from duebook.llm.word_cache import resolve_tokenizer_path
from duebook.sizing import create_local_df

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet in ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check that they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL))
    docs = _read_texts(spark, folder).withColumn("given", sha2("text", 256))
    decoded_hash = sha2("text", 256)
    return decode_pieces(encode_pieces(docs, model).drop("text"), model).select(
        "doc_id",
        "ids",
        zeroifnull(array_size("ids")).cast("long").alias("n_tokens"),
        decoded_hash.alias("decoded_sha256"),
        decoded_hash.eqNullSafe(col("given")).alias("round_trip"),
    )


def curve_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks produced by packing documents into 1,024-token sequences."""
    chunks_df = pack_documents(
        _read_texts(spark, folder), resolve_tokenizer_path(PACKING_VOCABULARY)
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on 3-word shingles)."""
    return JaccardJoin(_read_texts(spark, folder), width=3, threshold=0.9).components()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Match each page against ``URL_RULES``. Pages with no matching rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    urls = read_table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(urls, rules).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's certified cutoffs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    evaluated_df = apply_quality_rules(
        docs, calibrate(docs, read_table(spark, folder, "labels"))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector at a target recall of 0.97."""
    vectors = read_table(spark, folder, "embeddings")
    index = NeighbourIndex(vectors)
    return index.search(
        vectors.where("vec_id % 50 = 0"), k=5, probes=index.probes_for(0.97, k=5)
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    return remove_repeated_strings(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents and return per-document statistics."""
    deduped_df = remove_repeated_windows(_read_texts(spark, folder))
    normalized_text = trim(
        regexp_replace("text", f"[{WHITE_SPACE}]{{2,}}|[\\x09-\\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _kept_sha256(normalized_text)
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in earlier documents and return per-document statistics."""
    deduped_df = remove_repeated_lines(_read_texts(spark, folder))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _kept_sha256(col("text"))
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_general_extractor(spark)).drop("html")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _kept_sha256(kept_text: Column) -> Column:
    return sha2(coalesce(kept_text, lit("")), 256).alias("kept_sha256")
