"""Small test corpora and helpers. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, current_timestamp, lit, struct

from duebook.sizing import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sé", "ta", "vö", "zi", "Pa", "Qu", "日"]
MAX_LONG = (1 << 63) - 1


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def generate_duplicate_corpus(
    seed: int, size: int = 120
) -> list[tuple[int, str | None]]:
    """Generate documents with randomly ordered IDs for deduplication tests.

    Includes exact duplicates, near-duplicates, shared passages and lines, and edge-case texts.
    """
    rng = random.Random(seed)
    passages = [prose(rng, rng.randint(8, 60)) for _ in range(5)]
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "two words",
        "a" * 400,
        "a" * 60,
        "ab " * 150,
        "é" * 90,
    ]
    texts += [
        "x" + "é" * 40 + "è",
        "y" + "é" * 40 + "ê",
        "nul \x00 " * 30,
        "\n\n",
        "",
        None,
    ]
    while len(texts) < size:
        source_text = rng.choice(texts) or ""
        random_value = rng.random()
        if random_value < 0.15:
            texts.append(source_text)
        elif random_value < 0.35:
            texts.append(mutate_text(rng, source_text, rng.randint(1, 4)))
        else:
            parts = [prose(rng, rng.randint(1, 70)) for _ in range(3)] + rng.sample(
                passages, 2
            )
            parts = rng.sample(parts, rng.randint(1, 5))
            texts.append(rng.choice([" ", "\n", " \r\n\t"]).join(parts))
    return list(zip(rng.sample(range(-20, 5 * size), size), texts, strict=True))


def with_edge_case_ids(rows: list[tuple]) -> list[tuple]:
    """Add duplicate rows, a duplicate ID with different text, and rows with null IDs."""
    return [
        *rows,
        *rows[20:24],
        (rows[30][0], rows[31][1]),
        (None, rows[32][1]),
        (None, None),
    ]


def with_skewed_row(rows: list[tuple]) -> list[tuple]:
    """Skew the data by adding ``len(rows) // 2`` copies of the row with the longest text."""
    return rows + [max(rows, key=lambda row: len(row[1] or ""))] * (len(rows) // 2)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(
    df: DataFrame, *output_names: str
) -> tuple[DataFrame, list[str]]:
    """Add columns whose names collide with an operator's output and internal columns.

    Return the DataFrame and the internal column names.
    """
    internal_names = ["_id", "_block", "_carried0", "_draw", "key", "count", "a.b `c`"]
    extra_cols = [
        lit(name).alias(name)
        for name in [*internal_names, *map(str.upper, output_names)]
    ]
    struct_col = struct(current_timestamp().alias("at"), array(lit(1)).alias("tags"))
    return df.select("*", *extra_cols, struct_col.alias("meta")), internal_names


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def rank(doc_id: int | None) -> int:
    return MAX_LONG if doc_id is None else doc_id


def assert_same_rows(actual_df: DataFrame, expected: list[tuple]) -> None:
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate short texts that mix whitespace variants, Unicode scripts and special tokens."""
    rng = random.Random(count)
    parts = [
        *"    \n\t\r\xa0\u2003\x00\x1c▁aeinst'.,-01é日😀𓀀\u0301",
        "the",
        "ing",
        "'s",
        "Hello",
    ]
    parts += ["<s>", "<|endoftext|>"]
    return [
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(count)),
    ]


def run_corpus_sql(corpus_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()
