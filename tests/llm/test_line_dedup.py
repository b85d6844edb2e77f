import pytest

from duebook.llm import queries, queries_sql
from duebook.llm.line_dedup import remove_repeated_lines, remove_seen_lines
from duebook.llm.line_index import LineIndex
from tests.llm.corpora import (
    ascii_lower,
    run_corpus_sql,
    documents,
    rank,
    assert_same_rows,
    generate_duplicate_corpus,
    with_conflicting_columns,
    with_edge_case_ids,
)


def key(line):
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def brute_force(rows):
    min_rank_by_key = {}
    for doc_id, text in sorted(rows, key=lambda row: -rank(row[0])):
        min_rank_by_key.update(
            dict.fromkeys(map(key, (text or "").split("\n")), rank(doc_id))
        )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(key(line)) < 10 or min_rank_by_key[key(line)] == rank(doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_brute_force(spark, as_if_large):
    rows = with_edge_case_ids(generate_duplicate_corpus(1)) + [
        (-(1 << 63), "Twice In One\ntwice in one\n123456789\nÉcole ÉCOLE\n日日日日"),
        (
            901,
            "\v TWICE in one\r\n123456789\nécole école\n日日日日\n\xa0twice in one\n",
        ),
        (902, "\n".join(f"line number {n % 9000}" for n in range(20_000))),
        (903, "\n".join(f"line number {n}" for n in range(20_000))),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), batches=6),
        list(brute_force(rows)),
    )


def test_index_supports_compaction_reopening_and_batch_replay(spark, tmp_path):
    def ingest_batch(index, batch_id):
        docs_df = documents(
            spark, [(9 - batch_id, f"in every batch\nbatch number {batch_id}")]
        )
        return remove_seen_lines(docs_df, index, batch_id).first().text

    path = str(tmp_path / "it's an index")
    index = LineIndex(spark, path, fanout=2)
    assert ingest_batch(index, 0) == "in every batch\nbatch number 0"
    assert [ingest_batch(index, batch_id) for batch_id in (1, 2)] == [
        "batch number 1",
        "batch number 2",
    ]
    assert [(run.first, run.last) for run in index.runs()] == [(0, 1), (2, 2)]
    assert index.superseded() == []

    index = LineIndex(spark, path, fanout=2)
    assert [ingest_batch(index, batch_id) for batch_id in (1, 3, 4)] == [
        f"batch number {n}" for n in (1, 3, 4)
    ]
    assert [(run.first, run.last) for run in index.runs()] == [(0, 3), (4, 4)]
    assert (len(index.superseded()), index.entries().count()) == (2, 6)
    with pytest.raises(ValueError, match="batch 5"):
        ingest_batch(index, 7)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df, conflicting_cols = with_conflicting_columns(
        documents(spark, [(1, "x" * 10), (2, "X" * 10)]), "n_lines"
    )
    rows = remove_repeated_lines(docs_df, batches=1).orderBy("doc_id").collect()
    assert [(row.n_lines, row.text) for row in rows] == [(1, "x" * 10), (1, "")]
    assert [rows[0][name] for name in conflicting_cols] == conflicting_cols
    assert remove_repeated_lines(docs_df.limit(0)).count() == 0


def test_query_matches_sql(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        queries.line_dedup(spark, dataset_dir),
        run_corpus_sql(dataset_dir, queries_sql.LINE_DEDUP),
    )
