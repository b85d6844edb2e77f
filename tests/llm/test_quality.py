import math
import random
from collections import Counter

import pytest

from duebook.llm import queries
from duebook.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from duebook.llm.quality import calibrate, drop_low_quality, apply_quality_rules
from duebook.llm.text_measures import with_measures
from duebook.sizing import create_local_df
from tests.llm.corpora import (
    documents,
    assert_same_rows,
    generate_duplicate_corpus,
    with_conflicting_columns,
    with_edge_case_ids,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, base_failed


def labelled_corpus(spark, seed, stratum_sizes, bad_symbols):
    """Generate labelled documents where good ``code`` has about as many symbols as bad ``prose``."""
    rng, rows = random.Random(seed), []
    for lang, size in stratum_sizes.items():
        for _ in range(size):
            is_good = rng.random() < 0.8
            n_symbols = rng.gauss(
                (30 if lang == "code" else 6) + (0 if is_good else bad_symbols), 2
            )
            text = " ".join(f"w{n}{'#' if n < n_symbols else ','}" for n in range(60))
            rows.append((len(rows), text, lang, int(is_good)))
    return create_local_df(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )


def rejection_rates(docs_df, calibration):
    result_df = apply_quality_rules(docs_df, calibration).selectExpr(
        "lang", "quality", "int(NOT kept) AS rejected"
    )
    return {
        row[:2]: row[2]
        for row in result_df.groupBy("lang", "quality").avg("rejected").collect()
    }


def test_binomial_bounds_are_exact():
    expected_cdf = sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    assert binomial_cdf(3, 40, 0.1) == pytest.approx(expected_cdf)
    assert clopper_pearson_upper_bound(3, 40, expected_cdf) == pytest.approx(0.1)
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(5, 5, 0.05)
        == 1
    )


def test_metrics_match_brute_force(spark):
    rows = with_edge_case_ids(generate_duplicate_corpus(2))
    rows += [
        (900, "a <b> & c\n \na <b> & c\n \na <b> & c\r"),
        (901, "x y z w\n" * 30_000),
    ]
    assert_same_rows(
        with_measures(documents(spark, rows)).select(BASE_COLUMNS),
        [compute_base_metrics(*r) for r in rows],
    )


def test_calibrates_separate_cutoffs_for_strata_with_enough_labels(spark):
    stratum_sizes = {"prose": 900, "code": 900, "rare": 30, None: 30}
    docs_df = labelled_corpus(spark, 1, stratum_sizes, bad_symbols=22)
    calibration = calibrate(docs_df, docs_df)
    assert set(calibration.cutoffs) == {"prose", "code", None}
    assert all(cutoffs.risk_bound <= 0.03 for cutoffs in calibration.cutoffs.values())
    assert 0.2 < calibration.cutoffs["prose"].limits()["symbols"] < 0.4

    rates = rejection_rates(
        labelled_corpus(spark, 2, stratum_sizes, bad_symbols=22), calibration
    )
    assert all(rates[lang, 1] <= 0.03 for lang in stratum_sizes)
    assert rates["prose", 0] > 0.95 and rates["code", 0] > 0.95


def test_false_rejection_rate_stays_bounded_when_classes_overlap(spark):
    calibration_df, holdout_df = (
        labelled_corpus(spark, seed, {"prose": 3000}, bad_symbols=5) for seed in (3, 4)
    )
    lenient, strict = (
        calibrate(calibration_df, calibration_df, risk=risk) for risk in (0.03, 0.001)
    )
    rates = rejection_rates(holdout_df, lenient)
    assert rates["prose", 1] <= 0.03 and rates["prose", 0] > 0.2
    assert all(not cutoffs.steps for cutoffs in strict.cutoffs.values())


def test_applies_only_base_rules_without_labels(spark):
    rows = [(1, " ".join(f"w{n}" for n in range(50))), (2, "short"), (None, None)]
    docs_df, _ = with_conflicting_columns(
        documents(spark, rows), "kept", "lang", "n_words"
    )
    labels_df = create_local_df(
        spark, [(1, None), (None, 0)], "doc_id long, quality int"
    )
    calibration = calibrate(docs_df, labels_df)
    filtered_df = drop_low_quality(docs_df, calibration)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "kept"), [(1, "KEPT")])
    assert (
        apply_quality_rules(
            docs_df.limit(0), calibrate(docs_df.limit(0), labels_df.limit(0))
        ).count()
        == 0
    )


def test_query_agrees_with_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    labels_df = queries.read_table(spark, dataset_dir, "labels")
    results = (
        queries.quality_verdicts(spark, dataset_dir).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept and row.base_failed for row in results)
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in results if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
