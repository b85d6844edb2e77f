"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Based on Angelopoulos et al., "Learn then Test" (2021). A third of the labelled documents are used
to propose a sequence of increasingly strict cutoffs per stratum. The rest are held out to compute
an exact binomial upper bound on the false rejection rate at each step, and the sequence stops
before the first step whose bound is too high. Fixed-sequence testing needs no correction within a
stratum; the error probability is split evenly across strata (Bonferroni correction).

All labelled documents are used. Only bounded-size histograms are collected to the driver.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    get,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.llm.binomial import clopper_pearson_upper_bound
from duebook.llm.tasks import PassthroughColumns
from duebook.llm.text_measures import with_measures
from duebook.sizing import fits_broadcast
from duebook.sources.scratch import materialize

_NUM_BINS = 200
# When proposing cutoffs, one false rejection offsets this many correct rejections.
_FALSE_REJECTION_COST = 5
_MIN_GAIN = 3


@dataclass(frozen=True)
class Rule:
    """A ratio of two text metrics that is high in low-quality text. Cutoffs range up to ``top``."""

    name: str
    part: str
    whole: str
    top: float = 1

    def grade(self) -> Column:
        """Return the ratio's bin index on the cutoff grid, rounded up."""
        ratio = zeroifnull(try_divide(self.part, self.whole))
        return least(ceil(ratio * (_NUM_BINS / self.top)), lit(_NUM_BINS)).cast("int")


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("punctuation", "n_punctuation", "word_chars"),
    Rule("digits", "n_digits", "word_chars"),
    Rule("repeated_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words"),
    Rule("long_words", "word_chars", "n_words", 40),
    Rule("short_words", "n_words", "word_chars"),
)

# A rule's index in ``RULES`` and the highest bin that passes it.
Step = tuple[int, int]


@dataclass(frozen=True)
class Cutoffs:
    """The certified steps for a stratum, with statistics from its good held-out documents."""

    steps: tuple[Step, ...]
    held_out: int
    rejected: int
    risk_bound: float

    def limits(self) -> dict[str, float]:
        """Return the maximum passing ratio for each active rule."""
        return {
            RULES[rule_idx].name: max_bin * RULES[rule_idx].top / _NUM_BINS
            for rule_idx, max_bin in self.steps
        }


@dataclass(frozen=True)
class Calibration:
    """Cutoffs keyed by the value of the ``stratum`` column. The ``None`` key is the fallback."""

    stratum: str
    cutoffs: dict[str | None, Cutoffs]


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.03,
    error_prob: float = 0.05,
    max_strata: int = 200,
) -> Calibration:
    """Calibrate cutoffs from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability at least ``1 - error_prob``, the cutoffs reject at most a fraction ``risk`` of
    the good documents that pass the base rules, in all strata simultaneously. This assumes the
    labelled documents are a random sample. Of the ``max_strata`` strata with the most good held-out
    labels, those with enough get their own cutoffs. All other strata, including null, use pooled
    cutoffs whose guarantee applies to the corpus as a whole. Without enough labels, the cutoffs
    reject nothing. Null labels are ignored, and conflicting labels resolve to the lowest.
    """
    labelled_df = _build_labelled_rows(docs, labels, stratum_col)
    stratum_counts = (
        labelled_df.where("held_out AND good AND stratum IS NOT NULL")
        .groupBy("stratum")
        .count()
    )
    stratum_counts = (
        stratum_counts.orderBy(desc("count"), "stratum").limit(max_strata).collect()
    )
    min_samples = (
        2 * math.log(error_prob / (len(stratum_counts) + 1)) / math.log1p(-risk)
    )
    strata = [None, *(name for name, count in stratum_counts if count >= min_samples)]

    pooled_df = labelled_df.withColumn("stratum", lit(None).cast("string"))
    calibration_df = labelled_df.where(col("stratum").isin(strata)).union(pooled_df)
    candidate_steps = _propose_steps(calibration_df.where("NOT held_out"), strata)
    return Calibration(
        stratum_col,
        _certify_cutoffs(
            calibration_df.where("held_out AND good"), candidate_steps, risk, error_prob
        ),
    )


def apply_quality_rules(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Add the ``with_measures`` columns, ``rejected_by`` (the first failed rule) and ``kept``.

    Each row is evaluated on its own text and stratum, regardless of its id.
    """
    steps_by_stratum = {
        name: cutoffs.steps for name, cutoffs in calibration.cutoffs.items()
    }
    steps = _get_stratum_steps(
        col(calibration.stratum).cast("string"), steps_by_stratum
    )
    failed_rule_idx = get(steps, _first_failed_step(steps, _bin_rule_ratios()))[0]
    rule_names = array(*(lit(rule.name) for rule in RULES))
    reason = when(col("base_failed"), "base").otherwise(
        get(rule_names, failed_rule_idx)
    )
    evaluated_df = with_measures(docs).withColumn("rejected_by", reason)
    return evaluated_df.withColumn("kept", isnull("rejected_by"))


def drop_low_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_rules``, unchanged."""
    passthrough = PassthroughColumns(docs)
    input_cols = {
        name: col(passthrough.alias(name)) for name in ("text", calibration.stratum)
    }
    evaluated_df = apply_quality_rules(
        passthrough.rows.withColumns(input_cols), calibration
    )
    return passthrough.restore(
        evaluated_df.where("kept").select(*passthrough.rows.columns)
    )


def _bin_rule_ratios() -> Column:
    return array(*(rule.grade() for rule in RULES))


def _build_labelled_rows(
    docs: DataFrame, labels: DataFrame, stratum_col: str
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    doc_labels = materialize(doc_labels)
    texts_df = docs.select(
        "doc_id", "text", col(stratum_col).cast("string").alias("stratum")
    )
    if fits_broadcast(doc_labels):
        # This only avoids computing metrics for unlabelled texts. No text is shuffled either way.
        texts_df = texts_df.join(broadcast(doc_labels), "doc_id", "left_semi")
    is_held_out = (pmod(xxhash64("doc_id"), lit(3)) > 0).alias("held_out")
    metrics_df = with_measures(texts_df).where("NOT base_failed")
    binned_df = metrics_df.withColumn("grades", _bin_rule_ratios()).join(
        doc_labels, "doc_id"
    )
    return materialize(
        binned_df.select("doc_id", "stratum", "good", is_held_out, "grades").distinct()
    )


def _get_stratum_steps(
    stratum: Column, steps_by_stratum: dict[str | None, tuple[Step, ...]]
) -> Column:
    step_arrays = {
        name: lit([list(step) for step in steps]).cast("array<array<int>>")
        for name, steps in steps_by_stratum.items()
    }
    default_steps = step_arrays.pop(None)
    if not step_arrays:
        return default_steps
    steps_map = create_map(
        *chain.from_iterable((lit(name), steps) for name, steps in step_arrays.items())
    )
    return coalesce(steps_map[stratum], default_steps)


def _first_failed_step(steps: Column, bins: Column) -> Column:
    """Return the index of the first step that rejects the row, or -1 if none does."""
    failures = transform(steps, lambda step: get(bins, step[0]) > step[1])
    return array_position(failures, True).cast("int") - 1


def _propose_steps(
    train_df: DataFrame, strata: list[str | None]
) -> dict[str | None, tuple[Step, ...]]:
    """Per stratum, greedily add the best rule for the remaining rows until the gain is too low."""
    steps = dict.fromkeys(strata, ())
    for _ in RULES:
        passed = (
            _first_failed_step(_get_stratum_steps(col("stratum"), steps), col("grades"))
            < 0
        )
        gain = when(col("good"), -_FALSE_REJECTION_COST).otherwise(1)
        exploded_df = train_df.where(passed).select(
            "*", posexplode("grades").alias("rule", "grade")
        )
        gains_df = exploded_df.groupBy("stratum", "rule", "grade").agg(F.sum(gain))
        gains = defaultdict(lambda: np.zeros((len(RULES), _NUM_BINS + 1), np.int64))
        for name, rule_idx, bin_idx, total in gains_df.collect():
            gains[name][rule_idx, bin_idx] = total
        new_steps = {name: _select_best_steps(gains[name]) for name in strata}
        if not any(new_steps.values()):
            break
        steps = {name: steps[name] + new_steps[name] for name in strata}
    return steps


def _select_best_steps(gains: np.ndarray) -> tuple[Step, ...]:
    """Return two steps for the best rule: its most lenient optimal cutoff, then the median one."""
    cutoff_gains = gains.sum(axis=1, keepdims=True) - gains.cumsum(axis=1)
    if cutoff_gains.max() < _MIN_GAIN:
        return ()
    rule_idx = int((cutoff_gains == cutoff_gains.max()).sum(axis=1).argmax())
    best_bins = np.flatnonzero(cutoff_gains[rule_idx] == cutoff_gains.max()).tolist()
    return (rule_idx, best_bins[-1]), (rule_idx, best_bins[len(best_bins) // 2])


def _certify_cutoffs(
    good_df: DataFrame,
    candidate_steps: dict[str | None, tuple[Step, ...]],
    risk: float,
    error_prob: float,
) -> dict[str | None, Cutoffs]:
    failed_step = _first_failed_step(
        _get_stratum_steps(col("stratum"), candidate_steps), col("grades")
    )
    counts = defaultdict(dict)
    for name, step_idx, count in (
        good_df.groupBy("stratum", failed_step).count().collect()
    ):
        counts[name][step_idx] = count

    certified = {}
    for name, steps in candidate_steps.items():
        num_held_out = sum(counts[name].values())
        num_rejected = 0
        certified[name] = Cutoffs((), num_held_out, 0, 0.0)
        for step_idx in range(len(steps)):
            num_rejected += counts[name].get(step_idx, 0)
            if (
                bound := clopper_pearson_upper_bound(
                    num_rejected, num_held_out, error_prob / len(candidate_steps)
                )
            ) > risk:
                break
            certified[name] = Cutoffs(
                steps[: step_idx + 1], num_held_out, num_rejected, bound
            )
    return certified
