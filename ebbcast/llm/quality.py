"""Quality filters calibrated to bound the false rejection rate on good documents.

The labelled texts are split in two. The proposal split selects a cutoff for each useful signal. The
holdout split evaluates those cutoffs, and increasingly lenient multiples of them, with an exact
binomial test per stratum. Each stratum gets the strictest threshold that passes (Angelopoulos et
al., "Learn then Test", 2021). The thresholds are nested, so fixed-sequence testing applies, and a
Bonferroni correction covers the strata that have enough labels to pass. No Python runs on the
executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.columns import coalesce_empty
from ebbcast.llm.quality_signals import (
    BASE_COUNTS,
    SIGNALS,
    fails_base_rules,
    signal,
    text_counts,
)
from ebbcast.llm.rows import packed, row_key
from ebbcast.sources.workspace import materialise

# Candidate severity thresholds, as multiples of the proposed cutoffs.
SEVERITY_THRESHOLDS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0)

# Cutoffs are grid-searched between 0 and 1 on one in _PROPOSAL_SPLIT_MODULUS labelled texts. A false
# rejection outweighs several correct ones, and a rule needs a net gain of more than one text.
_CUTOFF_STEPS = 200
_PROPOSAL_SPLIT_MODULUS = 3
_FALSE_REJECTION_COST = 5
_MIN_GAIN = 2

_MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True)
class RiskBound:
    """Bound each stratum's false rejection rate by ``false_rejection``, at joint ``confidence``.

    The bound applies to texts that pass the base rules, and assumes the labelled texts are a random
    sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(f"Both figures must lie strictly between 0 and 1: {self}")


def binomial_log_cdf(successes: Column, trials: Column, prob: float) -> Column:
    """Return the exact log P(X <= successes) for X ~ Binomial(trials, prob)."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((trials - k + 1) / k * (prob / (1 - prob)))
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-prob)
    initial = F.struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_cdf = F.aggregate(F.sequence(F.lit(1), successes), initial, add_term)["total"]
    return F.when(successes > 0, log_cdf).otherwise(log_p_zero)


def _best_cutoff(gain_by_step: Mapping[int, int]) -> tuple[int, float]:
    """Return the maximum gain from rejecting steps above a cutoff, and the median best cutoff."""
    gains = {
        cutoff: sum(gain for step, gain in gain_by_step.items() if step > cutoff)
        for cutoff in range(1, _CUTOFF_STEPS)
    }
    max_gain = max(gains.values())
    tied_cutoffs = [cutoff for cutoff, gain in gains.items() if gain == max_gain]
    return max_gain, tied_cutoffs[len(tied_cutoffs) // 2] / _CUTOFF_STEPS


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Greedily select signals and cutoffs, scoring each on the texts that are not yet rejected."""
    cutoffs: dict[str, float] = {}
    gain = F.when(F.col("is_good"), -_FALSE_REJECTION_COST).otherwise(1).alias("gain")
    while unused := [name for name in SIGNALS if name not in cutoffs]:
        histogram = (
            labelled.filter(severity(cutoffs) <= 1)
            .select(
                gain,
                *(F.ceil(signal(name) * _CUTOFF_STEPS).alias(name) for name in unused),
            )
            .unpivot("gain", unused, "signal", "step")
            .groupBy("signal", "step")
            .agg(F.sum("gain").alias("gain"))
            .collect()
        )
        candidates = {
            name: _best_cutoff(
                {row.step: row.gain for row in histogram if row.signal == name}
            )
            for name in unused
        }
        best_signal = max(candidates, key=lambda name: candidates[name][0])
        if candidates[best_signal][0] < _MIN_GAIN:
            break
        cutoffs[best_signal] = candidates[best_signal][1]
    return cutoffs


def severity(cutoffs: Mapping[str, float]) -> Column:
    """Return the maximum ratio of any signal to its cutoff."""
    ratios = (signal(name) / cutoff for name, cutoff in cutoffs.items())
    return F.array_max(F.array(F.lit(0.0), *ratios))


def _select_testable_strata(
    strata: DataFrame, risk: RiskBound
) -> tuple[DataFrame, int]:
    """Return the strata large enough to pass a Bonferroni-corrected test, and their count.

    Smaller strata would fail even with zero rejections, so the correction excludes them (Tarone, "A
    Modified Bonferroni Method for Discrete Data", 1990). Only the distinct stratum sizes are
    collected to the driver: fewer than sqrt(2n) rows for n texts.
    """
    n_tested, min_size = 0, math.inf
    for n_good, n_strata in sorted(
        strata.groupBy("n_good").count().collect(), reverse=True
    ):
        if (n_tested + n_strata) * (
            1 - risk.false_rejection
        ) ** n_good > 1 - risk.confidence:
            break
        n_tested, min_size = n_tested + n_strata, n_good
    return strata.filter(F.col("n_good") >= min_size), n_tested


def calibrate_thresholds(holdout: DataFrame, risk: RiskBound) -> DataFrame:
    """Return the strictest ``max_severity`` that satisfies the risk bound for each stratum.

    ``holdout`` has the (stratum, severity) rows of held-out good texts. Strata with too few rows to
    validate any threshold are omitted.
    """
    tests = (
        F.struct(
            F.lit(threshold).alias("leniency"),
            F.count_if(F.col("severity") > threshold).alias("n_rejected"),
        )
        for threshold in SEVERITY_THRESHOLDS
    )
    stratum_counts = materialise(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("n_good"), F.array(*tests).alias("tests")
        )
    )
    strata, n_strata = _select_testable_strata(stratum_counts, risk)
    log_p = binomial_log_cdf(F.col("n_rejected"), F.col("n_good"), risk.false_rejection)
    thresholds = (
        strata.select("stratum", "n_good", F.inline("tests"))
        .filter(log_p <= math.log((1 - risk.confidence) / max(n_strata, 1)))
        .groupBy("stratum")
        .agg(F.min("leniency").alias("max_severity"))
    )
    # Materialising forces a new shuffle for the join, which lets AQE split a skewed stratum.
    return (
        F.broadcast(thresholds)
        if n_strata <= _MAX_BROADCAST_STRATA
        else materialise(thresholds)
    )


def _get_distinct_labelled_texts(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts per stratum, since duplicates are not independent samples."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 1).alias("is_good"))
    )
    texts = metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    group_cols = texts.drop("doc_id", "key", "is_good").columns
    return materialise(
        texts.groupBy(*group_cols).agg(F.bool_or("is_good").alias("is_good"))
    )


def _compute_verdicts(
    docs: DataFrame, labels: DataFrame, stratum: str, risk: RiskBound
) -> DataFrame:
    text = coalesce_empty("text")
    metrics = materialise(
        docs.select(
            "doc_id",
            row_key(stratum).alias("key"),
            # Wrap the stratum in a struct to make the join null-safe.
            F.struct(F.col(stratum).alias("value")).alias("stratum"),
            F.xxhash64(text).alias("text_hash"),
            F.inline(F.array(text_counts(text))),
        ).withColumn("base_failed", fails_base_rules())
    )
    labelled = _get_distinct_labelled_texts(metrics, labels)
    in_proposal = F.pmod("text_hash", F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    severity_expr = severity(propose_cutoffs(labelled.filter(in_proposal)))
    holdout = labelled.filter(~in_proposal & F.col("is_good")).withColumn(
        "severity", severity_expr
    )
    exceeds_threshold = F.coalesce(
        F.col("severity") > F.col("max_severity"), F.lit(False)
    )
    return (
        metrics.withColumn("severity", severity_expr)
        .join(calibrate_thresholds(holdout, risk), "stratum", "left")
        .withColumn("kept", ~F.col("base_failed") & ~exceeds_threshold)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Evaluate each (doc_id, text, stratum) row with rules calibrated on (doc_id, quality) labels.

    Returns doc_id, the ``BASE_COUNTS``, base_failed, kept, severity and the stratum's max_severity.
    If the labels cannot validate any threshold, max_severity is null and only the base rules apply.

    Texts are not truncated; a null or empty text has no words and fails the base rules. Null is
    treated as a separate stratum. Rows with null or duplicate ids are evaluated normally. Null
    labels are ignored, and a text with conflicting labels counts as good. Empty input returns an
    empty result.
    """
    return _compute_verdicts(docs, labels, stratum, risk).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "severity", "max_severity"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    rejected = (
        _compute_verdicts(docs, labels, stratum, risk)
        .filter(~F.col("kept"))
        .select("key")
    )
    return (
        packed(docs, key=row_key(stratum))
        .join(rejected, "key", "left_anti")
        .select("row.*")
    )
