"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only DataFrame operations.

Two fixed base rules reject short and repetitive texts. The other rules tighten together, level by level, on a
schedule fixed before any label is seen. For each stratum and level, an exact binomial test on labelled holdout
documents checks whether the level might reject more than the allowed fraction of good documents. Levels are nested,
so fixed-sequence testing needs no correction; the significance level is split across strata (Bonferroni). Any level
that passes is valid, and the one that best separates the labels is selected (Angelopoulos et al., "Learn then test").
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import text_or_empty
from skyledger.llm.text_signals import compute_text_signals
from skyledger.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEVELS = 32


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text when the ratio of its signals `part` / `whole` exceeds a cutoff."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return the cutoff for each level. Level 0 rejects nothing, and the rest decrease geometrically."""
        step = (self.strict / self.lenient) ** (1 / (LEVELS - 1))
        return [math.inf, *(self.lenient * step**level for level in range(LEVELS))]

    def failing_level(self) -> Column:
        """Return the first level that rejects a row of signals, or `LEVELS + 1` if none does."""
        ratio = F.col(self.part) / F.greatest(self.whole, F.lit(1))
        return F.size(F.filter(F.lit(self.cutoffs()), lambda cutoff: ratio <= cutoff))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.95, strict=0.2),
    QualityRule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.2),
    QualityRule("word_length", "word_chars", "n_words", lenient=40.0, strict=10.0),
)


@dataclass(frozen=True)
class CalibrationPolicy:
    """Calibration settings that bound the false rejection rate of `rules`.

    With probability `confidence`, the rules reject at most a fraction `risk` of the good documents in all strata
    simultaneously. The guarantee covers documents that pass the base rules and assumes that the labelled documents
    are a random sample. Strata with too few labels for any test to pass are pooled, and the guarantee then holds for
    the pool. If `pool_small_strata` is false, the rules reject nothing in those strata, as in an unlabelled stratum.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    rules: tuple[QualityRule, ...] = RULES
    pool_small_strata: bool = True


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Return one row per input row with the `measure` columns, the stratum's `level`, `failed_rules` and `kept`.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. Null is treated as its
    own stratum, and a null id matches no label. Duplicate rows get the same verdict, and a ratio equal to a cutoff
    passes. Extra columns are ignored, and empty input produces empty output.
    """
    signals = materialize(measure(docs, policy.stratum), "signals")
    levels = materialize(calibrate(signals, labels, policy), "levels").select(
        F.col("stratum").alias("of"), "level"
    )
    failed_rules = F.array(
        *(
            F.when(rule.failing_level() <= F.col("level"), rule.name)
            for rule in policy.rules
        )
    )
    return (
        signals.join(levels, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .drop("of")
        .fillna({"level": 0})
        .withColumn("failed_rules", F.array_compact(failed_rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def measure(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's `doc_id`, `stratum`, the counts from `compute_text_signals` and `base_failed`."""
    counts = F.inline(F.array(compute_text_signals(text_or_empty())))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals = docs.select("doc_id", F.col(stratum_col).alias("stratum"), "text").select(
        "doc_id", "stratum", counts
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    policy: CalibrationPolicy = CalibrationPolicy(),
) -> DataFrame:
    """Select the best `level` for each `stratum` and return it with its `cutoffs` and test statistics.

    A stratum is omitted unless some level passes the test and rejects more bad documents than good ones.
    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). A document with both labels counts as good,
    which errs on the side of keeping documents.
    """
    level_counts = materialize(
        _count_rejections_by_level(signals, labels, policy), "tally"
    )
    strata = level_counts.groupBy("stratum").agg(F.sum("good").alias("labelled"))
    alpha = (1 - policy.confidence) / max(strata.count(), 1)
    is_small_stratum = F.col("labelled") < math.log(alpha) / math.log1p(-policy.risk)
    # The test key is `[stratum]`, or an empty array for pooled strata.
    test_key = F.slice(
        F.array("stratum"),
        1,
        F.when(is_small_stratum & F.lit(policy.pool_small_strata), 0).otherwise(1),
    )
    stratum_tests = strata.select(
        F.col("stratum").alias("member"), test_key.alias("test")
    )

    total_window = Window.partitionBy("test")
    cumulative_window = Window.partitionBy("test").orderBy("level")
    rejection_counts = (
        level_counts.join(stratum_tests, F.col("stratum").eqNullSafe(F.col("member")))
        .groupBy("test", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .select(
            "test",
            "level",
            F.sum("good").over(total_window).alias("n_good"),
            F.sum("good").over(cumulative_window).alias("good_rejected"),
            F.sum("bad").over(cumulative_window).alias("bad_rejected"),
        )
    )
    good_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    p_value = F.when(
        good_rejected < policy.risk * n_good,
        binomial_cdf(good_rejected, n_good, policy.risk),
    )
    gain = F.col("bad_rejected") - good_rejected
    test_stats = F.struct("level", "n_good", "good_rejected", "bad_rejected", "p_value")
    best_levels = (
        rejection_counts.withColumn("p_value", p_value)
        .filter((F.col("level") <= LEVELS) & (F.col("p_value") <= alpha) & (gain > 0))
        .groupBy("test")
        .agg(F.max_by(test_stats, F.struct(gain, -F.col("level"))).alias("best"))
    )
    cutoffs = F.struct(
        *(
            F.lit(rule.cutoffs())[F.col("best.level")].alias(rule.name)
            for rule in policy.rules
        )
    )
    return stratum_tests.join(best_levels, "test").select(
        F.col("member").alias("stratum"),
        (F.size("test") == 0).alias("pooled"),
        "best.*",
        cutoffs.alias("cutoffs"),
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the binomial probability of at most `successes`, summing the terms in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term, log_total = acc["term"], acc["total"]
        next_log_term = log_term + F.log(
            (trials - k) / (k + 1) * (probability / (1 - probability))
        )
        next_log_total = F.greatest(log_term, log_total) + F.log1p(
            F.exp(-F.abs(log_term - log_total))
        )
        return F.struct(next_log_term.alias("term"), next_log_total.alias("total"))

    initial = F.struct(
        (trials * math.log1p(-probability)).alias("term"),
        F.lit(-math.inf).alias("total"),
    )
    return F.exp(
        F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)["total"]
    )


def _count_rejections_by_level(
    signals: DataFrame, labels: DataFrame, policy: CalibrationPolicy
) -> DataFrame:
    """Count the `good` and `bad` documents first rejected at each `level`, per `stratum`."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    level = F.array_min(F.array(*(rule.failing_level() for rule in policy.rules)))
    holdout = (
        signals.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", level.alias("level"))
        .distinct()
    )
    return (
        holdout.join(doc_labels, "doc_id")
        .groupBy("stratum", "level")
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
        )
    )
