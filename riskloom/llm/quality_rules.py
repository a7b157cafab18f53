"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Implements learn-then-test risk control (Angelopoulos et al., 2021). A quarter of the labelled documents are
used to estimate each signal's mean and standard deviation per stratum. A candidate set of cutoffs lies
`leniency` standard deviations above the means. The remaining labelled documents form the holdout set: a
candidate is certified if the exact binomial upper bound on its false rejection rate is within the limit. The
significance level is split across strata (Bonferroni correction). Within a stratum, candidates are tested from
most to least lenient until one fails; this fixed-sequence testing needs no further correction. All steps run
in Spark SQL.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.columns import (
    sql_literal,
    sql_literals,
    aliased_columns,
    over_clause,
)
from riskloom.llm.binomial import clopper_pearson_upper_bound
from riskloom.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    select_texts,
    workspace,
)
from riskloom.llm.text_statistics import compute_text_statistics
from riskloom.sources.scratch import Scratch, checkpoint_df

# Quality signals as SQL expressions over the output of `compute_text_statistics`. Higher is always worse.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "ln(word_chars / n_words)",
    "short_words": "-ln(word_chars / n_words)",
}

_FAILS_BASE_RULES = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Added to each standard deviation so that a signal that is always zero in good documents still has a nonzero scale.
_MIN_SPREAD = 0.002


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: with probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`."""

    max_false_rejection: float = 0.02
    confidence: float = 0.95
    leniencies: tuple[float, ...] = (
        2.0,
        2.5,
        3.0,
        3.5,
        4.0,
        5.0,
        6.0,
        8.0,
        11.0,
        16.0,
        23.0,
        32.0,
        45.0,
        64.0,
    )
    signals: Mapping[str, str] = field(default_factory=SIGNALS.copy)

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the false rejection rate must be in (0, 1), and the confidence in (0.5, 1)"
            )


@dataclass(frozen=True)
class RuleResults:
    """`verdicts` has one row per document; `cutoffs` has one row per stratum with a certified candidate."""

    verdicts: DataFrame
    cutoffs: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    control: RiskControl = RiskControl(),
) -> RuleResults:
    """Calibrate cutoffs on all of `labels` (`doc_id`, `quality` 1 for good or 0 for bad) and classify every document.

    `verdicts` contains `doc_id`, `stratum`, the `compute_text_statistics` columns, `base_failed`, `broken_rules`
    and `kept`. A document fails the base rules if it has fewer than 10 words (including null and empty texts) or
    more than 20% of its words are repeated. The guarantee covers only good documents that pass the base rules.
    The certified candidate with the fewest holdout errors is selected, with ties going to the most lenient.
    A signal equal to its cutoff passes.

    A stratum with too few labels to certify any candidate uses only the base rules; null is treated as its own
    stratum. Null labels are ignored, and conflicting labels resolve to the lower quality. Rows with a null id
    are dropped and ids are deduplicated.
    """
    with workspace(docs.sparkSession) as scratch:
        docs = deduplicate_by_doc_id(
            docs.select("doc_id", "text", col(stratum).alias("stratum")), "stratum"
        )
        statistics = scratch.store(
            compute_text_statistics(select_texts(docs, "stratum"), "doc_id", "stratum")
        )
        doc_signals = statistics.selectExpr(
            "*", f"{_FAILS_BASE_RULES} AS base_failed"
        ).selectExpr(
            "*",
            f"if(base_failed, NULL, array({', '.join(control.signals.values())})) AS signals",
        )
        doc_labels = (
            labels.filter("quality IS NOT NULL")
            .groupBy("doc_id")
            .agg(*aliased_columns(is_good="min(int(quality)) = 1"))
        )
        labelled = doc_signals.filter("NOT base_failed").join(doc_labels, "doc_id")
        examples = labelled.selectExpr(
            "stratum",
            "signals",
            "is_good",
            "pmod(xxhash64(doc_id), 4) > 0 AS is_holdout",
        )
        cutoffs = checkpoint_df(_calibrate(scratch.store(examples), control, scratch))
        failed_rules_expr = f"filter(array({sql_literals(control.signals)}), (rule, i) -> signals[i] > cutoffs[rule])"
        verdicts = (
            _join_on_stratum(doc_signals, cutoffs.select("stratum", "cutoffs"), "left")
            .selectExpr(
                *statistics.columns,
                "base_failed",
                f"array_join({failed_rules_expr}, ',') AS broken_rules",
            )
            .selectExpr("*", "NOT base_failed AND broken_rules = '' AS kept")
        )
        return RuleResults(checkpoint_df(verdicts), cutoffs)


def _join_on_stratum(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    strata = broadcast_if_small(
        lookup_df.withColumnRenamed("stratum", "listed_stratum")
    )
    return df.join(strata, expr("stratum <=> listed_stratum"), how).drop(
        "listed_stratum"
    )


def _calibrate(
    examples: DataFrame, control: RiskControl, scratch: Scratch
) -> DataFrame:
    """Return each stratum's selected `leniency`, per-rule `cutoffs`, holdout counts and `risk_bound`."""

    def aggregate_signals(agg_func: str) -> str:
        return f"array({', '.join(f'round({agg_func}(signals[{i}]), 6)' for i in range(len(control.signals)))})"

    train_groups = examples.filter("is_good AND NOT is_holdout").groupBy("stratum")
    baselines = scratch.store(
        train_groups.agg(
            *aliased_columns(
                means=aggregate_signals("avg"), spreads=aggregate_signals("stddev_pop")
            )
        )
    )
    limits_expr = f"zip_with(means, spreads, (mean, spread) -> mean + leniency * (spread + {sql_literal(_MIN_SPREAD)}))"
    holdout_metrics = (
        _join_on_stratum(examples.filter("is_holdout"), baselines)
        .selectExpr(
            "*", f"explode(array({sql_literals(control.leniencies)})) AS leniency"
        )
        .selectExpr("*", f"{limits_expr} AS limits")
        .selectExpr(
            "*",
            "array_max(zip_with(signals, limits, (signal, limit) -> signal > limit)) AS rejected",
        )
        .groupBy("stratum", "leniency", "limits")
        .agg(
            *aliased_columns(
                good_docs="count_if(is_good)",
                good_rejected="count_if(is_good AND rejected)",
                bad_kept="count_if(NOT is_good AND NOT rejected)",
            )
        )
    )
    alpha = (1 - control.confidence) / max(baselines.count(), 1)
    return (
        holdout_metrics.selectExpr(
            "*",
            f"{clopper_pearson_upper_bound('good_rejected', 'good_docs', sql_literal(alpha))} AS risk_bound",
        )
        .selectExpr(
            "*",
            f"max(risk_bound) {over_clause('stratum', order='leniency DESC')} AS worst_so_far",
        )
        .filter(f"worst_so_far <= {sql_literal(control.max_false_rejection)}")
        .selectExpr(
            "*",
            f"row_number() {over_clause('stratum', order='good_rejected + bad_kept, leniency DESC')} AS place",
        )
        .filter("place = 1")
        .withColumn(
            "cutoffs",
            expr(f"map_from_arrays(array({sql_literals(control.signals)}), limits)"),
        )
        .drop("limits", "worst_so_far", "place")
    )
