"""Quality filter that rejects documents with high perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.columns import sql_literal, aliased_columns
from riskloom.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    select_texts,
    workspace,
)
from riskloom.llm.kneser_ney import train_kneser_ney
from riskloom.sources.scratch import checkpoint_df

# Log perplexity is binned in steps of 0.001 so that exact quantiles need little memory.
_BINS_PER_NAT = 1000


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `lang`, `n_tokens`, Kneser-Ney `perplexity`, per-language `threshold` and `kept` flag.

    `trusted_ids` lists the `doc_id`s of known good documents, all of which are used without sampling. The model
    is trained on every n-gram of two thirds of them. The other third must be held out, as it calibrates the
    thresholds: each language's threshold is the `quantile` of its holdout perplexities, so that fraction of good
    documents passes however much low-quality text the corpus contains. For a language with too few holdout
    documents to estimate the quantile, the quantile pooled over all languages is used as a lower bound.

    Documents at the threshold are kept. Documents with no words, including null texts, are rejected. A language
    with no holdout documents has a null threshold and rejects nothing else; null is treated as its own language.
    In both tables, rows with a null id are dropped and ids are deduplicated.
    """
    if not 0 < quantile < 1:
        raise ValueError("the quantile must lie between 0 and 1")
    with workspace(docs.sparkSession) as scratch:
        docs = deduplicate_by_doc_id(docs, "lang")
        trusted_ids = scratch.store(
            trusted_ids.selectExpr("bigint(doc_id) AS doc_id").distinct()
        )
        is_held_out = f"(pmod(xxhash64(doc_id, {seed}), 3) = 0)"
        train_ids = broadcast_if_small(trusted_ids).filter(f"NOT {is_held_out}")
        model = train_kneser_ney(
            select_texts(docs.join(train_ids, "doc_id", "left_semi")), order, scratch
        )
        scores = scratch.store(
            model.log_probabilities(select_texts(docs))
            .join(docs.select("doc_id", "lang"), "doc_id")
            .selectExpr(
                "*", f"ceil(-{_BINS_PER_NAT} * log_probability / n_tokens) AS level"
            )
        )
        holdout_scores = scores.filter(f"n_tokens > 1 AND {is_held_out}").join(
            trusted_ids, "doc_id", "left_semi"
        )
        cutoffs = broadcast_if_small(
            scratch.store(_compute_cutoffs(holdout_scores, quantile))
        )
        result_columns = aliased_columns(
            perplexity="exp(-log_probability / n_tokens)",
            threshold=f"exp(cutoff / {_BINS_PER_NAT})",
            kept="n_tokens > 1 AND coalesce(level <= cutoff, true)",
        )
        scores_with_cutoffs = scores.join(cutoffs, expr("lang <=> cutoff_lang"), "left")
        return checkpoint_df(
            scores_with_cutoffs.select("doc_id", "lang", "n_tokens", *result_columns)
        )


def _compute_cutoffs(holdout_scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the highest accepted log-perplexity bin (`level`) for each language."""
    quantile_expr = (
        f"percentile_disc({sql_literal(quantile)}) WITHIN GROUP (ORDER BY level)"
    )
    pooled_cutoff = sql_literal(holdout_scores.selectExpr(quantile_expr).first()[0])
    cutoff_expr = f"greatest({quantile_expr}, if(count(*) * {sql_literal(1 - quantile)} < 1, {pooled_cutoff}, NULL))"
    return holdout_scores.groupBy(*aliased_columns(cutoff_lang="lang")).agg(
        *aliased_columns(cutoff=cutoff_expr)
    )
