"""Estimate provider coding intensity while controlling for member morbidity.

The HCC count of a claim is modelled as the global mean plus a member effect plus a provider effect,
with a ridge penalty on all effects. Both effect vectors grow with the data, so neither is collected
to the driver: member effects are eliminated algebraically, and the remaining system is solved by
conjugate gradients, with each step implemented as a pair of joins. Join hints force a shuffle, because
a broadcast would send an entire vector through the driver on every iteration.
"""

from pyspark.sql import DataFrame

from riskloom.domain import CLAIM_KEYS, MEMBER_KEYS, V28
from riskloom.functions.columns import column_map, sql_literal, aliased_columns
from riskloom.operators.encounters import prepare_claim_diagnoses
from riskloom.operators.relational import union_by_name
from riskloom.sources.scratch import Scratch, checkpoint_df
from riskloom.sources.value_sets import ValueSets

_PROVIDER_KEY = "rendering_npi"


def build_claim_examples(
    medical_claims: DataFrame,
    eligible_lines: DataFrame,
    diagnoses: DataFrame,
    value_sets: ValueSets,
    map_year: int,
) -> DataFrame:
    """Return eligible claims with their provider and V28 HCC count (`hccs`), using the `map_year` diagnosis map."""
    claim_lines = union_by_name(
        [
            medical_claims.selectExpr(*CLAIM_KEYS, _PROVIDER_KEY),
            eligible_lines.selectExpr(*CLAIM_KEYS, "true AS eligible"),
        ]
    )
    eligible_claims = (
        claim_lines.groupBy(*CLAIM_KEYS)
        .agg(
            *aliased_columns(
                rendering_npi=f"min({_PROVIDER_KEY})", eligible="bool_or(eligible)"
            )
        )
        .filter(f"eligible AND {_PROVIDER_KEY} IS NOT NULL")
    )
    diagnosis_map = value_sets.diagnosis_map.filter(
        f"payment_year = {map_year:d} AND model_version = '{V28}'"
    )
    hcc_counts = (
        prepare_claim_diagnoses(diagnoses)
        .join(diagnosis_map, "code", "left")
        .groupBy(*CLAIM_KEYS)
        .agg(*aliased_columns(hccs="count(DISTINCT hcc_code)"))
    )
    return eligible_claims.join(hcc_counts, list(CLAIM_KEYS)).selectExpr(
        *MEMBER_KEYS, _PROVIDER_KEY, "hccs"
    )


def fit_provider_effects(
    examples: DataFrame, penalty: float = 5.0, tolerance: float = 0.004
) -> DataFrame:
    """Return each provider's `claims`, `mean_hccs` and fitted `effect`, within `tolerance` of the exact solution.

    The system is strictly diagonally dominant, so the largest ratio of a residual to its row's dominance
    `margin` bounds the error of every effect. This bound is the convergence criterion.
    """
    with Scratch(examples.sparkSession) as scratch:
        visits, global_mean = _aggregate_visits(examples, scratch)
        state = stored_state = _initialize_solver_state(
            visits, global_mean, penalty, scratch
        )
        previous_step = None
        while not state.filter(
            f"abs(residual) > {sql_literal(tolerance)} * margin"
        ).isEmpty():
            stale_state, stored_state = stored_state, _apply_system_matrix(
                state, visits, penalty, scratch
            )
            scratch.release(stale_state)
            state, previous_step = _conjugate_gradient_step(stored_state, previous_step)
        return checkpoint_df(
            state.selectExpr(
                _PROVIDER_KEY, "claims", "hccs / claims AS mean_hccs", "effect"
            )
        )


def _aggregate_visits(examples: DataFrame, scratch: Scratch) -> tuple[DataFrame, float]:
    """Return materialized member-provider totals and the global mean. `member` is a surrogate key to reduce shuffle size."""
    pair_totals = scratch.store(
        examples.groupBy(*MEMBER_KEYS, _PROVIDER_KEY).agg(
            *aliased_columns(claims="count(*)", hccs="sum(hccs)")
        )
    )
    ((global_mean,),) = pair_totals.selectExpr(
        "coalesce(sum(hccs) / sum(claims), 0D)"
    ).collect()
    member_ids = scratch.store(
        pair_totals.select(*MEMBER_KEYS)
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS member")
    )
    visits = scratch.store(
        pair_totals.join(member_ids.hint("merge"), list(MEMBER_KEYS)).drop(*MEMBER_KEYS)
    )
    scratch.release(pair_totals, member_ids)
    return visits, global_mean


def _compute_member_effects(
    visits: DataFrame, penalty: float, scratch: Scratch, **total_exprs: str
) -> DataFrame:
    """Compute the regularized mean of each total per member, materialized so that joins can split skewed keys."""
    regularized_means = {
        name: f"sum({expr}) / (sum(claims) + {sql_literal(penalty)})"
        for name, expr in total_exprs.items()
    }
    return scratch.store(
        visits.groupBy("member").agg(*aliased_columns(**regularized_means))
    )


def _sum_member_effects_by_provider(
    visits: DataFrame, member_effects: DataFrame
) -> DataFrame:
    """Sum claim-weighted member effects per provider, giving the part of each total that member effects explain."""
    weighted_sums = {
        name: f"sum(claims * {name})"
        for name in member_effects.columns
        if name != "member"
    }
    return (
        visits.join(member_effects.hint("merge"), "member")
        .groupBy(_PROVIDER_KEY)
        .agg(*aliased_columns(claims="sum(claims)", hccs="sum(hccs)", **weighted_sums))
    )


def _initialize_solver_state(
    visits: DataFrame, global_mean: float, penalty: float, scratch: Scratch
) -> DataFrame:
    centered_hccs = f"hccs - claims * {sql_literal(global_mean)}"
    member_effects = _compute_member_effects(
        visits, penalty, scratch, absorbed=centered_hccs, coupling="claims"
    )
    state = _sum_member_effects_by_provider(visits, member_effects).select(
        _PROVIDER_KEY,
        "claims",
        "hccs",
        *aliased_columns(
            diagonal=f"claims + {sql_literal(penalty)}",
            margin=f"claims + {sql_literal(penalty)} - coupling",
            residual=f"{centered_hccs} - absorbed",
            effect="0D",
            direction="0D",
            direction_image="0D",
        ),
    )
    stored_state = scratch.store(state)
    scratch.release(member_effects)
    return stored_state


def _apply_system_matrix(
    state: DataFrame, visits: DataFrame, penalty: float, scratch: Scratch
) -> DataFrame:
    """Materialize the state with the preconditioned residual (`probe`) and its matrix-vector product (`probe_image`)."""
    state = state.selectExpr("*", "residual / diagonal AS probe")
    visits_with_residuals = visits.join(
        state.select(_PROVIDER_KEY, "probe").hint("shuffle_hash"), _PROVIDER_KEY
    )
    member_effects = _compute_member_effects(
        visits_with_residuals, penalty, scratch, absorbed="claims * probe"
    )
    provider_sums = _sum_member_effects_by_provider(visits, member_effects).select(
        _PROVIDER_KEY, "absorbed"
    )
    matvec_expr = "residual - absorbed AS probe_image"
    stored_state = scratch.store(
        state.join(provider_sums.hint("merge"), _PROVIDER_KEY).selectExpr(
            *state.columns, matvec_expr
        )
    )
    scratch.release(member_effects)
    return stored_state


def _conjugate_gradient_step(
    state: DataFrame, previous_step: tuple[float, float] | None
) -> tuple[DataFrame, tuple[float, float]]:
    """Run one preconditioned step of the Chronopoulos-Gear variant, which needs one matrix-vector product."""
    ((rho, curvature),) = state.selectExpr(
        "sum(probe * residual)", "sum(probe * probe_image)"
    ).collect()
    beta = rho / previous_step[0] if previous_step else 0.0
    curvature -= beta * rho / previous_step[1] if previous_step else 0.0
    if not (rho > 0 and curvature > 0):
        raise ArithmeticError(
            "rounding errors have broken the fit down; ask for a larger tolerance or penalty"
        )
    alpha = rho / curvature
    direction_updates = column_map(
        direction=f"probe + {sql_literal(beta)} * direction",
        direction_image=f"probe_image + {sql_literal(beta)} * direction_image",
    )
    solution_updates = column_map(
        effect=f"effect + {sql_literal(alpha)} * direction",
        residual=f"residual - {sql_literal(alpha)} * direction_image",
    )
    return state.withColumns(direction_updates).withColumns(solution_updates).drop(
        "probe", "probe_image"
    ), (rho, alpha)
