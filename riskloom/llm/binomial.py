"""SQL expressions for exact binomial tail probabilities and confidence bounds."""

# Stirling's series is accurate to double precision at or above this threshold; below it, `factorial` is exact.
_STIRLING_THRESHOLD = 21
_BISECTION_STEPS = 40


def _log_factorial(n: str) -> str:
    n = f"double({n})"
    correction = f"pow({n}, -1) / 12 - pow({n}, -3) / 360 + pow({n}, -5) / 1260"
    series = f"({n} + 0.5) * ln({n}) - {n} + ln(2 * pi()) / 2 + {correction}"
    return f"if({n} < {_STIRLING_THRESHOLD}, ln(factorial(int({n}))), {series})"


def binomial_cdf(events: str, trials: str, rate: str) -> str:
    """Compute the probability of at most `events` successes in `trials`. Requires `events / trials <= rate < 1`.

    The sum is truncated to the terms at or below `events` that are significant at double precision.
    """
    log_last_term = (
        f"{_log_factorial(trials)} - {_log_factorial(events)} - {_log_factorial(f'{trials} - {events}')}"
        f" + {events} * ln({rate}) + ({trials} - {events}) * log1p(-{rate})"
    )
    event_counts = (
        f"sequence(greatest({events} - bigint(10 * sqrt({events})) - 50, 0L), {events})"
    )
    horner_step = (
        f"(total, j) -> 1 + total * j / ({trials} - j + 1) * (1 - {rate}) / {rate}"
    )
    return f"exp({log_last_term}) * aggregate({event_counts}, 0D, {horner_step})"


def clopper_pearson_upper_bound(events: str, trials: str, alpha: str) -> str:
    """Compute the one-sided Clopper-Pearson upper bound on the rate at confidence `1 - alpha`, for `alpha < 0.5`."""
    midpoint = "((span.low + span.high) / 2)"
    next_interval = (
        f"if({binomial_cdf(events, trials, midpoint)} > {alpha},"
        f" named_struct('low', {midpoint}, 'high', span.high), named_struct('low', span.low, 'high', {midpoint}))"
    )
    initial_interval = f"named_struct('low', {events} / {trials}, 'high', 1D)"
    final_interval = f"aggregate(sequence(1, {_BISECTION_STEPS}), {initial_interval}, (span, step) -> {next_interval})"
    return f"if({events} >= {trials}, 1D, {final_interval}.high)"
