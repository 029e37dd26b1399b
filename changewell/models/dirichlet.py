"""Dirichlet distribution helpers that NumPy does not provide."""

import numpy as np

# Even-index Bernoulli numbers. The asymptotic series are accurate to twelve digits for arguments >= _SHIFT.
_BERNOULLI = {
    2: 1 / 6,
    4: -1 / 30,
    6: 1 / 42,
    8: -1 / 30,
    10: 5 / 66,
    12: -691 / 2730,
    14: 7 / 6,
    16: -3617 / 510,
}
_SHIFT = 6


def expected_log(alpha: np.ndarray) -> np.ndarray:
    """Return E[log X] for X ~ Dirichlet(``alpha``), with each distribution's parameters along the first axis."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def newton_step(alpha: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """Return the Newton step from ``alpha`` towards the Dirichlet with E[log X] = ``mean_logs`` (Minka, 2000)."""
    gradient = mean_logs - expected_log(alpha)
    hessian_diag = -_trigamma(alpha)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(alpha.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _digamma(values: np.ndarray) -> np.ndarray:
    inverse = 1 / (values + _SHIFT)
    inverse_sq = inverse * inverse
    series = np.zeros_like(inverse)
    for power, bernoulli in reversed(_BERNOULLI.items()):
        series += bernoulli / power
        series *= inverse_sq
    for step in range(_SHIFT):
        series += 1 / (values + step)
    # Match Spark ML's digamma, which underestimates by up to 3e-9. Otherwise fits would differ in the last digits.
    spark_inverse_sq = 1 / np.square(np.maximum(values, values - np.floor(values) + 49))
    series += spark_inverse_sq * spark_inverse_sq * (1 / 60 - spark_inverse_sq / 126)
    return -(np.log(inverse) + inverse / 2 + series)


def _trigamma(values: np.ndarray) -> np.ndarray:
    inverse = 1 / (values + _SHIFT)
    series = sum(
        bernoulli * inverse ** (power + 1) for power, bernoulli in _BERNOULLI.items()
    )
    return (
        inverse
        + inverse**2 / 2
        + series
        + sum((values + step) ** -2 for step in range(_SHIFT))
    )
