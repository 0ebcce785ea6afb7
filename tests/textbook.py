"""Naive reference implementations of statistical functions, used to verify job results."""

import math
from collections.abc import Sequence
from statistics import fmean, variance

import numpy as np


def t_two_sided_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by integrating the Student's t density with Simpson's rule."""
    x, step = np.linspace(0, abs(t), 200_001, retstep=True)
    log_scale = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    density = np.exp(log_scale - (dof + 1) / 2 * np.log1p(x * x / dof))
    return (
        1 - 2 * step / 3 * (density[0:-1:2] + 4 * density[1::2] + density[2::2]).sum()
    )


def welch_t_test(
    control: Sequence[float], treatment: Sequence[float]
) -> tuple[float | None, float | None]:
    """Return Welch's t-statistic and two-sided p-value, or ``(None, None)`` if they are undefined."""
    if min(len(control), len(treatment)) < 2:
        return None, None
    squared_std_errors = [variance(arm) / len(arm) for arm in (control, treatment)]
    if not sum(squared_std_errors):
        return None, None
    t = (fmean(treatment) - fmean(control)) / math.sqrt(sum(squared_std_errors))
    dof = sum(squared_std_errors) ** 2 / sum(
        se2**2 / (len(arm) - 1)
        for se2, arm in zip(squared_std_errors, (control, treatment))
    )
    return t, t_two_sided_p_value(t, dof)


def roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return float(np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
