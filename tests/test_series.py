"""Series of daily runs, judged exactly at their limits. All figures are made up."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction as Part

import pytest

from fleetlake.operators import series


@pytest.mark.parametrize("rows, status", [(85, "pass"), (84, "warn"), (70, "warn"), (69, "fail"), (130, "pass")])
def test_volume_limits(rows, status):
    # A wide spread, so that only the drop from the mean of 100 counts.
    assert series.judge_volume(Part(rows), [Part(n) for n in (40, 160, 100)]) == status


def test_deviations_are_compared_exactly():
    # Mean 100, standard deviation exactly 5: 90 is exactly 2 deviations below.
    earlier = [Part(n) for n in (95, 100, 105)]
    assert [series.judge_volume(Part(2 * n, 2), earlier) for n in (93, 92, 90, 89)] == ["pass", "warn", "warn", "fail"]


@pytest.mark.parametrize("rate, status", [(Part(3, 20), "pass"), (Part(151, 1000), "warn"), (Part(1, 5), "warn"), (Part(201, 1000), "fail")])
def test_drift_limits(rate, status):
    # One and a half times and twice the mean of one tenth are still within the limits.
    assert series.judge_drift(rate, [Part(1, 10), None, Part(3, 30)]) == status


def test_drift_needs_values():
    assert series.judge_drift(None, [Part(1)] * 5) == series.judge_drift(Part(1), [None] * 5) == series.judge_drift(Part(1), [Part(0)] * 2) == "pass"
    assert series.judge_drift(Part(1), [Part(0)] * 3) == "fail"


def test_dropout_and_age_limits():
    assert [series.judge_dropout(n, 30) for n in (0, 2, 3)] == ["pass", "warn", "fail"]
    assert [series.judge_age(Part(n)) for n in (43200, 43201, 86400, 86401)] == ["pass", "warn", "warn", "fail"]


def test_quartiles_are_interpolated():
    base = series.Baseline([Part(n) for n in (4, 1, 2, 3)])
    assert (base.quartile(Part(1, 4)), base.quartile(Part(3, 4))) == (Part(7, 4), Part(13, 4))
