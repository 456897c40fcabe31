"""Tests for the trend fitted to each plant's daily performance ratio."""

from datetime import date, timedelta

import numpy as np
import pytest

from sunsieve.operators.energy import fit_performance_drift
from tests.support import create_df

DAILY_PERFORMANCE_SCHEMA = (
    "plant_id bigint, reading_date date, energy_kwh double, expected_kwh double,"
    " performance_ratio double"
)
SOILED, STEADY, NOISY, DIM_END, ONE_DAY, TWO_DAYS, DARK = range(7)
NOISE = np.random.default_rng(0).normal(size=60).tolist()
# Daily history per plant, as (day offset, performance ratio, expected kWh) tuples.
HISTORIES = {
    SOILED: [
        (day, 0.85 - 0.002 * day + 0.01 * NOISE[day], 500.0 + 9 * day)
        for day in range(60)
    ],
    STEADY: [(day, 0.8, 700.0) for day in range(60)],
    NOISY: [(0, 0.9, 700.0), (7, 0.6, 700.0), (14, 0.85, 700.0), (21, 0.65, 700.0)],
    DIM_END: [(day, 0.8, 700.0) for day in range(20)]
    + [(20, 0.1, 0.01), (21, None, 0.0)],
    ONE_DAY: [(3, 0.8, 0.3)],
    TWO_DAYS: [(0, 0.8, 700.0), (14, 0.7, 100.0)],
    DARK: [(0, None, 0.0)],
}


@pytest.fixture(scope="module")
def drift(spark):
    rows = [
        (
            plant,
            date(2024, 1, 1) + timedelta(day),
            (ratio or 0) * expected_kwh,
            expected_kwh,
            ratio,
        )
        for plant, history in HISTORIES.items()
        for day, ratio, expected_kwh in history
    ]
    return {
        row.plant_id: row
        for row in fit_performance_drift(
            create_df(spark, DAILY_PERFORMANCE_SCHEMA, rows)
        ).collect()
    }


@pytest.mark.parametrize("plant", [SOILED, NOISY])
def test_trend_matches_weighted_least_squares(drift, plant):
    days, ratios, expected_kwh = np.array(HISTORIES[plant]).T
    (slope, _), covariance = np.polyfit(
        days / 7, ratios, 1, w=np.sqrt(expected_kwh), cov=True
    )
    assert drift[plant].weekly_change == pytest.approx(slope)
    assert drift[plant].standard_error == pytest.approx(np.sqrt(covariance[0, 0]))
    assert drift[plant].performance_ratio == pytest.approx(
        np.average(ratios, weights=expected_kwh)
    )


def test_only_significant_decline_is_flagged_as_falling(drift):
    assert drift[NOISY].weekly_change < drift[SOILED].weekly_change < 0
    assert [plant for plant, row in drift.items() if row.is_falling] == [SOILED]


def test_downweights_low_irradiance_days_and_excludes_zero_irradiance_days(drift):
    assert (drift[DIM_END].days, drift[DIM_END].last_date) == (21, date(2024, 1, 21))
    assert drift[DIM_END].weekly_change == pytest.approx(0, abs=1e-5)
    assert DARK not in drift


def test_short_histories_return_null_for_undefined_statistics(drift):
    one_day = drift[ONE_DAY]
    two_days = drift[TWO_DAYS]
    assert (one_day.weekly_change, one_day.standard_error, one_day.is_falling) == (
        None,
        None,
        None,
    )
    assert two_days.weekly_change == pytest.approx(-0.05)
    assert (two_days.standard_error, two_days.is_falling) == (None, None)
