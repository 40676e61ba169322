"""Test audit and planning queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from arrivalcast.models.fitting import fit_volume
from arrivalcast.models.validation import compare_models, weekday_residuals
from arrivalcast.operators.counts import daily_counts
from arrivalcast.queries import history, planning, registrations, steps
from tests.support import make_arrivals_from_counts, assert_same_rows

Z = 1.2815515655446


def feb(day: int) -> date:
    return date(2018, 2, day)


def make_registration(registration_time: str, received_at: datetime) -> tuple:
    return 1, 1, registration_time, "North", None, None, "ed.dat", received_at


IN_TIME = datetime(2018, 2, 19, 23, 59, 59)
LATE = datetime(2018, 2, 20)
TABLES = {
    "sites": [(1, "North")],
    "feeds": [("ed", "emergency"), ("mute", "direct")],
    "inbound_files": [
        (1, "ed_2018_02_19.dat", "a", LATE),
        (2, "ed_2018_2_20.dat", None, LATE),
        (3, "ed_2018_03_05.dat", "a", LATE),
        (4, "ed_2018_03_06.dat", "a", LATE),
        (5, "new_2018_03_04.dat", "a", LATE),
        (6, "mute_2018_03_05.txt", "a", LATE),
    ],
    "inbound_lines": [
        (1, 1, "x"),
        (2, 1, "x"),
        (3, 1, " "),
        (4, 2, "x"),
        (5, 4, "x"),
        (6, 6, "x"),
    ],
    "registrations": [
        *(
            make_registration("02/18/2018 09:00:00", received_at)
            for received_at in (IN_TIME, LATE, LATE)
        ),
        make_registration("02/18/2018 10:00:00", IN_TIME),
        make_registration("02/17/2018 23:59:00", LATE),
        make_registration("02/19/2018 09:00:00", LATE),
        make_registration("02/16/2018", LATE),
    ],
    "arrivals": [
        *[("A", feb(2), 7, None)] * 3,
        *[("A", feb(2), 9, None)] * 9,
        *[("A", feb(9), 7, None)] * 4,
        ("A", feb(5), 0, None),
        ("B", feb(11), 1, None),
    ],
    "forecast_runs": [
        (1, feb(2), "A", feb(1), feb(1)),
        (2, feb(3), "A", feb(1), feb(2)),
        (3, feb(4), "A", feb(1), feb(3)),
    ],
    # Run 2 has no hourly rows. Run 3 forecasts 2 February again, after that date has passed.
    "forecast_hours": [
        (1, 1, 7, 2.0, 3.0, 1.0),
        (1, 1, 8, 6.0, 4.0, 0.9),
        (1, 8, 7, 7.0, 1.0, 0.25),
        (3, 1, 7, 3.0, 1.0, 0.5),
        (3, 8, 7, 2.0, 1.0, 0.5),
        (3, 9, 15, 1.0, 1.0, 0.5),
    ],
}


def test_compare_models_reports_max_difference_across_hours(spark):
    schema = (
        "hospital status cells daily_slope hour_mean hour_sd hour_probability".split()
    )
    left_df = spark.createDataFrame(
        [("A", "fitted", 9, 0.5, [1.0, 5.0], [1.0, 2.0], [0.5, 0.5])], schema
    )
    right_df = spark.createDataFrame(
        [("A", "fitted", 9, 0.0, [3.0, 4.0], [0.5, 4.0], [0.25, 0.6])], schema
    )
    assert_same_rows(
        compare_models(left_df, right_df, horizon=10), [("A", 9, 1.5, 6.0, 2.0, 0.25)]
    )


def test_share_over_band_counts_only_cells_above_upper_bound(spark):
    # With mean 5 and standard deviation 1, six hours per day are above the band, six within it and twelve below.
    daily_df = daily_counts(
        make_arrivals_from_counts(
            spark, {"A": np.tile(np.repeat([7, 6, 1, 1], 6), (14, 1))}
        )
    )
    constant_params = {
        "hour_mean": [5.0] * 24,
        "hour_sd": [1.0] * 24,
        "daily_slope": 0.0,
    }
    models_df = fit_volume(daily_df).withColumns(
        {name: lit(value) for name, value in constant_params.items()}
    )
    shares_df = weekday_residuals(daily_df, models_df).select(
        "weekday", "share_over_band"
    )
    assert_same_rows(shares_df, [(weekday, 0.25) for weekday in range(1, 8)])
