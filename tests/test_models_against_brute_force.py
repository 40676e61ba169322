"""Compare queries that have exactly defined model output with brute-force solutions on unaggregated cells."""

import numpy as np
import pytest

from arrivalcast.queries import forecasts
from tests import brute_force
from tests.brute_force import (
    HOURS,
    load_cells_by_hospital,
    build_knot_basis,
    filter_eligible_hospitals,
)
from tests.support import assert_same_rows, day


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_spline_features(spark, data_dir):
    expected = []
    for hospital, (days, hours, _) in load_cells_by_hospital(data_dir).items():
        if span := np.ptp(days):
            day_positions = np.append(
                np.unique(days) - days.min(), span + np.arange(1, 366)
            )
            seen_hours = np.unique(hours)
            for term, positions, x in [
                ("day", day_positions, day_positions / span),
                ("hour", seen_hours, (seen_hours - 1) / 23),
            ]:
                features = np.column_stack([x, build_knot_basis(x)]).tolist()
                expected += [
                    (hospital, term, position, *row)
                    for position, row in zip(positions.tolist(), features)
                ]
    assert_same_rows(
        forecasts.spline_features(spark, data_dir), expected, tolerance=1e-8
    )


def test_volume_moments(spark, data_dir):
    expected = []
    for hospital, (days, hours, counts) in load_cells_by_hospital(data_dir).items():
        if span := np.ptp(days):
            matrix = np.column_stack(
                [
                    np.ones(len(counts)),
                    build_knot_basis((days - days.min()) / span)[:, 1:],
                    counts,
                ]
            )
            for hour in set(hours.tolist()):
                moments = (matrix[hours == hour].T @ matrix[hours == hour]).tolist()
                expected += [
                    (hospital, hour, i, j, moments[i][j])
                    for j in range(11)
                    for i in range(j + 1)
                ]
    assert_same_rows(
        forecasts.volume_moments(spark, data_dir), expected, tolerance=1e-6
    )


def test_volume_fixed_smoothing(spark, data_dir):
    expected = []
    for hospital, cells in filter_eligible_hospitals(
        load_cells_by_hospital(data_dir)
    ).items():
        fitted = np.array(brute_force.fit_volume_irls(*cells)).T.tolist()
        expected += [
            (hospital, day(offset), hour, n, *row)
            for (offset, hour, n), row in zip(cells.T.tolist(), fitted)
        ]
    assert_same_rows(
        forecasts.volume_fixed_smoothing(spark, data_dir), expected, tolerance=1e-7
    )


def test_occupancy_fixed_smoothing(spark, data_dir):
    expected = []
    for hospital, (days, hours, _) in filter_eligible_hospitals(
        load_cells_by_hospital(data_dir)
    ).items():
        for hour, probability in zip(
            HOURS.tolist(), brute_force.occupancy(days, hours, 0.001)[0]
        ):
            expected.append(
                (
                    hospital,
                    hour,
                    len(set(days)),
                    int((hours == hour).sum()),
                    probability,
                )
            )
    assert_same_rows(
        forecasts.occupancy_fixed_smoothing(spark, data_dir), expected, tolerance=1e-8
    )


def test_occupancy_smoothing_search(spark, data_dir):
    expected = []
    for hospital, (days, hours, _) in filter_eligible_hospitals(
        load_cells_by_hospital(data_dir)
    ).items():
        expected += [
            (hospital, power, *brute_force.occupancy(days, hours, 10.0**power)[1:])
            for power in range(-6, 2)
        ]
    result = forecasts.occupancy_smoothing_search(spark, data_dir).toPandas()
    assert_same_rows(
        result.drop(columns="chosen").itertuples(index=False), expected, tolerance=1e-7
    )
    chosen_ubre = (
        result[result.chosen].set_index("hospital", verify_integrity=True).ubre
    )
    assert chosen_ubre.to_dict() == result.groupby("hospital").ubre.min().to_dict()
