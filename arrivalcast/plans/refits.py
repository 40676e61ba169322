"""Refit models as of past dates to compare them with actuals or stored forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, lit, when, zeroifnull

from arrivalcast.models.fitting import fit_models, fitted
from arrivalcast.models.scoring import score_cells, score_occupancy, score_volume
from arrivalcast.operators.counts import filter_active_days
from arrivalcast.operators.runs import StoredForecasts
from arrivalcast.plans.forecast import save_models
from arrivalcast.storage.scratch import materialize

# Maps each prediction column to the column holding its difference from the stored value.
_GAP_COLUMNS = {
    "pred_mean": "mean_gap",
    "pred_sd": "sd_gap",
    "probs_log": "probability_gap",
}
_TRAINING_PERIOD_COLUMNS = {"start_date": "train_start", "last_date": "train_end"}


def backtest_cells(
    days: DataFrame,
    origins: Sequence[date],
    smooth: str,
    test_days: int = 14,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save both models as of each origin, then score the training period and ``test_days`` from the origin.

    ``kind`` is ``train`` or ``test``. Hospitals with too little data to fit at an origin are recorded as unfitted
    and have no rows for that origin.
    """
    series = ("origin", "hospital")
    folds = materialize(filter_active_days(days)).withColumn(
        "origin", explode(lit(sorted(set(origins))))
    )
    days_since_origin = datediff("date", "origin")
    models = save_models(
        fit_models(folds.filter(days_since_origin < 0), series, smooth),
        model_path,
        series,
    )
    scored = score_occupancy(
        score_cells(folds.filter(days_since_origin < test_days), models, series)
    )
    kind = when(days_since_origin < 0, "train").otherwise("test").alias("kind")
    return scored.select(*series, "date", "hour", kind, "n", *_GAP_COLUMNS)


def replay_forecasts(
    days: DataFrame, stored: StoredForecasts, smooth: str
) -> DataFrame:
    """Refit each stored forecast on its training period; return the new hourly values and their differences from it.

    Forecasts with the same hospital and period share a fit. Values are null if the period has too little data to fit.
    """
    series = ["hospital", *_TRAINING_PERIOD_COLUMNS.values()]
    periods = (
        stored.runs.withColumnsRenamed(_TRAINING_PERIOD_COLUMNS)
        .select(*series)
        .distinct()
    )
    training = (
        filter_active_days(days)
        .join(periods, "hospital")
        .filter("date between train_start and train_end")
    )
    models = save_models(fit_models(training, series, smooth), series=series)

    hours = stored.hours().withColumnsRenamed(
        _TRAINING_PERIOD_COLUMNS | {name: f"stored_{name}" for name in _GAP_COLUMNS}
    )
    with_train_counts = hours.join(
        models.select(*series, col("cells").alias("train_cells")), series, "left"
    )
    return score_occupancy(
        score_volume(with_train_counts.join(fitted(models), series, "left"))
    ).select(
        *("forecast_id", "run_date", "hospital", "date", "hour"),
        zeroifnull("train_cells").alias("train_cells"),
        *_GAP_COLUMNS,
        *(
            (col(name) - col(f"stored_{name}")).alias(diff_name)
            for name, diff_name in _GAP_COLUMNS.items()
        ),
    )
