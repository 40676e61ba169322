"""Forecasting pipeline that turns a table of arrivals into a year of hourly predictions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from arrivalcast.models.fitting import fit_models, get_unfitted_models
from arrivalcast.models.scoring import score_horizon
from arrivalcast.operators.counts import (
    validate_event_schema,
    daily_counts,
    select_sites,
)
from arrivalcast.operators.horizon import validate_horizon
from arrivalcast.operators.panel import observed_counts
from arrivalcast.settings import (
    BY_HOSPITAL,
    DEFAULT_POLICY,
    HORIZON_DAYS,
    StaffingPolicy,
)
from arrivalcast.storage.scratch import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """The result of one forecasting run. Using its DataFrames does not rescan arrivals or refit models.

    Attributes:
        days: the daily counts; see `arrivalcast.operators.counts.daily_counts`.
        models: one row per series; see `arrivalcast.models.fitting`.
    """

    days: DataFrame
    models: DataFrame
    series: Sequence[str]
    horizon: int
    policy: StaffingPolicy

    @property
    def predictions(self) -> DataFrame:
        """Predictions, one row per fitted series and future hour."""
        return score_horizon(self.models, self.series, self.horizon, self.policy)

    @property
    def observed(self) -> DataFrame:
        """Observed counts for every series, one row per date and hour."""
        return observed_counts(self.days, self.series)

    @property
    def skipped(self) -> DataFrame:
        """The series that could not be fitted, with the reason in ``status``."""
        return get_unfitted_models(self.models).select(
            *self.series, "status", "cells", "dates", "hours"
        )

    def timeline(self) -> DataFrame:
        """Union observed counts and predictions, with ``kind`` set to ``observed`` or ``forecast``."""
        keys = (*self.series, "date", "hour")
        past = self.observed.select(lit("observed").alias("kind"), *keys, "n")
        future = self.predictions.select(
            lit("forecast").alias("kind"), *keys, "pred_mean", "pred_sd", "probs_log"
        )
        return past.unionByName(future, allowMissingColumns=True)


def forecast_sites(
    events: DataFrame,
    *,
    series: Sequence[str] = BY_HOSPITAL,
    horizon: int = HORIZON_DAYS,
    policy: StaffingPolicy = DEFAULT_POLICY,
    smooth: str = "cubic",
    model_path: str | None = None,
) -> Forecast:
    """Count arrivals, fit volume and occupancy models, and forecast the days after each series' last hourly count.

    Args:
        events: one row per arrival, with ``hospital`` (string), ``date`` (date) and ``hour`` (integer, 1-24).
        series: the key columns that identify each modelled series, such as ``("hospital", "admit_type")``.
        smooth: ``cubic`` or ``thin_plate``; see `arrivalcast.models.fitting.fit_models`.
        model_path: a new directory to write the model table to.
    """
    validate_event_schema(events, series)
    validate_horizon(horizon)
    days = materialize(daily_counts(events, series))
    models = save_models(fit_models(days, series, smooth), model_path, series)
    return Forecast(days, models, series, horizon, policy)


def forecast_site(hospital: str, events: DataFrame, **options) -> Forecast:
    """Run `forecast_sites` for one hospital. The filter is pushed down to the scan; an unknown name gives no rows."""
    validate_event_schema(events)
    return forecast_sites(select_sites(events, [hospital]), **options)


def save_models(
    models: DataFrame, path: str | None = None, series: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Execute the lazy fit and write the model table, including unfitted series, to ``path`` or scratch space.

    Scratch space is deleted when the application exits, so without a ``path`` the unfitted series are also written
    to a persistent table in the shared folder. Their count and location are logged as a warning.
    """
    spark = models.sparkSession
    stored = write_table(
        models, path or f"{create_scratch_folder(spark, 'fit')}/models"
    )
    skipped = get_unfitted_models(stored).select(
        *series, "status", "cells", "dates", "hours"
    )
    if count := skipped.count():
        if not path:
            path = f"{get_shared_folder(spark)}/arrivalcast-unfitted-{uuid4().hex}"
            skipped.write.parquet(path)
        log.warning(
            "%d series were not fitted. They are recorded, with the reasons, in %s",
            count,
            path,
        )
    return stored
