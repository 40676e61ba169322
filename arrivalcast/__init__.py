"""Forecast hourly hospital arrivals on Spark and derive staffing requirements."""

from arrivalcast.plans.archive import ForecastArchive
from arrivalcast.plans.forecast import Forecast, forecast_site, forecast_sites
from arrivalcast.settings import HistoryWindow, StaffingPolicy

__all__ = [
    "Forecast",
    "ForecastArchive",
    "HistoryWindow",
    "StaffingPolicy",
    "forecast_site",
    "forecast_sites",
]
