"""Business settings shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

# Hour indexes are 1-based: 00:xx is hour 1 and 23:xx is hour 24.
HOURS = range(1, 25)
HOURS_PER_SHIFT = 8
HORIZON_DAYS = 365
HISTORY_START = date(2017, 1, 1)

# Default grouping key of a time series. Callers may use a finer grain.
BY_HOSPITAL = ("hospital",)


@dataclass(frozen=True)
class HistoryWindow:
    """A run's training date range, ``[start, as_of)``. ``as_of`` is excluded because that day is incomplete."""

    as_of: date
    start: date = HISTORY_START

    @property
    def last_day(self) -> date:
        return self.as_of - timedelta(days=1)


# For stores that apply their window on read. Starts at the Gregorian cutover, as earlier Parquet dates are ambiguous.
ALL_TIME = HistoryWindow(date.max, date(1582, 10, 15))


@dataclass(frozen=True)
class StaffingPolicy:
    """Parameters for converting forecast encounters to staff headcount.

    Attributes:
        rate: encounters that one person handles in an eight-hour shift.
        upper_quantile: upper quantile of the symmetric prediction interval; 0.9 gives the 10%-90% interval.
        shift_starts: first hour (1-24) of shifts 1, 2 and 3. The default puts the reported shifts at 06:00,
            14:00 and 22:00; ``(8, 16, 24)`` puts them at 07:00, 15:00 and 23:00.
    """

    rate: float = 32
    upper_quantile: float = 0.9
    shift_starts: tuple[int, int, int] = (7, 15, 23)

    def __post_init__(self) -> None:
        if not self.rate > 0:
            raise ValueError(f"rate must be positive, got {self.rate}")
        if not 0.5 <= self.upper_quantile < 1:
            raise ValueError(
                f"upper_quantile must be at least 0.5 and below 1, got {self.upper_quantile}"
            )
        first, second, third = self.shift_starts
        if not HOURS[0] <= first < second < third <= HOURS[-1]:
            raise ValueError(
                f"shift_starts must be three rising hours from 1 to 24, got {self.shift_starts}"
            )

    @property
    def z(self) -> float:
        """Half-width of the prediction interval, in standard deviations."""
        return NormalDist().inv_cdf(self.upper_quantile)

    @property
    def hourly_rate(self) -> float:
        return self.rate / HOURS_PER_SHIFT


DEFAULT_POLICY = StaffingPolicy()
