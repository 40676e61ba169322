"""Column expressions for prediction intervals and staffing requirements."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

STAFF_DECIMALS = 4


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in floating point, avoiding negative zero and the per-row ``BigDecimal`` of ``bround``."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def staff_needed(encounters: Column, rate: float) -> Column:
    """Return the staff required for ``encounters``, at ``rate`` encounters per person."""
    return round_half_even(encounters / rate, STAFF_DECIMALS)


def bounds(mean: Column, sd: Column, z: float) -> tuple[Column, Column]:
    """Return the bounds ``z`` standard deviations below and above the mean."""
    return mean - z * sd, mean + z * sd


def normal_prediction_interval(mean: Column, sd: Column, z: float) -> dict[str, Column]:
    """Return the interval bounds ``q_lower`` and ``q_upper``. Only the lower bound is clipped at zero."""
    lower, upper = bounds(mean, sd, z)
    return {"q_lower": clip_at_zero(lower), "q_upper": upper}


def apply_hurdle_probability(
    probability: Column, mean: Column, lower: Column, upper: Column
) -> dict[str, Column]:
    """Scale the mean and its bounds by the probability of at least one arrival. Scaled bounds are not quantiles."""
    return {
        "mixed_n": probability * mean,
        "upper_mixed": probability * upper,
        "lower_mixed": probability * lower,
    }
