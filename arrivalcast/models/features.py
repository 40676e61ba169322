"""The volume model's features and moments as DataFrames, for inspection or for fitting with other tools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    when,
)

from arrivalcast.functions.splines import spline_basis
from arrivalcast.models.fitting import apply_solver
from arrivalcast.models.statistics import power_sums
from arrivalcast.operators.counts import cells, filter_active_days
from arrivalcast.operators.partitioning import spread
from arrivalcast.settings import BY_HOSPITAL, HORIZON_DAYS, HOURS
from arrivalcast.solvers.basis import BASIS_SIZE
from arrivalcast.solvers.series import READY, knot_moments
from arrivalcast.storage.scratch import materialize

BASIS_COLUMNS = [f"b{knot}" for knot in range(BASIS_SIZE)]


def spline_features(days: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Evaluate the ten spline basis functions at each hospital's observed hours and observed and forecast days.

    ``x`` is scaled from 0 to 1 over the hours of the day, or from the first cell date to the last. Hospitals with
    cells on only one date cannot be scaled and are excluded.
    """
    hospital_window = Window.partitionBy("hospital")
    first_date = F.min("date").over(hospital_window)
    last_date = F.max("date").over(hospital_window)
    indexed_df = spread(filter_active_days(days), BY_HOSPITAL).select(
        "hospital",
        "hourly",
        datediff("date", first_date).alias("day"),
        datediff(last_date, first_date).alias("span"),
    )
    indexed_df = materialize(indexed_df.filter(col("span") > 0))

    day, span = col("day"), col("span")
    day_positions = sequence(day, when(day == span, span + horizon).otherwise(day))
    day_term = indexed_df.withColumn("position", explode(day_positions)).select(
        "hospital",
        lit("day").alias("term"),
        "position",
        (col("position") / span).alias("x"),
    )
    scaled_hour = (col("hour") - HOURS[0]) / (HOURS[-1] - HOURS[0])
    hour_term = (
        cells(indexed_df)
        .select("hospital", "hour")
        .distinct()
        .select("hospital", lit("hour"), "hour", scaled_hour)
    )
    return day_term.union(hour_term).withColumns(
        dict(zip(BASIS_COLUMNS, spline_basis(col("x"))))
    )


def volume_moments(days: DataFrame) -> DataFrame:
    """Compute the 66 sums of ``v[i] * v[j]`` over the cells of each hospital and hour, with ``v = (1, B1 .. B9, n)``.

    These are the same statistics that the fit uses, expressed in the basis of `spline_features`.
    """
    sums_df = power_sums(days).filter(col("span") > 0).withColumn("status", lit(READY))
    matrices_df = apply_solver(
        sums_df, knot_moments, "moments array<struct<hour int, entries array<double>>>"
    )
    entries_df = matrices_df.select("hospital", inline("moments")).select(
        "hospital", "hour", posexplode("entries").alias("place", "moment")
    )
    i = (col("place") / (BASIS_SIZE + 1)).cast("int")
    j = col("place") % (BASIS_SIZE + 1)
    return entries_df.filter(i <= j).select(
        "hospital", "hour", i.alias("i"), j.alias("j"), "moment"
    )
