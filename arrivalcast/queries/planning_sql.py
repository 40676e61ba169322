"""Reference SQL for the queries in `arrivalcast.queries.planning`."""

from arrivalcast.queries.inputs_sql import (
    CELLS,
    FORECASTS,
    Z,
    shift,
    staff_needed_sql,
    week,
)

_SHIFT_STAFF = f"""
    {staff_needed_sql("estimate")} AS staff_needed_mean, {staff_needed_sql("low")} AS staff_needed_lower,
    {staff_needed_sql("high")} AS staff_needed_upper"""

STAFFING_BY_HOUR = f"""
WITH {FORECASTS}
SELECT run_date, date, hospital, hour, greatest(pred_mean, 0) AS encounter_estimate,
    q_lower AS encounter_lower_boundary, greatest(q_upper, 0) AS encounter_upper_boundary,
    {staff_needed_sql("encounter_estimate", 4)} AS staff_needed_mean,
    {staff_needed_sql("encounter_lower_boundary", 4)} AS staff_needed_lower,
    {staff_needed_sql("encounter_upper_boundary", 4)} AS staff_needed_upper
FROM stored"""

STAFFING_BY_SHIFT = f"""
WITH {FORECASTS}
SELECT run_date, date, hospital, shift, estimate AS shift_estimate, low AS shift_lower_boundary,
    high AS shift_upper_boundary, {_SHIFT_STAFF}
FROM pooled"""

STAFFING_CLOCK_SHIFTS = f"""
WITH {FORECASTS},
worked AS (
    SELECT run_date, hospital, if(hour <= 7, date - 1, date) AS shift_date, {shift("hour - 1")} AS shift,
        count(*)::INT AS hours, sum(pred_mean) AS estimate, {Z} * sqrt(sum(pred_sd * pred_sd)) AS margin
    FROM stored GROUP BY 1, 2, 3, 4)
SELECT run_date, hospital, shift_date, shift, hours, estimate AS shift_estimate, {_SHIFT_STAFF}
FROM (SELECT *, estimate - margin AS low, estimate + margin AS high FROM worked)"""

WEEKLY_FORECAST = f"""
WITH {FORECASTS}
SELECT run_date, hospital, {week("date")}, count(*)::INT AS hours, sum(q_lower) AS total_lower_bound,
    sum(greatest(pred_mean, 0)) AS total, sum(greatest(q_upper, 0)) AS total_upper_bound
FROM stored GROUP BY ALL"""

STAFFING_RATE_SCENARIOS = f"""
WITH {FORECASTS}
SELECT run_date, hospital, rate, count(*) AS shifts,
    sum(greatest(ceil(estimate / rate), 0))::BIGINT AS person_shifts_mean,
    sum(greatest(ceil(high / rate), 0))::BIGINT AS person_shifts_upper,
    max(greatest(ceil(high / rate), 0))::BIGINT AS peak_people
FROM (SELECT *, unnest([24, 28, 32, 36, 40]) AS rate FROM pooled) GROUP BY ALL"""

OCCUPANCY_ADJUSTED_STAFFING = f"""
WITH {FORECASTS}
SELECT run_date, hospital, date, shift, sum(pred_mean) AS shift_estimate,
    sum(probs_log * pred_mean) AS mixed_estimate, sum(1 - probs_log) AS empty_hours,
    {staff_needed_sql("shift_estimate")} AS staff_needed_mean, {staff_needed_sql("mixed_estimate")} AS staff_needed_mixed
FROM stored GROUP BY run_date, hospital, date, shift"""

NETWORK_STAFFING = f"""
WITH {FORECASTS}
SELECT run_date, date, shift, count(*) AS hospitals, sum(estimate) AS shift_estimate,
    shift_estimate / 32 AS staff_mean,
    (shift_estimate - {Z} * sqrt(sum(sd * sd))) / 32 AS staff_lower_pooled,
    (shift_estimate + {Z} * sqrt(sum(sd * sd))) / 32 AS staff_upper_pooled,
    sum(high / 32) AS staff_upper_separate
FROM pooled GROUP BY run_date, date, shift"""

PEAK_SHIFTS = f"""
WITH {FORECASTS},
newest AS (SELECT * FROM pooled QUALIFY run_date = max(run_date) OVER (PARTITION BY hospital))
SELECT hospital,
    (row_number() OVER (PARTITION BY hospital ORDER BY round(estimate, 6) DESC, date, shift))::INT AS place,
    run_date, date, shift, estimate AS shift_estimate, {staff_needed_sql("estimate")} AS staff_needed_mean
FROM newest QUALIFY place <= 5"""

FORECAST_REVISIONS = f"""
WITH {FORECASTS},
runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY hospital ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT hospital, run_date FROM stored) QUALIFY previous_run IS NOT NULL),
changes AS (
    SELECT runs.*, newer.pred_mean - older.pred_mean AS change
    FROM runs JOIN stored AS newer USING (hospital, run_date)
    LEFT JOIN stored AS older ON older.hospital = runs.hospital AND older.run_date = previous_run
        AND older.date = newer.date AND older.hour = newer.hour)
SELECT hospital, run_date, previous_run, count(change) AS shared_hours, avg(change) AS mean_change,
    avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM changes GROUP BY ALL"""

STAFFING_SHORTFALL = f"""
WITH {FORECASTS}, {CELLS},
plans AS (
    SELECT * FROM stored WHERE run_date <= date
    QUALIFY run_date = max(run_date) OVER (PARTITION BY hospital, date, shift))
SELECT hospital, date, shift, run_date, coalesce(sum(n), 0)::BIGINT AS actual,
    sum(pred_mean) / 32 AS staff_planned, actual / 32 AS staff_actual,
    actual > sum(pred_mean) + {Z} * sqrt(sum(pred_sd * pred_sd)) AS over_band
FROM plans JOIN spans USING (hospital) LEFT JOIN cells USING (hospital, date, hour)
WHERE date <= last_cell_date GROUP BY hospital, date, shift, run_date"""

FORECAST_ACCURACY = f"""
WITH {FORECASTS}, {CELLS}
SELECT hospital, ((date - last_date + 6) // 7)::INT AS lead_week, count(*) AS hours, avg(pred_mean - n) AS bias,
    avg(abs(pred_mean - n)) AS mae, sqrt(avg((pred_mean - n) ** 2)) AS rmse,
    avg((abs(pred_mean - n) <= {Z} * pred_sd)::INT) AS coverage
FROM stored JOIN cells USING (hospital, date, hour) WHERE date > last_date GROUP BY ALL"""

OCCUPANCY_CALIBRATION = f"""
WITH {FORECASTS}, {CELLS},
scored AS (
    SELECT *, (n IS NOT NULL)::INT AS outcome
    FROM stored JOIN (SELECT DISTINCT hospital, date FROM cells) USING (hospital, date)
    LEFT JOIN cells USING (hospital, date, hour) WHERE date > last_date)
SELECT run_date, least(floor(10 * probs_log), 9)::INT AS bucket, count(*) AS hours,
    avg(probs_log) AS mean_probability, avg(outcome) AS occupied_share, avg((probs_log - outcome) ** 2) AS brier
FROM scored GROUP BY ALL"""

MODEL_OUTPUT_REPORT = f"""
WITH {FORECASTS}
SELECT run_date, hour, hospital, date, pred_mean, pred_sd, probs_log, q_lower, q_upper, shift,
    mixed_n, upper_mixed, lower_mixed
FROM stored WHERE date > last_date"""

OUTPUT_HISTORY = f"""
WITH {FORECASTS}
SELECT run_date, 'model_output_' || run_date || '_to_' || max(date) || '.csv' AS report,
    if(run_date = max(run_date) OVER (), 'current', 'archive') AS place,
    count(DISTINCT hospital) AS hospitals, count(*) AS row_count, sum(pred_mean) AS total_mean
FROM stored WHERE date > last_date GROUP BY run_date"""

CURRENT_FORECAST_UPSERT = f"""
WITH {FORECASTS}
SELECT DISTINCT ON (hospital, date, hour) hospital, date, hour, run_date, pred_mean, pred_sd, probs_log
FROM stored ORDER BY run_date DESC"""
