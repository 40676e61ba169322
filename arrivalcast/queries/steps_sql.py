"""Reference SQL for the queries in `arrivalcast.queries.steps`, excluding fitted values."""

from arrivalcast.queries.inputs_sql import (
    CELLS,
    CLEAN,
    EACH_HOUR,
    EXTRACTS,
    FORECASTS,
    Z,
    count_ctes,
    delivery_date,
    feed_group,
    shift,
)

_BASE_NAME = "string_split(source_file, '/')[-1]"

MANIFEST_ORDER = f"WITH {EXTRACTS} SELECT file_path, delivery_date, row_count FROM extract_sizes ORDER BY file_path"

MANIFEST_DATES = f"""
SELECT source_file, {delivery_date(_BASE_NAME)} AS delivery_date, count(*) AS row_count
FROM registrations GROUP BY ALL"""

FEED_GROUP = f"""
SELECT {feed_group(_BASE_NAME)} AS feed_group, count(DISTINCT source_file) AS files, count(*) AS row_count
FROM registrations GROUP BY ALL"""

UNION_EXTRACTS = f"WITH {EXTRACTS} SELECT * EXCLUDE (received_at) FROM raw"

PARSE_REGISTRATION = f"""
WITH {CLEAN}
SELECT encounter_id, patient_registration_time, date, substr(patient_registration_time, 12, 8) AS time FROM parsed"""

CALENDAR_FIELDS = f"""
WITH {CLEAN}
SELECT encounter_id, date, year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%Y-%m') AS yearmonth,
    dayofyear(date)::INT AS days
FROM parsed"""

HOUR_INDEX = (
    f"WITH {CLEAN} SELECT encounter_id, patient_registration_time, hour FROM parsed"
)

CLOCK_SHIFT = f"SELECT *, {shift('hour - 1')} AS shift FROM ({HOUR_INDEX})"

INDEX_SHIFT = f"SELECT *, {shift('hour')} AS shift FROM ({HOUR_INDEX})"

CLASSIFY_SITE = f"WITH {CLEAN} SELECT encounter_id, loc_name, hospital FROM parsed"

DROP_INCOMPLETE = f"""
WITH {CLEAN}
SELECT encounter_id, hospital, patient_registration_time FROM parsed
WHERE hospital IS NOT NULL AND patient_registration_time IS NOT NULL"""

HISTORY_WINDOW = f"""
WITH {CLEAN} SELECT encounter_id, hospital, date FROM parsed WHERE date >= '2017-01-01' AND date < '2018-03-05'"""

SELECT_SITES = """
SELECT hospital, arrival_date AS date, arrival_hour AS hour, admit_type FROM arrivals
WHERE hospital = 'Aldermarsk Central'"""

HOURLY_COUNTS = f"WITH {CELLS} SELECT * FROM cells"

ACTIVE_DAY_GRID = f"""
WITH {CELLS}
SELECT hospital, date, hour, coalesce(n, 0) AS n
FROM (SELECT *, {EACH_HOUR} FROM (SELECT DISTINCT hospital, date FROM cells))
LEFT JOIN cells USING (hospital, date, hour)"""

HORIZON_DAYS = f"""
WITH {CELLS}
SELECT hospital, date, (date - start_date)::INT AS diffdate
FROM (SELECT *, last_cell_date + unnest(range(1, 366))::INT AS date FROM spans WHERE last_cell_date IS NOT NULL)"""

FORECAST_END = f"WITH {CELLS} SELECT max(date) + 365 AS forecast_end FROM cells"

COMPLETE_OBSERVED = (
    f"WITH {CELLS} SELECT dense.*, start_date FROM dense JOIN spans USING (hospital)"
)

TRIM_BEFORE_START = (
    f"WITH {CELLS} SELECT panel.*, start_date FROM panel JOIN spans USING (hospital)"
)

FORECAST_DATES = f"WITH {FORECASTS} SELECT run_date, hospital, date, hour, last_date, pred_mean FROM stored"

FUTURE_ONLY = f"{FORECAST_DATES} WHERE date > last_date"

NORMAL_BAND = f"WITH {FORECASTS} SELECT run_date, hospital, date, hour, q_lower, q_upper FROM stored"

HURDLE_MIX = f"""
WITH {FORECASTS} SELECT run_date, hospital, date, hour, mixed_n, upper_mixed, lower_mixed FROM stored"""

SHIFT_ROLLUP = f"""
WITH {FORECASTS}
SELECT run_date, hospital, date, shift, estimate AS shift_estimate, sd AS shift_sd,
    estimate - {Z} * sd AS shift_lower_boundary, estimate + {Z} * sd AS shift_upper_boundary
FROM pooled"""

MODEL_OUTPUT = f"""
WITH {FORECASTS}
SELECT hour, run_date, hospital, date, pred_mean, pred_sd, probs_log, q_lower, q_upper, shift,
    mixed_n, upper_mixed, lower_mixed
FROM stored WHERE date > last_date"""

REPORT_ORDER = f"{MODEL_OUTPUT} ORDER BY run_date, hospital, date, hour"

_IN_HISTORY = """(
    SELECT hospital, arrival_date AS date, arrival_hour AS hour FROM arrivals
    WHERE arrival_date BETWEEN '2017-01-01' AND '2018-03-04')"""

WRITE_OBSERVED = f"WITH {count_ctes(_IN_HISTORY)} SELECT * FROM panel"
