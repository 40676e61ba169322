"""Reference SQL for `arrivalcast.queries.daily`, excluding fitted values."""

from arrivalcast.queries.inputs_sql import EXTRACTS, cleaning_ctes, count_ctes

READ_EXTRACTS = f"WITH {EXTRACTS} SELECT * EXCLUDE (line_id, received_at) FROM raw"

HISTORY_SNAPSHOT = f"""
WITH {EXTRACTS}
SELECT DATE '2018-03-04' AS snapshot_date, source_file, admit_type, count(*) AS row_count,
    count(patient_registration_time) AS timed_rows, count(loc_name) AS located_rows,
    coalesce(sum(length(desk_note)), 0)::BIGINT AS note_chars
FROM raw WHERE received_at::DATE <= '2018-03-05' GROUP BY source_file, admit_type"""

GUARDED_INTAKE = f"""
WITH {EXTRACTS}
SELECT as_of, status, status NOT IN ('no_files', 'stale') AS read_started,
    max(as_of - 1) FILTER (status = 'ok') OVER so_far AS snapshot_date,
    coalesce(arg_max(row_count, as_of) FILTER (status = 'ok') OVER so_far, 0) AS snapshot_rows,
    snapshot_rows AS stored_rows
FROM gate WHERE as_of = '2017-01-01' OR as_of >= '2018-03-02'
WINDOW so_far AS (ORDER BY as_of)"""

EXTRACTS_TO_OBSERVED_REPORT = f"WITH {EXTRACTS}, {cleaning_ctes('raw')}, {count_ctes('clean')} SELECT * FROM panel"

# Report row counts for those of the last four days that pass the feed checks, using the data received by each day.
_RUNS = f"""
{EXTRACTS}, {cleaning_ctes("raw")},
passed AS (SELECT * FROM gate WHERE as_of >= '2018-03-02' AND status = 'ok'),
seen AS (SELECT as_of, hospital, date, hour FROM passed JOIN clean ON received_at::DATE <= as_of AND date < as_of),
axes AS (
    SELECT as_of, list(DISTINCT date) AS dates, count(DISTINCT hour) AS hours
    FROM seen WHERE hour IS NOT NULL GROUP BY as_of),
hospitals AS (
    SELECT as_of, min(date) AS start_date, max(date) AS last_date,
        max(date) FILTER (hour IS NOT NULL) + 365 AS forecast_date,
        count(DISTINCT date) FILTER (hour IS NOT NULL) >= 10 AND count(DISTINCT hour) >= 10 AS fitted
    FROM seen GROUP BY as_of, hospital HAVING count(hour) > 0),
runs AS (
    SELECT as_of, any_value(row_count) AS raw_rows, count(*) FILTER (fitted) AS fitted_hospitals,
        max(forecast_date) FILTER (fitted) AS forecast_end,
        coalesce(sum(24 * greatest(forecast_date - last_date, 0)) FILTER (fitted), 0)::BIGINT AS output_rows,
        coalesce(sum(hours * len([day FOR day IN dates IF day >= start_date])), 0)::BIGINT AS observed_rows,
        (SELECT count(hour) FROM seen WHERE seen.as_of = passed.as_of) AS observed_total,
        as_of = (SELECT max(as_of) FROM passed) AS is_current
    FROM passed LEFT JOIN hospitals USING (as_of) LEFT JOIN axes USING (as_of) GROUP BY as_of)"""

DAILY_RUN_RESTART = f"""
WITH {_RUNS},
named AS (SELECT *, as_of || '_to_' || coalesce(forecast_end, as_of) AS period FROM runs WHERE as_of >= '2018-03-04')
SELECT if(is_current, 'current', 'archive') AS place,
    unnest(['prediction_' || period || '_by_hour.csv', 'prediction_' || period || '_by_shift.csv',
            'model_output_' || period || '.csv', 'observed_2017-01-01_to_' || (as_of - 1) || '_by_hour.csv']) AS name,
    as_of, unnest([fitted_hospitals * 8760, fitted_hospitals * 1095, output_rows, observed_rows]) AS row_count
FROM named
UNION ALL
SELECT 'snapshot', (as_of - 1)::VARCHAR, as_of, raw_rows FROM named WHERE is_current"""

DAILY_RUN_BACKFILL = f"""
WITH {_RUNS}
SELECT as_of, status, fitted_hospitals, forecast_end, observed_rows, observed_total,
    coalesce(is_current, false) AS is_current
FROM gate LEFT JOIN runs USING (as_of) WHERE as_of >= '2018-03-02'"""
