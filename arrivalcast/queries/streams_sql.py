"""Reference SQL for the results of `arrivalcast.queries.streams` after all input rows are processed."""

from arrivalcast.queries.inputs_sql import (
    CELLS,
    CLEAN,
    EXTRACTS,
    FORECASTS,
    cleaning_ctes,
)

STREAM_EXTRACT_INGEST = f"""
WITH {EXTRACTS}, {cleaning_ctes("raw")}
SELECT source_file, admit_type, raw_rows, coalesce(clean_rows, 0) AS clean_rows, min_date, max_date
FROM (SELECT source_file, admit_type, count(*) AS raw_rows FROM raw GROUP BY ALL)
LEFT JOIN (SELECT source_file, count(*) AS clean_rows, min(date) AS min_date, max(date) AS max_date
           FROM clean GROUP BY ALL) USING (source_file)"""

STREAM_HOURLY_COUNTS = f"""
WITH {CLEAN} SELECT hospital, date, hour, count(*) AS n FROM clean WHERE hour IS NOT NULL GROUP BY ALL"""

STREAM_DISTINCT_ENCOUNTERS = f"""
WITH {CLEAN}
SELECT hospital, date, count(DISTINCT encounter_id) + count(*) - count(encounter_id) AS encounters,
    count(*) - count(encounter_id) AS unidentified
FROM clean GROUP BY ALL"""

STREAM_HOUR_PROFILE = f"""
WITH {CELLS}
SELECT hospital, hour, count(*) AS occupied_days, active_days, avg(n) AS mean_n, stddev_pop(n) AS sd_n
FROM cells JOIN (SELECT hospital, count(DISTINCT date) AS active_days FROM cells GROUP BY ALL) USING (hospital)
GROUP BY ALL"""

STREAM_SURGE_ALERTS = f"""
WITH {FORECASTS}, {CELLS}
SELECT hospital, date, hour, n, run_date, greatest(q_upper, 0) AS upper_bound
FROM cells JOIN stored USING (hospital, date, hour) WHERE run_date <= date
QUALIFY run_date = max(run_date) OVER (PARTITION BY hospital, date, hour) AND n > upper_bound"""
