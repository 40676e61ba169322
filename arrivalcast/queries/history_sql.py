"""Reference SQL for the queries in `arrivalcast.queries.history`."""

from arrivalcast.queries.inputs_sql import CELLS, EACH_HOUR, shift, week

_OFFSETS = "(date - start_date)::INT AS diffdate, (date - start_date) / 365 AS getx"

OBSERVED_COUNTS = (
    f"WITH {CELLS} SELECT cells.*, {_OFFSETS} FROM cells JOIN spans USING (hospital)"
)

DAY_INDEX = f"""
WITH {CELLS}
SELECT hospital, date AS arrival_date, hour AS arrival_hour, start_date, {_OFFSETS}
FROM dated JOIN spans USING (hospital)"""

ACTIVE_DAYS = f"""
WITH {CELLS}
SELECT hospital, date, (date - start_date)::INT AS diffdate, count(*)::INT AS occupied_hours,
    sum(n)::BIGINT AS total_n, first(hour ORDER BY n DESC, hour) AS peak_hour
FROM cells JOIN spans USING (hospital) GROUP BY ALL"""

OCCUPANCY_LABELS = f"""
WITH {CELLS}
SELECT hospital, date, (date - start_date)::INT AS diffdate, hour, (n IS NOT NULL)::INT AS occupied
FROM (SELECT *, {EACH_HOUR} FROM (SELECT DISTINCT hospital, date FROM cells))
LEFT JOIN cells USING (hospital, date, hour) JOIN spans USING (hospital)"""

OCCUPANCY_COUNTS = f"""
SELECT hospital, hour, sum(occupied)::BIGINT AS occupied_days, count(*) AS active_days,
    avg(occupied) AS occupied_share
FROM ({OCCUPANCY_LABELS}) GROUP BY ALL"""

FORECAST_GRID = f"""
WITH {CELLS},
ahead AS (SELECT *, last_cell_date + unnest(range(1, 366))::INT AS date FROM spans WHERE last_cell_date IS NOT NULL)
SELECT hospital, date, hour, {_OFFSETS}, {shift("hour")} AS shift FROM (SELECT *, {EACH_HOUR} FROM ahead)"""

SITE_CALENDAR = f"""
WITH {CELLS}
SELECT hospital, start_date, last_date, last_cell_date + 365 AS forecast_date,
    max(last_cell_date) OVER () + 365 AS forecast_end
FROM spans"""

OBSERVED_PANEL = f"WITH {CELLS} SELECT * FROM panel"

WEEKLY_OBSERVED = f"""
WITH {CELLS}
SELECT hospital, {week("date")}, count(DISTINCT date)::INT AS days, sum(n)::BIGINT AS total_n
FROM panel GROUP BY ALL"""

FIT_READINESS = """
SELECT hospital, count(*) AS row_count, count(*) - count(arrival_date) AS undated_rows,
    count(arrival_date) FILTER (NOT usable) AS hourless_rows,
    count(DISTINCT (arrival_date, arrival_hour)) FILTER (usable) AS cells,
    count(DISTINCT arrival_date) FILTER (usable) AS dates, count(DISTINCT arrival_hour) FILTER (usable) AS hours,
    CASE WHEN cells = 0 THEN 'no_cells' WHEN dates < 10 THEN 'too_few_dates'
         WHEN hours < 10 THEN 'too_few_hours' ELSE 'ready' END AS status
FROM (SELECT *, coalesce(arrival_date IS NOT NULL AND arrival_hour BETWEEN 1 AND 24, false) AS usable FROM arrivals)
WHERE hospital IS NOT NULL GROUP BY hospital"""

SILENT_DAY_RUNS = f"""
WITH {CELLS},
calendar AS (
    SELECT hospital, unnest(generate_series(min(date), (SELECT max(date) FROM cells), INTERVAL 1 DAY))::DATE AS date
    FROM cells GROUP BY hospital),
silent AS (
    SELECT *, date - (row_number() OVER (PARTITION BY hospital ORDER BY date))::INT AS run
    FROM calendar ANTI JOIN cells USING (hospital, date))
SELECT hospital, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days,
    min(date) > max(last_cell_date) AS is_open
FROM silent JOIN spans USING (hospital) GROUP BY hospital, run"""

APPROX_HOURLY_BAND = f"""
WITH {CELLS}
SELECT hospital, shift, count(*) AS cells, list(n ORDER BY n)[(cells + 9) // 10] AS p10,
    list(n ORDER BY n)[(cells + 1) // 2] AS p50, list(n ORDER BY n)[(9 * cells + 9) // 10] AS p90
FROM (SELECT *, {shift("hour")} AS shift FROM cells) GROUP BY shift, ROLLUP (hospital)"""
