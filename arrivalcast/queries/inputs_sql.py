"""Common table expressions (CTEs) shared by the reference SQL, in the DuckDB dialect."""

Z = "1.2815515655446::DOUBLE"


def shift(hour: str) -> str:
    return f"CASE WHEN {hour} BETWEEN 7 AND 14 THEN 1 WHEN {hour} BETWEEN 15 AND 22 THEN 2 WHEN {hour} >= 0 THEN 3 END"


def staff_needed_sql(encounters: str, rate: int = 32) -> str:
    return f"round_even(({encounters}) / {rate} * 1e4, 0) / 1e4 + 0.0"


def week(date_expr: str) -> str:
    return f"year({date_expr})::INT AS year, ((dayofyear({date_expr}) - 1) // 7 + 1)::INT AS week"


def feed_group(file_name: str) -> str:
    return rf"regexp_replace({file_name}, '_\d+_\d+_\d+\.dat$', '')"


def delivery_date(file_name: str) -> str:
    date_text = rf"regexp_extract({file_name}, '\d+_\d+_\d+')"
    is_well_formed = rf"regexp_full_match({date_text}, '\d{{4}}_\d\d?_\d\d?')"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({date_text}, '%Y_%m_%d')::DATE END"


def cleaning_ctes(source: str) -> str:
    """Build the ``parsed`` (``source`` rows with hospital, date and hour) and ``clean`` (valid rows) CTEs."""
    return rf"""
location_sites AS (
    SELECT loc_name, arg_min(site_name, site_rank) AS hospital
    FROM (SELECT DISTINCT loc_name FROM {source}) JOIN sites ON regexp_matches(loc_name, site_name, 's')
    GROUP BY loc_name),
parsed AS (
    SELECT *,
        try_strptime(regexp_extract(patient_registration_time, '^\d\d?/\d\d?/\d{{4}}'), '%m/%d/%Y')::DATE AS date,
        CASE WHEN regexp_full_match(substr(patient_registration_time, 12, 2), '[01]\d|2[0-3]')
            THEN substr(patient_registration_time, 12, 2)::INT + 1 END AS hour
    FROM {source} LEFT JOIN location_sites USING (loc_name)),
clean AS (SELECT * FROM parsed WHERE hospital IS NOT NULL AND date BETWEEN '2017-01-01' AND '2018-03-04')"""


def count_ctes(events: str) -> str:
    """Build CTEs for hourly counts (``cells``), hospital date ranges (``spans``) and the zero-filled ``panel``."""
    return f"""
dated AS (SELECT hospital, date, hour FROM {events} WHERE hospital IS NOT NULL AND date IS NOT NULL),
cells AS (SELECT hospital, date, hour, count(*) AS n FROM dated WHERE hour BETWEEN 1 AND 24 GROUP BY ALL),
spans AS (
    SELECT hospital, min(date) AS start_date, max(date) AS last_date,
        max(date) FILTER (hour BETWEEN 1 AND 24) AS last_cell_date
    FROM dated GROUP BY hospital),
dense AS (
    SELECT hospital, hour, date, coalesce(n, 0) AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT date) FROM cells)) AS date
          FROM (SELECT hospital, unnest((SELECT list(DISTINCT hour) FROM cells)) AS hour
                FROM spans WHERE last_cell_date IS NOT NULL))
    LEFT JOIN cells USING (hospital, date, hour)),
panel AS (SELECT dense.* FROM dense JOIN spans USING (hospital) WHERE date >= start_date)"""


CLEAN = cleaning_ctes("registrations")
CELLS = count_ctes(
    "(SELECT hospital, arrival_date AS date, arrival_hour AS hour FROM arrivals)"
)
EACH_HOUR = "unnest(range(1, 25))::INT AS hour"

EXTRACTS = f"""
extracts AS (
    SELECT * FROM (
        SELECT *, {feed_group("file_path")} AS feed_group, {delivery_date("file_path")} AS delivery_date,
            [trim(name, ' ') FOR name IN string_split(header_line, '|')] AS header
        FROM inbound_files WHERE file_path LIKE '%.dat' AND file_path NOT LIKE '%/%')
    LEFT JOIN feeds USING (feed_group)),
extract_rows AS (
    SELECT *, file_path AS source_file, [lower(name) FOR name IN header] AS lower_header,
        [nullif(nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), 'NA')
         FOR field IN [trim(field, ' ')
                       FOR field IN regexp_extract_all(line_text || '|', '((?:"[^"]*"|[^|])*)[|]', 1)]] AS fields
    FROM extracts JOIN inbound_lines USING (file_id)
    WHERE header_line IS NOT NULL AND trim(line_text, ' ') <> ''),
raw AS (
    SELECT line_id, source_file, admit_type, received_at,
        fields[list_position(lower_header, 'encounter_id')] AS encounter_id,
        fields[list_position(lower_header, 'patient_id')] AS patient_id,
        fields[list_position(lower_header, 'patient_registration_time')] AS patient_registration_time,
        fields[list_position(lower_header, 'loc_name')] AS loc_name,
        fields[list_position(lower_header, 'patient_class')] AS patient_class,
        fields[list_position(lower_header, 'desk_note')] AS desk_note
    FROM extract_rows),
extract_sizes AS (
    SELECT *, coalesce(size, 0) AS row_count
    FROM extracts LEFT JOIN (SELECT file_id, count(*) AS size FROM extract_rows GROUP BY file_id) USING (file_id)),
gate AS (
    SELECT *, CASE WHEN files = 0 THEN 'no_files' WHEN fresh_files = 0 THEN 'stale'
                   WHEN row_count = 0 THEN 'no_rows' ELSE 'ok' END AS status
    FROM (SELECT as_of, count(file_id) AS files, count(*) FILTER (delivery_date = as_of) AS fresh_files,
              coalesce(sum(row_count), 0)::BIGINT AS row_count
          FROM (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-03-05', INTERVAL 1 DAY))::DATE AS as_of)
          LEFT JOIN extract_sizes ON received_at::DATE <= as_of
          GROUP BY as_of))"""

FORECASTS = f"""
stored AS (
    SELECT run_date, hospital, last_date, start_date + diffdate AS date, forecast_hour AS hour,
        {shift("forecast_hour")} AS shift, pred_mean, pred_sd, probs_log,
        greatest(pred_mean - {Z} * pred_sd, 0) AS q_lower, pred_mean + {Z} * pred_sd AS q_upper,
        probs_log * pred_mean AS mixed_n, probs_log * q_upper AS upper_mixed, probs_log * q_lower AS lower_mixed
    FROM forecast_hours JOIN forecast_runs USING (forecast_id)),
pooled AS (
    SELECT run_date, hospital, date, shift, sum(pred_mean) AS estimate, sqrt(sum(pred_sd * pred_sd)) AS sd,
        estimate - {Z} * sd AS low, estimate + {Z} * sd AS high
    FROM stored GROUP BY run_date, hospital, date, shift)"""
