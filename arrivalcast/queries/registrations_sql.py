"""Reference SQL for the queries in `arrivalcast.queries.registrations`, excluding approximate distinct counts."""

from arrivalcast.queries.inputs_sql import CLEAN, delivery_date, feed_group, shift

TAG_ADMIT_TYPE = f"""
SELECT encounter_id, source_file, feed_group, delivery_date, admit_type
FROM (SELECT *, string_split(source_file, '/')[-1] AS name,
          {feed_group("name")} AS feed_group, {delivery_date("name")} AS delivery_date
      FROM registrations)
LEFT JOIN feeds USING (feed_group)"""

CLEAN_REGISTRATIONS = f"""
WITH {CLEAN}
SELECT encounter_id, source_file, hospital, date, substr(patient_registration_time, 12, 8) AS time,
    year(date)::INT AS year, month(date)::INT AS month, {shift("hour - 1")} AS shift,
    strftime(date, '%Y-%m') AS yearmonth, dayofyear(date)::INT AS days, hour
FROM clean"""

REGISTRATION_REJECTS = f"""
WITH {CLEAN}
SELECT encounter_id, source_file, patient_registration_time, loc_name,
    CASE WHEN hospital IS NULL THEN 'no_site' WHEN patient_registration_time IS NULL THEN 'no_time'
         WHEN date IS NULL THEN 'bad_date' WHEN date < '2017-01-01' THEN 'before_history'
         WHEN date >= '2018-03-05' THEN 'too_recent' WHEN hour IS NULL THEN 'bad_hour' END AS reason
FROM parsed WHERE reason IS NOT NULL"""

SERIAL_TO_TIMESTAMP = r"""
SELECT encounter_id, patient_registration_time AS serial,
    TIMESTAMP '1899-12-30' + to_seconds(round(serial::DECIMAL(30, 20) * 86400)::BIGINT) AS registered_at
FROM registrations WHERE regexp_full_match(patient_registration_time, '\d{1,5}(\.\d+)?')"""

OVERLAPPING_EXTRACTS = """
SELECT encounter_id, patient_registration_time, loc_name, count(*) AS copies,
    count(DISTINCT source_file) AS files, count(DISTINCT patient_class) AS classes,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM registrations WHERE encounter_id IS NOT NULL GROUP BY ALL HAVING copies > 1"""

CLASSIFY_LOCATIONS = """
SELECT loc_name, arg_min(site_name, site_rank) AS hospital, count(site_rank)::INT AS matches, row_count
FROM (SELECT loc_name, count(*) AS row_count FROM registrations WHERE loc_name IS NOT NULL GROUP BY loc_name)
LEFT JOIN sites ON regexp_matches(loc_name, site_name, 's') GROUP BY ALL"""

SITE_RULE_AUDIT = """
WITH matched AS (
    SELECT site_rank, n, min(site_rank) OVER (PARTITION BY loc_name) AS winner
    FROM (SELECT loc_name, count(*) AS n FROM registrations GROUP BY loc_name)
    JOIN sites ON regexp_matches(loc_name, site_name, 's')),
rivals AS (
    SELECT matched.site_rank, site_name AS lost_to
    FROM matched JOIN sites ON sites.site_rank = winner WHERE matched.site_rank <> winner
    GROUP BY matched.site_rank, winner, site_name
    QUALIFY row_number() OVER (PARTITION BY matched.site_rank ORDER BY sum(n) DESC, winner) = 1)
SELECT site_rank, site_name, coalesce(sum(n), 0)::BIGINT AS matched_rows,
    coalesce(sum(n) FILTER (winner = site_rank), 0)::BIGINT AS won_rows, lost_to,
    CASE WHEN matched_rows = 0 THEN 'unused' WHEN won_rows = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM sites LEFT JOIN matched USING (site_rank) LEFT JOIN rivals USING (site_rank)
GROUP BY site_rank, site_name, lost_to"""

APPROX_UNMATCHED_LOCATIONS = f"""
WITH {CLEAN}
SELECT loc_name, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS unmatched_total
FROM parsed WHERE hospital IS NULL AND loc_name IS NOT NULL GROUP BY loc_name
QUALIFY 200 * estimated_rows >= unmatched_total"""

SITE_COVERAGE = f"""
WITH {CLEAN}
SELECT hospital, min(date) AS min_date, max(date) AS max_date, count(*) AS row_count,
    count(DISTINCT date) AS days_with_rows, (DATE '2018-03-04' - max(date))::INT AS days_behind
FROM clean GROUP BY hospital"""

DELIVERY_LAG = f"""
WITH {CLEAN},
lags AS (SELECT hospital, (received_at::DATE - date)::INT AS lag_days FROM clean)
SELECT hospital, lag_days, count(*) AS row_count, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY hospital ORDER BY lag_days) AS share FROM lags) GROUP BY ALL"""

MONTHLY_SHIFT_VOLUMES = f"""
WITH {CLEAN}
SELECT hospital, strftime(date, '%Y-%m') AS yearmonth, coalesce(feeds.admit_type, 'unknown') AS admit_type,
    {shift("hour - 1")} AS shift, count(*) AS row_count, count(*) FILTER (hour - 1 IN (6, 14, 22)) AS moved_rows
FROM clean LEFT JOIN feeds ON feed_group = {feed_group("string_split(source_file, '/')[-1]")}
WHERE hour IS NOT NULL GROUP BY ALL"""

OBSERVED_RESTATEMENTS = f"""
WITH {CLEAN}
SELECT hospital, date, hour, count(*) FILTER (received_at < '2018-02-20') AS n_before, count(*) AS n_now,
    if(n_before = 0, 'added', 'raised') AS change, max(received_at) AS last_received
FROM clean WHERE hour IS NOT NULL AND date < '2018-02-19' GROUP BY hospital, date, hour HAVING n_before <> n_now"""

INCREMENTAL_COUNT_MERGE = f"""
WITH {CLEAN}
SELECT hospital, date, hour, count(*) AS n, min(received_at) AS first_received, max(received_at) AS last_received
FROM clean WHERE hour IS NOT NULL GROUP BY ALL"""
