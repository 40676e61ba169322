"""Reference SQL for `arrivalcast.queries.deliveries`."""

from arrivalcast.queries.inputs_sql import EXTRACTS

FILE_MANIFEST = f"""
WITH {EXTRACTS}
SELECT (row_number() OVER (ORDER BY file_path))::INT AS ordinal, file_path, delivery_date, feed_group, admit_type
FROM extracts"""

FEED_GATE = f"WITH {EXTRACTS} SELECT * FROM gate"

FEED_FRESHNESS = f"""
WITH {EXTRACTS}
SELECT feed_group, feeds.admit_type, count(file_id) AS files, coalesce(sum(row_count), 0)::BIGINT AS row_count,
    max(delivery_date) FILTER (delivery_date <= '2018-03-05') AS last_delivery,
    (14 - count(DISTINCT delivery_date) FILTER (delivery_date BETWEEN '2018-02-20' AND '2018-03-05'))::INT
        AS missed_days,
    coalesce(last_delivery = '2018-03-05', false) AS is_fresh
FROM feeds FULL JOIN extract_sizes USING (feed_group) GROUP BY 1, 2"""

EXTRACT_COLUMN_PROFILE = f"""
WITH {EXTRACTS},
known AS (SELECT DISTINCT unnest(header) AS column_name FROM extracts),
placed AS (
    SELECT file_id, file_path, column_name, list_position(header, column_name) AS position
    FROM (SELECT *, unnest((SELECT list(column_name) FROM known)) AS column_name FROM extracts)
    WHERE header_line IS NOT NULL)
SELECT placed.file_path AS source_file, column_name, position,
    count(line_id) AS row_count, count(fields[position]) AS filled_rows
FROM placed LEFT JOIN extract_rows USING (file_id) GROUP BY ALL"""

EXTRACT_LINE_VALIDATION = f"""
WITH {EXTRACTS}
SELECT line_id, source_file,
    CASE WHEN NOT list_has_all(lower_header, ['patient_registration_time', 'loc_name']) THEN 'missing_column'
         WHEN len(fields) < len(header) THEN 'too_few_fields'
         WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason,
    len(header)::INT AS expected_fields, len(fields)::INT AS found_fields
FROM extract_rows WHERE reason IS NOT NULL"""
