-- Every log row, numbered, with its UTC and local time; these are null for a malformed stamp.
SELECT *,
    (utc_hour + INTERVAL 9 HOUR)::DATE AS local_date,
    hour(utc_hour + INTERVAL 9 HOUR)::INT AS local_hour
FROM (
    SELECT *,
        row_number() OVER () AS row_id,
        CASE WHEN regexp_full_match(utc_time, '\d{4}-\d\d-\d\d-([01]\d|2[0-3])')
            AND utc_time >= '0001' THEN try_strptime(utc_time, '%Y-%m-%d-%H') END AS utc_hour
    FROM watch_log
)
