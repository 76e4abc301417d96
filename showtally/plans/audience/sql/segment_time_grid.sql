-- uses: profiled_views
WITH placed AS (
    SELECT *, isodow(local_date) AS weekday FROM profiled_views WHERE cell IS NOT NULL
), slots AS (
    SELECT gender, age_group, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS local_hour
    FROM (SELECT *, unnest(range(168)) AS slot FROM (SELECT DISTINCT gender, age_group FROM placed))
), counts AS (
    SELECT slots.*, count(DISTINCT user_no) AS uv
    FROM slots
    LEFT JOIN placed USING (gender, age_group, weekday, local_hour)
    GROUP BY ALL
)
SELECT *, (2000 * uv + sum(uv) OVER segment) // (2 * sum(uv) OVER segment) / 10 AS share
FROM counts
WINDOW segment AS (PARTITION BY gender, age_group)
