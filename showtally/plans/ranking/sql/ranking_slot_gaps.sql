-- uses: newest_pushes, ranking_records, ranking_segments
WITH expected AS (
    SELECT site_id, push_id,
        unnest((SELECT list({gender: gender_label, age: age_label}) FROM ranking_segments),
            recursive := true)
    FROM newest_pushes
), found AS (
    SELECT site_id, gender, age, list(rank_no) AS ranks,
        count(DISTINCT rank_no) FILTER (rank_no BETWEEN 1 AND 50)::INT AS filled,
        count(*) FILTER (rank_no NOT BETWEEN 1 AND 50) AS out_of_range,
        count(title) - count(DISTINCT title) AS repeated_titles
    FROM expected
    LEFT JOIN ranking_records USING (push_id, gender, age)
    GROUP BY ALL
)
SELECT site_id, gender, age, filled,
    [slot FOR slot IN range(1, 51) IF NOT list_contains(ranks, slot)][1]::INT AS first_gap,
    out_of_range, repeated_titles
FROM found
