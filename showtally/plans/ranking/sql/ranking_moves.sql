-- uses: accepted_rankings
SELECT *,
    CASE WHEN previous_rank IS NULL THEN 'new'
        WHEN rank_no IS NULL THEN 'out'
        WHEN rank_no < previous_rank THEN 'up'
        WHEN rank_no > previous_rank THEN 'down'
        ELSE 'same' END AS movement
FROM (
    SELECT site_id, gender, age, title,
        min(rank_no) FILTER (recency = 1) AS rank_no,
        min(rank_no) FILTER (recency = 2) AS previous_rank
    FROM accepted_rankings
    WHERE recency <= 2
    GROUP BY ALL
)
