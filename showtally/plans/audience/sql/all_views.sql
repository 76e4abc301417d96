-- The views of all dates, with the time at which each was first loaded.
-- uses: coded_plays, works
SELECT title, user_no, local_date, local_hour, min(loaded_at) AS first_loaded_at
FROM coded_plays
JOIN works ON code = media_code
GROUP BY ALL
