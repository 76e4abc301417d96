-- uses: title_metadata, title_reach, demographic_shares, hour_distribution, weekday_distribution
SELECT title, coalesce(genre, '') AS genre, sub_genres, band, reach, 0 AS branded,
    COLUMNS('^[fm][1-6]0$'), cast_info, hour_dist, dow_dist
FROM title_reach
JOIN title_metadata USING (title)
JOIN demographic_shares USING (title)
JOIN hour_distribution USING (title)
JOIN weekday_distribution USING (title)
