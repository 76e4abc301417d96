-- uses: onair_cast, cast_image_refresh
SELECT (SELECT count(*) FROM onair_cast) AS needed,
    count(*) FILTER (looked_up) AS pending,
    (SELECT count(*) FROM image_cache) AS cached_before,
    (SELECT count(*) FROM image_cache WHERE image_url <> '') AS resolved_before,
    count(*) AS cached_after,
    count(*) FILTER (image_url <> '') AS resolved_after,
    count(*) FILTER (failed) AS failed_lookups
FROM cast_image_refresh
