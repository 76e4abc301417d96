-- uses: cast_lookup_requests, person_search_images
SELECT person_name, image_url, true AS looked_up, coalesce(failed, true) AS failed
FROM cast_lookup_requests
LEFT JOIN person_search_images USING (person_name)
UNION ALL
SELECT person_name, image_url, false, false
FROM image_cache ANTI JOIN cast_lookup_requests USING (person_name)
