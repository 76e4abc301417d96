-- uses: accepted_lineups, catalog_field_values
SELECT site_id, later.push_id, later.slug, later.field_name,
    earlier.value AS old_value, later.value AS new_value
FROM accepted_lineups
JOIN catalog_field_values AS later USING (push_id)
JOIN catalog_field_values AS earlier
    ON earlier.push_id = previous_push_id
    AND earlier.slug = later.slug
    AND earlier.field_name = later.field_name
WHERE earlier.value IS DISTINCT FROM later.value
