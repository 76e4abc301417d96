-- Every field of every record, as text.
-- uses: catalog_records
FROM (
    SELECT push_id, slug, COLUMNS(* EXCLUDE (push_id, line_no, slug))::VARCHAR FROM catalog_records
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (push_id, slug))))
