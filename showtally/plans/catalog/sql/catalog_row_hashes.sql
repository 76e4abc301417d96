-- uses: catalog_records
SELECT push_id, line_no, slug,
    left(sha1(to_json(struct_pack(*COLUMNS(* EXCLUDE (push_id, line_no, slug))))::VARCHAR), 16)
        AS row_hash
FROM catalog_records
