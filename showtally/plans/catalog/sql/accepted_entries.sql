-- uses: accepted_lineups, catalog_records
SELECT * FROM accepted_lineups JOIN catalog_records USING (push_id)
