-- uses: catalog_export
SELECT * EXCLUDE (catalog_pos, chunk_no) FROM catalog_export
