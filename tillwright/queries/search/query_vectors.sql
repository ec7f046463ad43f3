-- uses: checked_requests
SELECT query_id, k, status, unit::FLOAT[] AS vector FROM checked_requests
