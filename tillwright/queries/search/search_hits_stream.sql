-- uses: search_hits
SELECT * FROM search_hits
