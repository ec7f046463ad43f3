-- uses: cleaned_catalogs
SELECT product_id, description FROM cleaned_catalogs WHERE origin = 'feed'
