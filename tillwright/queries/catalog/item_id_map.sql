-- uses: cleaned_catalogs
SELECT item_id, product_id, product_name, description FROM cleaned_catalogs WHERE origin = 'feed'
