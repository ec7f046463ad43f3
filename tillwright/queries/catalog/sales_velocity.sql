-- uses: cleaned_catalogs
SELECT product_id, units_sold, bin, sales_velocity FROM cleaned_catalogs WHERE origin = 'feed'
