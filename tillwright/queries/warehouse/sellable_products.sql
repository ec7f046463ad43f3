-- uses: listed_products
SELECT product_id, product_code, product_name, category, subcategory, color, size, weight, size_unit,
    product_line, product_class, style, standard_cost::DOUBLE AS standard_cost, list_price::DOUBLE AS list_price,
    CASE WHEN make_flag THEN 'Fabricado_Interno' ELSE 'Comprado_Externo' END AS sourcing,
    days_to_manufacture, reorder_point, safety_stock,
    sell_start::DATE AS sell_start_date, sell_end::DATE AS sell_end_date, discontinued_at::DATE AS discontinued_date
FROM listed_products
LEFT JOIN product_subcategory USING (subcategory_id)
LEFT JOIN product_category USING (category_id)
LEFT JOIN unit_measure USING (size_unit_code)
