-- uses: order_store_upsert
WITH RECURSIVE marks AS (
    SELECT order_id, 'name ' || replace(lower(customer_name), ' ', '_') AS mark
    FROM order_store_upsert WHERE customer_name <> ''
    UNION ALL
    SELECT order_id, 'phone ' || customer_phone FROM order_store_upsert WHERE trim(customer_phone, '0') <> ''
), neighbors AS (
    SELECT DISTINCT a.mark, b.mark AS neighbor FROM marks a JOIN marks b USING (order_id)
), reached (mark, first_order) USING KEY (mark) AS (
    SELECT mark, min(order_id) FROM marks GROUP BY mark
    UNION ALL
    SELECT neighbor, min(changed.first_order)
    FROM reached changed JOIN neighbors USING (mark) JOIN recurring.reached known ON known.mark = neighbor
    WHERE changed.first_order < known.first_order
    GROUP BY neighbor
), labelled AS (
    SELECT order_id, total_amount, coalesce(min(first_order), order_id) AS customer_id
    FROM order_store_upsert LEFT JOIN marks USING (order_id) LEFT JOIN reached USING (mark)
    GROUP BY order_id, total_amount
)
SELECT order_id, customer_id, count(*) OVER customer AS customer_orders,
    coalesce(sum(total_amount) OVER customer, 0) AS customer_sales
FROM labelled
WINDOW customer AS (PARTITION BY customer_id)
