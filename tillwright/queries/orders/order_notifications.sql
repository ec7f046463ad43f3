-- uses: order_lines
SELECT order_id,
    concat_ws(
        chr(10) || chr(10),
        'Hola, soy ' || customer_name || '.',
        '📦 *Pedido #' || order_id || '*',
        '*Productos:*' || chr(10) || string_agg(
            '• ' || name || ' x' || coalesce(quantity, 0) || ' = S/ ' || round(coalesce(subtotal, 0), 2),
            chr(10) ORDER BY line_no
        ),
        '💰 *Total: S/ ' || round(total_amount, 2) || '*',
        '📱 Mi teléfono: ' || customer_phone,
        'Quisiera completar mi compra. ¿Cómo procedo con el pago?'
    ) AS message,
    'https://chat.invalid/000000001?text=' || replace(url_encode(message), '%2F', '/') AS link
FROM order_lines
WHERE line_no > 0
GROUP BY order_id, customer_name, customer_phone, total_amount
