-- uses: chat_orders, order_confirmations
SELECT order_id, o.session_id, command_id, created_at, 'S/ ' || round(total_amount, 2) AS total_text,
    concat_ws(
        chr(10) || chr(10),
        'Hola, soy ' || customer_name || '.',
        '📦 *Pedido #' || order_id || '*',
        '*Productos:*' || chr(10) || string_agg(
            '• ' || name || ' x' || quantity || ' = S/ ' || round(subtotal, 2), chr(10) ORDER BY line_no
        ),
        '💰 *Total: ' || total_text || '*',
        '📱 Mi teléfono: ' || customer_phone,
        'Quisiera completar mi compra. ¿Cómo procedo con el pago?'
    ) AS message,
    'https://chat.invalid/000000001?text=' || replace(url_encode(message), '%2F', '/') AS link
FROM chat_orders o JOIN order_confirmations USING (order_id)
GROUP BY order_id, o.session_id, command_id, created_at, customer_name, customer_phone, total_amount
