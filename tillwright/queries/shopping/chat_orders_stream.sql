-- uses: chat_orders
SELECT * FROM chat_orders
