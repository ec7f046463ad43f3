-- uses: cart_resolve, session_commands
WITH adds AS (
    SELECT r.*, turn, min(turn) FILTER (r.quantity <= stock) OVER item AS opened_turn,
        arg_min(price, turn) FILTER (r.quantity <= stock) OVER item AS opened_price
    FROM cart_resolve r JOIN (SELECT command_id, turn FROM session_commands) USING (command_id)
    WINDOW item AS (PARTITION BY session_id, epoch, item_id)
), accepted AS (
    SELECT command_id, opened_price AS line_price,
        dense_rank() OVER (PARTITION BY session_id, epoch ORDER BY opened_turn)::INT AS line_no,
        sum(quantity) OVER (PARTITION BY session_id, epoch, item_id ORDER BY turn)::BIGINT AS line_quantity
    FROM adds WHERE turn >= opened_turn
)
SELECT command_id, session_id, epoch, item_id,
    CASE WHEN item_id IS NULL THEN 'error' WHEN turn > opened_turn THEN 'updated'
        WHEN turn = opened_turn THEN 'success' ELSE 'insufficient_stock' END AS status,
    line_no, line_price AS price, line_quantity, (line_price * line_quantity)::DECIMAL(28, 4) AS subtotal,
    line_quantity > stock AS over_stock, line_quantity <= 0 AS non_positive,
    coalesce(max(line_no) OVER cart, 0) AS cart_lines,
    coalesce(sum(line_price * quantity) OVER cart, 0)::DECIMAL(28, 4) AS cart_total
FROM adds LEFT JOIN accepted USING (command_id)
WINDOW cart AS (PARTITION BY session_id, epoch ORDER BY turn)
