-- uses: cart_totals
SELECT * FROM cart_totals
