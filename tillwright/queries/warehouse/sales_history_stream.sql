-- uses: sales_history
SELECT * FROM sales_history
