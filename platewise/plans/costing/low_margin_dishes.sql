-- uses: dish_summary
SELECT * FROM dish_summary WHERE margin_pct < 60 OR (selling_price = 0 AND total_cost > 0)
