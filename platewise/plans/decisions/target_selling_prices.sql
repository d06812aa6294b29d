-- uses: dish_results
SELECT menu_id, row_no, dish_name, selling_price, total_cost,
    ceil(cost_cents * 2.5e0) / 100 AS target_price,
    target_price - selling_price AS increase,
    if(selling_price > 0, increase / selling_price * 100, NULL) AS increase_pct
FROM dish_results
WHERE total_cost > 0 AND (low OR selling_price IS NULL)
