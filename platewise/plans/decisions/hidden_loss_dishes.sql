-- uses: four_slot_lines, dish_results, market_prices
SELECT menu_id, row_no, dish_name, total_cost, margin_pct,
    printf('%.2f', coalesce(sum(qty_g * coalesce(unit_cost, median_price) ORDER BY slot), 0))::DOUBLE AS full_cost,
    round_even((selling_price - full_cost) / selling_price * 100 * 100, 0) / 100 AS full_margin_pct,
    round_even((selling_price - full_cost) * 100, 0) / 100 AS full_profit,
    count(median_price) FILTER (unit_cost IS NULL) AS n_filled
FROM dish_results JOIN four_slot_lines USING (menu_id, row_no) LEFT JOIN market_prices ON ingredient = ingredient_key
WHERE selling_price > 0 AND margin_pct >= 60
GROUP BY menu_id, row_no, dish_name, selling_price, total_cost, margin_pct
HAVING full_margin_pct < 60
