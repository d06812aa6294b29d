-- uses: dish_results, costed_lines, quotes, current_menus
WITH newest AS (
    SELECT venue_id, ingredient AS ingredient_key, last(price_per_g ORDER BY place) AS price
    FROM quotes
    GROUP BY venue_id, ingredient
)
SELECT menu_id, row_no, venue_id, total_cost, margin_pct,
    printf('%.2f', coalesce(sum(qty_g * coalesce(price, unit_cost) ORDER BY slot), 0))::DOUBLE AS new_cost,
    round_even((selling_price - new_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 AS new_margin_pct,
    count(price) AS n_repriced,
    coalesce(new_margin_pct < 60 OR (selling_price = 0 AND new_cost > 0), false) AND NOT low AS newly_low
FROM dish_results
JOIN current_menus USING (menu_id)
LEFT JOIN costed_lines USING (menu_id, row_no)
LEFT JOIN newest USING (venue_id, ingredient_key)
GROUP BY menu_id, row_no, venue_id, selling_price, total_cost, margin_pct, low
