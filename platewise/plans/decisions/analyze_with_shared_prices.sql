-- uses: unique_dishes, recipe_lines
WITH shared AS (
    SELECT ingredient AS ingredient_key,
        last(if(isnan(price_per_g), NULL, price_per_g) ORDER BY price_list_id, row_no) AS price
    FROM prices
    GROUP BY ingredient
)
SELECT menu_id, row_no,
    printf('%.2f', coalesce(sum(qty_g * coalesce(cost_per_g, price) ORDER BY slot), 0))::DOUBLE AS total_cost,
    round_even((selling_price - total_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 AS margin_pct,
    round_even((selling_price - total_cost) * 100, 0) / 100 AS profit,
    coalesce(margin_pct < 60 OR (selling_price = 0 AND total_cost > 0), false) AS low,
    count(slot) - count(coalesce(cost_per_g, price)) AS n_unpriced
FROM unique_dishes LEFT JOIN recipe_lines USING (menu_id, row_no) LEFT JOIN shared USING (ingredient_key)
GROUP BY menu_id, row_no, selling_price
