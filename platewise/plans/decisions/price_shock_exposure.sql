-- uses: dish_results, costed_lines
WITH shocks AS (
    SELECT shocked, menu_id, low, profit, cost_cents,
        printf('%.2f', sum(qty_g * if(ingredient_key = shocked, unit_cost * 1.2e0, unit_cost) ORDER BY slot))::DOUBLE
            AS new_cost,
        round_even((selling_price - new_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 AS new_margin,
        round_even((selling_price - new_cost) * 100, 0) / 100 AS new_profit,
        (new_margin < 60 OR (selling_price = 0 AND new_cost > 0)) AND NOT low AS newly_low
    FROM (SELECT DISTINCT menu_id, row_no, ingredient_key AS shocked FROM costed_lines WHERE unit_cost IS NOT NULL)
    JOIN costed_lines USING (menu_id, row_no)
    JOIN dish_results USING (menu_id, row_no)
    GROUP BY shocked, menu_id, row_no, selling_price, low, profit, cost_cents
)
SELECT shocked AS ingredient_key, count(*) AS n_dishes,
    sum(round(new_cost * 100)::BIGINT - cost_cents)::BIGINT AS added_cents,
    count(*) FILTER (newly_low) AS n_newly_low,
    count(DISTINCT menu_id) FILTER (newly_low) AS n_menus_hit,
    count(*) FILTER (profit >= 0 AND new_profit < 0) AS n_newly_loss
FROM shocks
GROUP BY shocked
