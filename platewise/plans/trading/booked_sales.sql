-- uses: dish_results, costed_lines, quotes, final_sales
WITH sales AS (
    SELECT menu_id, row_no, week_start, venue_id, portions, dish_name, selling_price, cost_cents, co2e_hundredths, high
    FROM final_sales JOIN menus USING (menu_id) JOIN dish_results USING (menu_id, row_no)
    WHERE selling_price IS NOT NULL
), lines AS (
    SELECT menu_id, row_no, week_start, slot,
        qty_g * coalesce(last(q.price_per_g ORDER BY q.place), unit_cost) AS cost
    FROM sales s
    JOIN costed_lines l USING (menu_id, row_no)
    LEFT JOIN quotes q ON q.venue_id = s.venue_id AND q.ingredient = l.ingredient_key AND q.uploaded_at < week_start + 7
    GROUP BY menu_id, row_no, week_start, slot, qty_g, unit_cost
)
SELECT sales.*,
    printf('%.2f', coalesce(cost, 0))::DOUBLE AS true_cost,
    portions * round_even(selling_price * 100, 0)::BIGINT AS revenue,
    portions * round_even(true_cost * 100, 0)::BIGINT AS spent
FROM sales
LEFT JOIN (SELECT menu_id, row_no, week_start, sum(cost ORDER BY slot) AS cost FROM lines GROUP BY ALL)
    USING (menu_id, row_no, week_start)
