-- uses: dish_results, costed_lines, latest_prices
WITH lines AS (
    SELECT menu_id, row_no, slot, ingredient_key FROM costed_lines WHERE qty_g > 0 AND ingredient_key <> ''
), placed AS (
    SELECT menu_id, row_no, l.slot, l.ingredient_key, list_sort(list(DISTINCT other.ingredient_key)) AS context
    FROM lines l JOIN lines other USING (menu_id, row_no)
    WHERE other.slot <> l.slot
    GROUP BY ALL
), supported AS (
    SELECT context, ingredient_key AS new_key, count(DISTINCT venue_id) AS support
    FROM placed JOIN menus USING (menu_id)
    GROUP BY ALL
), flagged AS (
    SELECT menu_id, row_no, selling_price FROM dish_results WHERE low OR high
), tried AS (
    SELECT menu_id, row_no, l.slot, l.ingredient_key AS old_key, new_key, support, selling_price,
        sum(if(c.slot = l.slot, qty_g * p.price_per_g, line_cost) ORDER BY c.slot) AS cost,
        sum(if(c.slot = l.slot, qty_g / 1000 * f.co2e_per_kg, line_co2e_kg) ORDER BY c.slot) AS co2e
    FROM flagged
    JOIN placed l USING (menu_id, row_no)
    JOIN costed_lines c USING (menu_id, row_no)
    JOIN menus m USING (menu_id)
    JOIN supported USING (context)
    JOIN carbon_factors f ON f.ingredient = new_key
    JOIN latest_prices p ON p.price_list_id = m.price_list_id AND p.ingredient = new_key
    WHERE p.price_per_g > 0 AND new_key <> l.ingredient_key AND NOT list_contains(context, new_key)
    GROUP BY ALL
), results AS (
    SELECT *, printf('%.2f', cost)::DOUBLE AS new_cost, printf('%.2f', co2e)::DOUBLE AS new_co2e_kg,
        round_even((selling_price - new_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 AS new_margin_pct
    FROM tried
), best AS (
    SELECT *, count(*) OVER (PARTITION BY menu_id, row_no) AS n_clearing
    FROM results
    WHERE new_co2e_kg <= 3 AND NOT coalesce(new_margin_pct < 60 OR (selling_price = 0 AND new_cost > 0), false)
    QUALIFY row_number() OVER (PARTITION BY menu_id, row_no ORDER BY support DESC, slot, new_key) = 1
)
SELECT menu_id, row_no, coalesce(n_clearing, 0) AS n_swaps, slot, old_key, new_key, support,
    new_cost, new_margin_pct, new_co2e_kg
FROM flagged LEFT JOIN best USING (menu_id, row_no)
