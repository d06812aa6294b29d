-- uses: four_slot_lines, dish_results
WITH recosted AS (
    SELECT menu_id, row_no, low, high,
        printf('%.2f', sum(line_co2e_kg ORDER BY slot))::DOUBLE AS new_co2e_kg,
        printf('%.2f', sum(line_cost ORDER BY slot))::DOUBLE AS new_cost,
        round_even((selling_price - new_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 AS new_margin,
        round_even((selling_price - new_cost) * 100, 0) / 100 AS new_profit,
        coalesce(new_margin < 60 OR (selling_price = 0 AND new_cost > 0), false) AS now_low
    FROM four_slot_lines JOIN dish_results USING (menu_id, row_no)
    GROUP BY menu_id, row_no, selling_price, low, high
    HAVING max(slot) = 4
)
SELECT menu_id, row_no, new_co2e_kg AS co2e_kg, new_cost AS total_cost, new_margin AS margin_pct, new_profit AS profit,
    if(now_low, '⚠️ Low margin  ', '') || if(new_co2e_kg > 3, '🌍 High CO₂', '') AS flag,
    now_low AND NOT low AS newly_low, new_co2e_kg > 3 AND NOT high AS newly_high
FROM recosted
