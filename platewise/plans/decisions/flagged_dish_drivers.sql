-- uses: dish_results, costed_lines
SELECT menu_id, row_no, 'low_margin' AS reason, slot, ingredient_key, qty_g,
    100 * line_cost / total_cost AS share_pct, (total_cost - 0.4e0 * selling_price) / unit_cost AS cut_g
FROM dish_results JOIN costed_lines USING (menu_id, row_no)
WHERE low AND total_cost > 0
QUALIFY row_number() OVER (PARTITION BY menu_id, row_no ORDER BY line_cost DESC, slot) = 1
UNION ALL
SELECT menu_id, row_no, 'high_co2e', slot, ingredient_key, qty_g,
    100 * line_co2e_kg / co2e_kg, (co2e_kg - 3) / co2e_per_kg * 1000
FROM dish_results JOIN costed_lines USING (menu_id, row_no)
WHERE high
QUALIFY row_number() OVER (PARTITION BY menu_id, row_no ORDER BY line_co2e_kg DESC, slot) = 1
