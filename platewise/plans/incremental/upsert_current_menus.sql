-- uses: dish_results, current_menus
SELECT venue_id, file_name, row_no, menu_id, dish_name, total_cost, margin_pct, co2e_kg, flag
FROM current_menus JOIN dish_results USING (menu_id)
