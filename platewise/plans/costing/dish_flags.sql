-- uses: dish_results
SELECT menu_id, row_no, margin_pct, co2e_kg, flag FROM dish_results
