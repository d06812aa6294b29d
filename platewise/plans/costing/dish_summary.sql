-- uses: dish_results
SELECT menu_id, row_no, dish_name, selling_price, total_cost, margin_pct, co2e_kg, flag FROM dish_results
