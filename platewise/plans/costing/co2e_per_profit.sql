-- uses: dish_results
SELECT menu_id, row_no, co2e_kg, profit, co2e_per_profit FROM dish_results
