-- uses: dish_results
SELECT menu_id, row_no, selling_price, total_cost, margin_pct FROM dish_results
