-- uses: dish_results
SELECT menu_id, row_no, flag, if(low, 'Warning Low margin  ', '') || if(high, 'High CO2 High CO₂', '') AS flag_text
FROM dish_results
