-- uses: dish_results
SELECT menu_id, row_no, row_number() OVER least_yield AS position, dish_name, profit, co2e_kg,
    sum(co2e_hundredths) OVER least_yield / 100 AS co2e_saved_kg,
    sum(profit_cents) OVER least_yield / 100 AS profit_lost
FROM dish_results
WHERE profit IS NOT NULL AND co2e_kg > 0
WINDOW least_yield AS (PARTITION BY menu_id ORDER BY profit_cents / co2e_hundredths, row_no)
QUALIFY 5 * (sum(co2e_hundredths) OVER least_yield - co2e_hundredths) < sum(co2e_hundredths) OVER (PARTITION BY menu_id)
