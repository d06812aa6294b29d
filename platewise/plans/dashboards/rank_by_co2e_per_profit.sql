-- uses: dish_results
SELECT menu_id, row_no, dish_name, co2e_per_profit,
    row_number() OVER (
        PARTITION BY menu_id
        ORDER BY coalesce(profit = 0 AND co2e_kg > 0, false) DESC, co2e_per_profit DESC NULLS LAST, row_no
    ) AS position
FROM dish_results
