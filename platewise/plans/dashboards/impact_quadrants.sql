-- uses: dish_results, menu_averages
SELECT menu_id, row_no, dish_name, total_cost, co2e_kg, avg_cost, avg_co2e,
    cost_cents * n_dishes > sum(cost_cents) OVER menu AS high_cost,
    co2e_hundredths * n_dishes > sum(co2e_hundredths) OVER menu AS high_carbon,
    high_cost AND high_carbon AS high_impact
FROM dish_results JOIN menu_averages USING (menu_id)
WINDOW menu AS (PARTITION BY menu_id)
