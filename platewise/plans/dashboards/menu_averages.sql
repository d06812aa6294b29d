-- uses: dish_results
SELECT menu_id, count(*) AS n_dishes,
    sum(cost_cents) / count(*) / 100 AS avg_cost,
    sum(co2e_hundredths) / count(*) / 100 AS avg_co2e
FROM dish_results
GROUP BY menu_id
