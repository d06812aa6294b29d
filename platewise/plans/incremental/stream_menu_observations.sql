-- uses: dish_results
SELECT menu_id, count(*) AS n_dishes, count(*) FILTER (low) AS n_low_margin, count(*) FILTER (high) AS n_high_co2e,
    avg(cost_cents) / 100 AS avg_cost, avg(co2e_hundredths) / 100 AS avg_co2e,
    min(margin_pct) AS worst_margin_pct,
    first(row_no ORDER BY margin_pct, row_no) FILTER (margin_pct IS NOT NULL) AS worst_row_no
FROM dish_results
GROUP BY menu_id
