-- uses: dish_results
SELECT ['venue_month', 'venue', 'month', 'all'][grouping(venue_id, month_start) + 1] AS grain, venue_id, month_start,
    count(DISTINCT menu_id) AS n_menus, count(*) AS n_dishes,
    count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high, count(*) FILTER (profit < 0) AS n_loss,
    avg(cost_cents) / 100 AS avg_cost, avg(co2e_hundredths) / 100 AS avg_co2e,
    list(margin_pct ORDER BY margin_pct NULLS LAST)[(count(margin_pct) + 1) // 2] AS median_margin_pct
FROM (SELECT *, date_trunc('month', uploaded_at)::DATE AS month_start FROM dish_results JOIN menus USING (menu_id))
GROUP BY CUBE (venue_id, month_start)
HAVING count(*) > 0
