-- uses: dish_results
SELECT coalesce(strftime(uploaded_at, '%Y-%m'), 'unknown') AS upload_month,
    count(DISTINCT menu_id) AS n_menus,
    count(DISTINCT menu_id) FILTER (date_trunc('month', received_at) > date_trunc('month', uploaded_at))
        AS n_late_menus,
    count(*) AS n_dishes, count(*) FILTER (low OR high) AS n_flagged,
    sum(cost_cents)::BIGINT AS cost_cents, sum(co2e_hundredths)::BIGINT AS co2e_hundredths
FROM dish_results LEFT JOIN menus USING (menu_id)
GROUP BY upload_month
