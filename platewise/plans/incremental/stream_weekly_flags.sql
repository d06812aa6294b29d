-- uses: dish_results
SELECT date_trunc('week', uploaded_at)::DATE AS week_start,
    count(DISTINCT menu_id) AS n_uploads, count(DISTINCT venue_id) AS n_venues,
    count(DISTINCT menu_id) FILTER (received_at >= date_trunc('week', uploaded_at) + INTERVAL 7 DAY) AS n_late,
    count(row_no) AS n_dishes, count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high
FROM menus LEFT JOIN dish_results USING (menu_id)
GROUP BY week_start
