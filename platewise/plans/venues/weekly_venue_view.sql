-- uses: dish_results
WITH weeks AS (
    SELECT venue_id,
        unnest(generate_series(first_week, (SELECT max(uploaded_at) FROM menus), INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT venue_id, date_trunc('week', min(uploaded_at))::TIMESTAMP AS first_week FROM menus GROUP BY venue_id)
),
in_force AS (
    SELECT venue_id, week_start, last(menu_id ORDER BY uploaded_at, menu_id) AS menu_id
    FROM weeks JOIN menus USING (venue_id)
    WHERE uploaded_at < week_start + 7
    GROUP BY venue_id, week_start, file_name
)
SELECT *, n_low - lag(n_low) OVER (PARTITION BY venue_id ORDER BY week_start) AS low_change
FROM (
    SELECT venue_id, week_start, count(DISTINCT menu_id) AS n_menus, count(row_no) AS n_dishes,
        count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high,
        avg(cost_cents) / 100 AS avg_cost, avg(profit_cents) / 100 AS avg_profit, avg(co2e_hundredths) / 100 AS avg_co2e
    FROM in_force LEFT JOIN dish_results USING (menu_id)
    GROUP BY venue_id, week_start
)
