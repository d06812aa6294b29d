-- uses: dish_results
SELECT min_margin, max_co2e,
    count(*) FILTER (is_low) AS n_low, count(*) FILTER (is_high) AS n_high,
    count(*) FILTER (is_low AND is_high) AS n_both, count(*) FILTER (is_low OR is_high) AS n_either,
    count(DISTINCT menu_id) FILTER (is_low OR is_high) AS n_menus_flagged
FROM (
    SELECT *, margin_pct < min_margin OR (selling_price = 0 AND total_cost > 0) AS is_low, co2e_kg > max_co2e AS is_high
    FROM (SELECT min_margin, unnest(range(1, 7)) AS max_co2e FROM range(40, 81, 5) AS margins (min_margin))
    LEFT JOIN dish_results ON true
)
GROUP BY min_margin, max_co2e
