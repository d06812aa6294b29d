-- uses: dish_results, current_menus, folded_names
WITH taken AS (
    SELECT * FROM dish_results JOIN current_menus USING (menu_id) JOIN folded_names USING (dish_name)
    WHERE selling_price > 0
),
peers AS (
    SELECT name_key, count(*) AS n_peers, count(DISTINCT venue_id) AS n_venues,
        list(selling_price ORDER BY selling_price)[(count(*) + 1) // 2] AS median_price
    FROM taken
    GROUP BY name_key
    HAVING n_venues >= 2
)
SELECT menu_id, row_no, name_key, n_peers, n_venues, median_price,
    100 * percent_rank() OVER (PARTITION BY name_key ORDER BY selling_price) AS price_percentile,
    100 * percent_rank() OVER (PARTITION BY name_key ORDER BY margin_pct) AS margin_percentile,
    100 * percent_rank() OVER (PARTITION BY name_key ORDER BY co2e_kg) AS co2e_percentile
FROM taken JOIN peers USING (name_key)
