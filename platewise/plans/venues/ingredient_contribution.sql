-- uses: costed_lines
SELECT *,
    100 * total_cost / nullif(sum(total_cost) OVER (PARTITION BY venue_id), 0) AS cost_share_pct,
    100 * total_co2e_kg / nullif(sum(total_co2e_kg) OVER (PARTITION BY venue_id), 0) AS co2e_share_pct
FROM (
    SELECT venue_id, ingredient_key, count(*) AS n_lines, count(DISTINCT menu_id) AS n_menus,
        count(*) FILTER (unit_cost IS NULL) AS n_unpriced,
        sum(qty_g) AS total_qty_g, sum(line_cost) AS total_cost, sum(line_co2e_kg) AS total_co2e_kg
    FROM costed_lines JOIN menus USING (menu_id)
    WHERE qty_g > 0
    GROUP BY venue_id, ingredient_key
)
