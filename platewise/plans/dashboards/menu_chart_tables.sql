-- uses: mean_by_dish_name, profit_share, menu_averages
SELECT menu_id, metric AS chart, row_number() OVER (PARTITION BY menu_id, metric ORDER BY position) AS mark_no,
    dish_name, mean AS x, NULL::DOUBLE AS y
FROM mean_by_dish_name
UNION ALL
SELECT menu_id, 'profit_share', row_number() OVER (PARTITION BY menu_id ORDER BY row_no), dish_name, share_pct, NULL
FROM profit_share
UNION ALL
SELECT menu_id, 'cost_vs_co2e', row_number() OVER (PARTITION BY menu_id ORDER BY row_no), dish_name, total_cost, co2e_kg
FROM dish_results
UNION ALL
SELECT menu_id, 'cost_vs_co2e', 0, NULL, avg_cost, avg_co2e FROM menu_averages
