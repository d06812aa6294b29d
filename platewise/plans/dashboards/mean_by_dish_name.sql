-- uses: rank_by_margin, rank_by_co2e, rank_by_profit, rank_by_co2e_per_profit
SELECT menu_id, metric, dish_name, count(value) AS n,
    sum(round(value * 100)::BIGINT) / count(value) / 100 AS mean,
    min(position) AS position
FROM (
    SELECT 'margin_pct', * FROM rank_by_margin
    UNION ALL SELECT 'co2e_kg', * FROM rank_by_co2e
    UNION ALL SELECT 'profit', * FROM rank_by_profit
    UNION ALL SELECT 'co2e_per_profit', * FROM rank_by_co2e_per_profit
) AS ranked (metric, menu_id, row_no, dish_name, value, position)
WHERE dish_name IS NOT NULL
GROUP BY menu_id, metric, dish_name
