-- uses: dish_results
SELECT menu_id, row_no, dish_name, profit,
    profit_cents / nullif(sum(profit_cents) OVER (PARTITION BY menu_id), 0) * 100 AS share_pct,
    regexp_replace(printf('%.1f%%', share_pct), '^-0\.0%', '0.0%') AS share_label
FROM dish_results
