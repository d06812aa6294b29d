-- uses: dish_results
SELECT menu_id, row_no, dish_name, margin_pct,
    row_number() OVER (PARTITION BY menu_id ORDER BY margin_pct DESC NULLS LAST, row_no) AS position
FROM dish_results
