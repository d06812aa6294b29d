-- uses: dish_results
SELECT menu_id, row_no, dish_name, profit,
    row_number() OVER (PARTITION BY menu_id ORDER BY profit NULLS LAST, row_no) AS position
FROM dish_results
