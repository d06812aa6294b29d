-- uses: unique_dishes
SELECT menu_id, row_no, row_number() OVER (PARTITION BY menu_id ORDER BY row_no) AS position,
    * EXCLUDE (menu_id, row_no)
FROM unique_dishes
QUALIFY position <= 5
