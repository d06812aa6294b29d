-- uses: dish_results
SELECT menu_id, row_no, dish_name, co2e_kg,
    row_number() OVER (PARTITION BY menu_id ORDER BY co2e_kg DESC, row_no) AS position
FROM dish_results
