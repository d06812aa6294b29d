-- uses: dish_results
SELECT dish.menu_id, dish.row_no, dish.co2e_kg, alt.row_no AS alt_row_no, alt.dish_name AS alt_dish_name,
    alt.co2e_kg AS alt_co2e_kg, alt.profit AS alt_profit
FROM dish_results dish
LEFT JOIN (SELECT * FROM dish_results WHERE co2e_kg > 0 AND co2e_kg <= 3) AS alt
    ON alt.menu_id = dish.menu_id AND alt.selling_price <= dish.selling_price AND alt.profit >= dish.profit
WHERE dish.high
QUALIFY row_number() OVER (PARTITION BY dish.menu_id, dish.row_no ORDER BY alt.co2e_kg, alt.row_no) = 1
