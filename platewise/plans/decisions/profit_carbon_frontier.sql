-- uses: dish_results
WITH candidates AS (SELECT * FROM dish_results WHERE profit IS NOT NULL AND co2e_kg > 0)
SELECT menu_id, row_no, dish_name, profit, co2e_kg, dense_rank() OVER (PARTITION BY menu_id ORDER BY co2e_kg) AS step
FROM candidates dish
WHERE NOT EXISTS (
    SELECT * FROM candidates rival
    WHERE rival.menu_id = dish.menu_id AND rival.profit >= dish.profit AND rival.co2e_kg <= dish.co2e_kg
        AND (rival.profit > dish.profit OR rival.co2e_kg < dish.co2e_kg)
)
