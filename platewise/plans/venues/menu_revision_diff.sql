-- uses: dish_results
WITH steps AS (
    SELECT menu_id,
        lag(menu_id) OVER (PARTITION BY venue_id, file_name ORDER BY uploaded_at, menu_id) AS previous_menu_id
    FROM menus
    QUALIFY previous_menu_id IS NOT NULL
),
named AS (
    SELECT menu_id AS owner, dish_name, selling_price, total_cost, co2e_kg,
        row_number() OVER (PARTITION BY menu_id, dish_name ORDER BY row_no) AS occurrence
    FROM dish_results
    WHERE dish_name IS NOT NULL
)
SELECT menu_id, dish_name, occurrence, previous_menu_id,
    CASE WHEN older.owner IS NULL THEN 'added' WHEN newer.owner IS NULL THEN 'removed' ELSE 'changed' END AS change,
    older.selling_price AS old_price, newer.selling_price AS new_price,
    older.total_cost AS old_cost, newer.total_cost AS new_cost,
    older.co2e_kg AS old_co2e_kg, newer.co2e_kg AS new_co2e_kg
FROM (SELECT * FROM steps JOIN named ON owner = previous_menu_id) AS older
FULL JOIN (SELECT * FROM steps JOIN named ON owner = menu_id) AS newer
    USING (menu_id, previous_menu_id, dish_name, occurrence)
WHERE old_price IS DISTINCT FROM new_price
    OR old_cost IS DISTINCT FROM new_cost
    OR old_co2e_kg IS DISTINCT FROM new_co2e_kg
