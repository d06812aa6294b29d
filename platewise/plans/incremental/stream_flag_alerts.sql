-- uses: dish_results
SELECT menu_id, row_no, reason, venue_id, dish_name, value
FROM (
    SELECT menu_id, row_no, dish_name, 'low_margin' AS reason, margin_pct AS value FROM dish_results WHERE low
    UNION ALL
    SELECT menu_id, row_no, dish_name, 'high_co2e', co2e_kg FROM dish_results WHERE high
)
LEFT JOIN menus USING (menu_id)
