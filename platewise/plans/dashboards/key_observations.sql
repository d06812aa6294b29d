-- uses: dish_results
SELECT menu_id, count(*) FILTER (low) AS n_low_margin, count(*) FILTER (high) AS n_high_co2e,
    '• ' || n_low_margin || ' dish(es) have a margin below 60%' AS low_text,
    '• ' || n_high_co2e || ' dish(es) exceed 3kg CO₂e emissions' AS high_text
FROM dish_results
GROUP BY menu_id
