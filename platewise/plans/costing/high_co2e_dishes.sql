-- uses: dish_summary
SELECT * FROM dish_summary WHERE co2e_kg > 3
