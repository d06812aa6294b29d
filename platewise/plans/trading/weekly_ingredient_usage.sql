-- uses: portion_contents, final_sales, quotes
WITH used AS (
    SELECT venue_id, week_start, ingredient_key, count(DISTINCT (menu_id, row_no)) AS n_dishes,
        sum(portions * grams) AS used_g, sum(if(is_prepared, portions * grams, 0)) AS prepared_g
    FROM final_sales JOIN menus USING (menu_id) JOIN portion_contents USING (menu_id, row_no)
    WHERE portions > 0
    GROUP BY ALL
), priced AS (
    SELECT u.*, last(price_per_g ORDER BY place) AS price_per_g
    FROM used u
    LEFT JOIN quotes q ON q.venue_id = u.venue_id AND q.ingredient = ingredient_key AND q.uploaded_at < week_start + 7
    GROUP BY ALL
)
SELECT priced.*, used_g * price_per_g AS spend, used_g / 1000 * coalesce(co2e_per_kg, 0) AS co2e_kg
FROM priced LEFT JOIN carbon_factors ON ingredient = ingredient_key
