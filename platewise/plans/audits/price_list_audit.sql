-- uses: latest_prices, recipe_lines
WITH entries AS (SELECT DISTINCT * FROM prices),
needs AS (SELECT DISTINCT price_list_id, ingredient_key AS ingredient FROM recipe_lines JOIN menus USING (menu_id)),
blanked AS (
    SELECT * FROM latest_prices
    SEMI JOIN (SELECT * FROM entries WHERE NOT isnan(price_per_g)) USING (price_list_id, ingredient)
    WHERE price_per_g IS NULL
),
unused AS (SELECT * FROM latest_prices ANTI JOIN needs USING (price_list_id, ingredient)),
missing AS (
    SELECT * FROM needs
    ANTI JOIN (SELECT * FROM latest_prices WHERE price_per_g IS NOT NULL) USING (price_list_id, ingredient)
)
SELECT id AS price_list_id,
    (SELECT count(*) FROM entries WHERE price_list_id = id) AS n_rows,
    (SELECT count(*) FROM entries WHERE price_list_id = id AND ingredient IS NULL) AS n_nameless,
    (SELECT count(*) FROM latest_prices WHERE price_list_id = id) AS n_names,
    (SELECT count(ingredient) - count(DISTINCT ingredient) FROM entries WHERE price_list_id = id) AS n_overridden,
    (SELECT count(*) FROM latest_prices WHERE price_list_id = id AND ingredient <> trim(ingredient, $white_space))
        AS n_padded,
    (SELECT count(*) FROM blanked WHERE price_list_id = id) AS n_blanked,
    (SELECT count(*) FROM unused WHERE price_list_id = id) AS n_unused,
    (SELECT count(*) FROM missing WHERE price_list_id = id) AS n_missing
FROM (SELECT price_list_id AS id FROM prices UNION SELECT price_list_id FROM price_lists)
