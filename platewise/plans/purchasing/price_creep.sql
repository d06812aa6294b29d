-- uses: quotes
SELECT venue_id, ingredient, count(*) AS n_quotes,
    first(price_per_g ORDER BY place) AS first_price,
    last(price_per_g ORDER BY place) AS last_price,
    (last_price - first_price) / first_price * 100 AS change_pct,
    count(*) FILTER (price_per_g > price_before) AS n_rises,
    count(*) FILTER (price_per_g < price_before) AS n_falls,
    length(list_max(string_split(string_agg(if(price_per_g > price_before, '+', ' '), '' ORDER BY place), ' ')))
        AS longest_rise,
    n_rises >= 2 AND n_falls = 0 AS creeping
FROM quotes
GROUP BY venue_id, ingredient
HAVING count(*) >= 2
