-- uses: quotes
SELECT venue_id, ingredient, version, price_per_g,
    first(price_list_id ORDER BY place) AS price_list_id,
    min(uploaded_at) AS valid_from,
    lead(min(uploaded_at)) OVER (PARTITION BY venue_id, ingredient ORDER BY version) AS valid_to,
    count(*) AS n_quotes
FROM (
    SELECT *, count(*) FILTER (price_per_g IS DISTINCT FROM price_before)
        OVER (PARTITION BY venue_id, ingredient ORDER BY place) AS version
    FROM quotes
)
GROUP BY venue_id, ingredient, version, price_per_g
