-- uses: dish_results
WITH reports AS (
    SELECT menu_id, row_no, week_start, reported_at::DATE AS posted_on, row_number() OVER sale = 1 AS is_first,
        coalesce(portions, 0) - coalesce(lag(portions) OVER sale, 0) AS change
    FROM (SELECT DISTINCT * FROM dish_sales)
    WINDOW sale AS (PARTITION BY menu_id, row_no, week_start ORDER BY reported_at)
), days AS (
    SELECT venue_id, week_start, posted_on,
        count(*) FILTER (WHERE is_first) AS n_first,
        count(*) FILTER (WHERE NOT is_first) AS n_corrections,
        sum(change)::BIGINT AS portions,
        sum(change * round_even(selling_price * 100, 0)::BIGINT)::BIGINT AS revenue_cents,
        sum(change * cost_cents)::BIGINT AS planned_cost_cents,
        sum(change * co2e_hundredths)::BIGINT AS co2e_hundredths
    FROM reports JOIN menus USING (menu_id) JOIN dish_results USING (menu_id, row_no)
    WHERE selling_price IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(revenue_cents - planned_cost_cents) OVER (PARTITION BY venue_id, week_start ORDER BY posted_on))::BIGINT
        AS known_profit_cents
FROM days
