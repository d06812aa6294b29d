-- uses: booked_sales, folded_names, weekly_trading_results
WITH items AS (
    SELECT venue_id, week_start, coalesce(name_key, '') AS item, sum(portions) AS q,
        sum(revenue) / nullif(q, 0) AS p, sum(spent) / nullif(q, 0) AS c, sum(revenue - spent) AS earned
    FROM booked_sales LEFT JOIN folded_names USING (dish_name)
    GROUP BY venue_id, week_start, item
), continuing AS (
    SELECT b.venue_id, b.week_start, a.q AS q0, a.p AS p0, a.c AS c0, b.q AS q1, b.p AS p1, b.c AS c1,
        b.earned - a.earned AS change, sum(b.q) OVER week / sum(a.q) OVER week AS r
    FROM items a JOIN items b ON a.venue_id = b.venue_id AND a.item = b.item AND a.week_start + 7 = b.week_start
    WHERE a.q > 0 AND b.q > 0
    WINDOW week AS (PARTITION BY b.venue_id, b.week_start)
), effects AS (
    SELECT b.venue_id, b.week_start, a.profit_cents AS previous_profit_cents, b.profit_cents, count(r) AS n_continuing,
        sum(q1 * (p1 - p0)) AS price, sum(q1 * (c0 - c1)) AS cost,
        sum((r - 1) * q0 * (p0 - c0)) AS volume, sum((q1 - r * q0) * (p0 - c0)) AS mix,
        (b.profit_cents - a.profit_cents - coalesce(sum(change), 0))::DOUBLE AS range_effect
    FROM weekly_trading_results a
    JOIN weekly_trading_results b ON a.venue_id = b.venue_id AND a.week_start + 7 = b.week_start
    LEFT JOIN continuing i ON i.venue_id = b.venue_id AND i.week_start = b.week_start
    GROUP BY b.venue_id, b.week_start, a.profit_cents, b.profit_cents
)
SELECT venue_id, week_start, previous_profit_cents, profit_cents, n_continuing,
    if(abs(price) >= 0.01, price, 0) AS price_effect, if(abs(cost) >= 0.01, cost, 0) AS cost_effect,
    if(abs(volume) >= 0.01, volume, 0) AS volume_effect, if(abs(mix) >= 0.01, mix, 0) AS mix_effect, range_effect
FROM effects
