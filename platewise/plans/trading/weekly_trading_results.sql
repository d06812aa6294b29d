-- uses: booked_sales
SELECT venue_id, week_start,
    sum(portions)::BIGINT AS portions,
    sum(revenue)::BIGINT AS revenue_cents,
    sum(portions * cost_cents)::BIGINT AS planned_cost_cents,
    sum(spent)::BIGINT AS true_cost_cents,
    revenue_cents - true_cost_cents AS profit_cents,
    if(revenue_cents > 0, 100 * profit_cents / revenue_cents, NULL) AS true_margin_pct,
    sum(portions * co2e_hundredths)::BIGINT AS co2e_hundredths,
    sum(if(
        round_even((selling_price - true_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 < 60
            OR (selling_price = 0 AND true_cost > 0),
        portions, 0))::BIGINT AS low_portions,
    sum(if(high, portions, 0))::BIGINT AS high_portions
FROM booked_sales
GROUP BY venue_id, week_start
