SELECT menu_id, row_no, week_start, last(coalesce(portions, 0) ORDER BY reported_at) AS portions
FROM dish_sales
GROUP BY menu_id, row_no, week_start
