SELECT DISTINCT dish_name, lower(trim(regexp_replace(dish_name, '[' || $white_space || ']+', ' ', 'g'))) AS name_key
FROM dishes
WHERE name_key <> ''
