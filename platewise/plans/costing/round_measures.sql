-- uses: unique_dishes
SELECT menu_id, row_no, selling_price,
    printf('%.2f', selling_price)::DOUBLE AS exact_price,
    round_even(selling_price * 100, 0) / 100 AS scaled_price
FROM unique_dishes
