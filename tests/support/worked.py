"""Synthetic data for two venues, small enough to calculate every expected result by hand.

Venue 1 revises its lunch menu: upload 10 is followed by 11 and 12, which share a timestamp. Venue 2 has menu 20, and
menu 99 is unregistered. Every ingredient slot is 100 g, so a price of 0.01 gives 1 euro and a factor of 10 gives 1 kg CO2e.
"""

from datetime import date, datetime

JAN_6, JAN_13, JAN_20 = (datetime(2025, 1, day) for day in (6, 13, 20))
WEEK_1, WEEK_2, WEEK_3 = (date(2025, 1, day) for day in (6, 13, 20))
EMPTY_SLOT = (None, None, None)


def slot(ingredient, cost_per_g=None):
    return ingredient, 100.0, cost_per_g


TABLES = {
    "carbon_factors": [("Beef", 50.0), ("Pasta", 10.0), ("Egg", 20.0)],
    "price_lists": [
        (1, 1, JAN_6),
        (2, 1, JAN_13),
        (3, 1, JAN_13),
        (4, 1, JAN_20),
        (5, 2, JAN_20),
    ],
    "prices": [
        *[
            (1, 1, "Pasta", 0.5),
            (1, 2, "Pasta", 0.01),
            (1, 2, "Pasta", 0.01),
            (1, 3, "Egg", 0.02),
        ],
        *[(2, 1, "Pasta", 0.02), (2, 2, "Egg", 0.01), (2, 3, "Beef ", 0.09)],
        *[(3, 1, "Pasta", 0.02), (3, 2, "Egg", 0.3), (3, 3, "Egg", None)],
        *[(4, 1, "Pasta", 0.05), (4, 2, "Egg", 0.02)],
        *[(5, 1, "Egg", 0.07), (9, 1, "Egg", 0.08)],
    ],
    "menus": [
        (10, 1, "lunch", 1, JAN_6),
        (11, 1, "lunch", 1, JAN_20),
        (12, 1, "lunch", None, JAN_20),
        (13, 1, "bar", None, JAN_13),
        (20, 2, "lunch", None, JAN_13),
    ],
    "dishes": [
        (10, 1, "Penne", 10.0, *slot("Pasta")),
        (10, 1, "Penne", 10.0, *slot("Pasta")),
        (10, 2, "Steak", 10.0, *slot("Beef", 0.05)),
        (10, 3, "Penne", None, *slot(" Pasta")),
        (11, 1, "Steak", 10.0, *slot("Beef", 0.05)),
        (11, 2, "Penne", 12.0, *slot("Pasta")),
        (12, 2, "Steak", 10.0, *slot("Beef", 0.05)),
        (12, 4, "Penne", 10.0, *slot("Pasta", 0.01)),
        (12, 4, "Penne", 10.0, *slot("Pasta", 0.01)),
        (12, 6, "Noodles", 10.0, *slot("Pasta", 0.01)),
        (12, 7, None, float("nan")),
        (12, 8, "Roast", 4.0, *slot("Beef", 0.05)),
        (12, 9, "Tea", 2.0),
        (
            13,
            1,
            "Carbonara",
            6.0,
            *slot("Pasta"),
            *EMPTY_SLOT,
            *EMPTY_SLOT,
            *slot("Egg"),
        ),
        (20, 1, "Omelette", 5.0, *slot("Egg")),
        (99, 1, "Flan", 4.0, *slot("Egg")),
    ],
    "dish_sales": [
        *[
            (10, 1, WEEK_1, JAN_13, 100),
            (10, 1, WEEK_1, JAN_20, 10),
            (10, 1, WEEK_1, JAN_20, 10),
        ],
        *[
            (10, 2, WEEK_1, JAN_13, 2),
            (10, 3, WEEK_1, JAN_13, 5),
            (10, 7, WEEK_1, JAN_13, 1),
        ],
        *[
            (11, 2, WEEK_2, JAN_20, 20),
            (11, 1, WEEK_2, JAN_20, None),
            (99, 1, WEEK_2, JAN_20, -1),
        ],
    ],
}

# Two more venues, with unknown ingredients and stale costs. The egg price doubles monthly, and June has no price list.
DIRTY_TABLES = {
    "carbon_factors": TABLES["carbon_factors"],
    "price_lists": [
        *((month, 1, datetime(2025, month, 6)) for month in (1, 2, 3, 4, 5, 7)),
        (8, 2, JAN_13),
    ],
    "prices": [
        *((month, 1, "Egg", 0.005 * 2**month) for month in (1, 2, 3, 4, 5, 7)),
        *[(1, 2, "Pasta", 0.02), (8, 1, "Egg", 0.03)],
    ],
    "menus": [
        (1, 1, "lunch", 1, JAN_6),
        (2, 2, "lunch", None, JAN_6),
        (3, 2, "lunch", None, datetime(2025, 2, 3)),
    ],
    "dishes": [
        (1, 1, "Penne", 10.0, *slot("Pasta", 0.01), *slot("Egg", 0.02)),
        (1, 2, " penne", 8.0, *slot("Pasta", 0.021), *slot("Saffron")),
        (1, 3, "Flan", 5.0, *slot("Egg", 0.0), *slot("egg"), *slot("Saffron")),
        (
            1,
            4,
            "Ragu",
            8.0,
            *slot("Pasta"),
            *EMPTY_SLOT,
            *EMPTY_SLOT,
            *slot("Beef", 0.03),
        ),
        (2, 1, "Penne", 99.0, *slot(" ")),
        (3, 1, "PENNE", 8.0, *slot("Beef", 0.04)),
    ],
}
