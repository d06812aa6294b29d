"""Small synthetic tables covering edge cases: ties, nulls, blanks, duplicates and skewed keys."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platewise import schema
from tests.support import workbooks

SCHEMAS = {
    "dishes": schema.DISHES_SCHEMA,
    "menus": schema.MENUS_SCHEMA,
    "prices": schema.PRICES_SCHEMA,
    "price_lists": schema.PRICE_LISTS_SCHEMA,
    "carbon_factors": schema.CARBON_FACTORS_SCHEMA,
    "dish_sales": schema.DISH_SALES_SCHEMA,
    "dish_workbooks": schema.WORKBOOKS_SCHEMA,
    "price_workbooks": schema.WORKBOOKS_SCHEMA,
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

NAN = float("nan")
FACTORS = {
    "Beef Mince": 30.0,
    "Pasta": 1.1,
    "Pesto": 2.0,
    "Egg": 4.0,
    "Fig": 0.0,
    "Moss": -1.0,
    "味噌": 1.5,
    "Café": 15.0,
}
COMMON_INGREDIENTS = ["Beef Mince", "Pasta", "Egg"]
EDGE_CASE_INGREDIENTS = [
    *FACTORS,
    *(
        None,
        "",
        " ",
        "\tPasta\N{NO-BREAK SPACE}",
        "Pasta ",
        "pasta",
        "\N{ZERO WIDTH SPACE}Pasta",
        "Pasto",
        "Paste",
        "Pastas",
    ),
    *(
        "Beef  mince",
        "Bef Mince",
        "Bef Minc",
        "Eg",
        "E",
        "味",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "🌶Pesto",
        "Saffron",
    ),
    *("Stock", "Sauce", " Glaze", "Soup"),
]
DISH_NAMES = [
    None,
    "",
    " ",
    "Soup",
    "Soup",
    "Soup",
    "SOUP ",
    "Stock",
    " Sauce",
    "Glaze",
    "Pie | <b>&",
    "Hot\n🌶 Pot",
    "NA",
    "ｚ",
]
SELLING_PRICES = [
    None,
    NAN,
    0.0,
    -4.0,
    1.0,
    2.0,
    2.675,
    5.0,
    5.0,
    10.0,
    10.0,
    10.005,
    12.5,
    0.0000001,
]
QUANTITIES = [
    None,
    NAN,
    0.0,
    -50.0,
    0.1,
    1.0,
    100.0,
    100.0,
    100.0,
    100.0,
    150.0,
    200.0,
    200.0,
]
PORTIONS = [None, -3, 0, 1, 7, 10, 10]
OWN_COSTS = [None, None, None, None, NAN, 0.0, 0.01, 0.01, 0.02, 0.165, -0.01, 12.0]
LIST_PRICES = [
    None,
    NAN,
    0.0,
    -0.01,
    0.01,
    0.01,
    0.01,
    0.011,
    0.012,
    0.013,
    0.02,
    0.02,
    10.0,
    0.0001,
]

# Cover both sides of week, month and year boundaries, plus a time in New Zealand's DST gap.
TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 1, 5, 23, 59, 59),
    datetime(2025, 1, 6),
    *(datetime(2025, month, 28, 2, 30) for month in (2, 3, 5, 6, 9)),
]
SALE_WEEKS = [
    date(2024, 12, 30),
    date(2025, 1, 6),
    date(2025, 1, 8),
    date(2025, 1, 13),
    date(2025, 2, 3),
]
DELAYS = [timedelta(0), timedelta(seconds=1), timedelta(days=6), timedelta(days=200)]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    choice = random.Random(seed).choice

    def pick_ingredient():
        return choice(choice([COMMON_INGREDIENTS, EDGE_CASE_INGREDIENTS]))

    def make_dish(menu_id, row_no, name):
        ingredient_fields = [
            value
            for _ in range(4)
            for value in (pick_ingredient(), choice(QUANTITIES), choice(OWN_COSTS))
        ]
        return (menu_id, row_no, name, choice(SELLING_PRICES), *ingredient_fields)

    def make_timestamps():
        timestamp = choice(TIMESTAMPS)
        return timestamp, timestamp + choice(DELAYS)

    dishes = [make_dish(1, 3 * row, choice(DISH_NAMES)) for row in range(1, 200)]
    for menu_id in [-1, *range(2, 40), 2**40]:
        names = [choice(DISH_NAMES) for _ in range(choice([1, 2, 5, 12, 20]))] + choice(
            [[], [], [f"Special {menu_id}"]]
        )
        dishes += [
            make_dish(menu_id, row_no, name) for row_no, name in enumerate(names, 1)
        ]
    dishes += [
        (menu_id + 100, *rest) for menu_id, *rest in dishes if menu_id in (2, 3, 4)
    ]
    dishes += [(50, 1, *[None] * 14)]
    dishes = [(*row, "a\r\nb\x1c _x0041_ " if row[1] == 3 else None) for row in dishes]

    venue_ids = [1, 1, 1, 2, 3, 6, -4]
    menus = [
        (
            menu_id,
            choice(venue_ids),
            choice(["a.xlsx", "a.xlsx", "A.xlsx", "b.xlsx"]),
            choice([None, 99, *range(1, 12)]),
            *make_timestamps(),
        )
        for menu_id in [*range(1, 37), 60, 61, 102, 103, 104]
    ]
    prices = [
        (list_id, row_no, pick_ingredient(), choice(LIST_PRICES))
        for list_id in range(1, 41)
        for row_no in range(1, 150 if list_id == 1 else choice([2, 8, 15]))
    ]

    def make_sales():
        sale_keys = dict.fromkeys(
            (*choice([*dishes, (1, 2), (999, 1)])[:2], choice(SALE_WEEKS))
            for _ in range(1500)
        )
        rows = [
            (*key, timestamp, choice(PORTIONS))
            for key in sale_keys
            for timestamp in TIMESTAMPS[: choice([1, 2])]
        ]
        return rows + rows[::6]

    return {
        "dishes": dishes + dishes[::7] + [dishes[3]] * 250,
        "menus": menus,
        "prices": prices + prices[::5],
        "price_lists": [
            (list_id, choice(venue_ids), *make_timestamps())
            for list_id in [1, *range(3, 43)]
        ],
        "carbon_factors": list(FACTORS.items()),
        "dish_sales": make_sales(),
        "dish_workbooks": [
            (file_id, name, TIMESTAMPS[0], content)
            for file_id, (name, content) in workbooks.DISH_FILES.items()
        ],
        "price_workbooks": [
            (file_id, name, TIMESTAMPS[0], content)
            for file_id, (name, content) in workbooks.PRICE_FILES.items()
        ],
    }


def make_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with a DDL schema such as ``a BIGINT, b STRING``, padding short rows with nulls."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema_ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema_ddl: str, rows: list[tuple]):
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows), schema_ddl)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema_ddl in SCHEMAS.items():
        shuffled = random.Random(name).sample(
            rows_by_table.get(name, []), len(rows_by_table.get(name, []))
        )
        pq.write_table(
            make_arrow_table(schema_ddl, shuffled), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
