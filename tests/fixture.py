"""A small dirty retail data set, built in the tests.

Seven order lines: a two-line order, an impossible date, unknown store,
product, customer and currency codes. Five customers aged 17, 18, 30, 100 and
unknown on 2021-01-01 (customer 1 buys nothing). Products share a name, carry
thousands separators, a quoted name, a zero price and a cost that is a word.
Two rate rows per currency: the summed rate is 2 for USD and 1.25 for EUR.
All names, places and figures are made up.
"""

from __future__ import annotations

import datetime as dt

from emporium.sources.raw import RAW_SCHEMAS, RetailTables

AS_OF = dt.date(2021, 1, 1)

ORDER_LINES = [
    (100, 1, "12/31/2019", None, 2, 1, 10, 2, "USD", "sales_2019_12.csv"),
    (100, 2, "12/31/2019", None, 2, 1, 11, 1, "USD", "sales_2019_12.csv"),
    (101, 1, "1/1/2020", "1/5/2020", 2, 0, 12, 3, "EUR", "sales_2020_01.csv"),
    (102, 1, "1/2/2020", None, 3, 2, 10, 4, "EUR", "sales_2020_01.csv"),
    (103, 1, "1/1/2020", "soon", 4, 9, 99, 5, "USD", "sales_2020_01.csv"),
    (104, 1, "2/30/2020", None, 5, 1, 12, 1, "USD", "sales_2020_02.csv"),
    (105, 1, "1/1/2020", None, 9, 1, 11, 2, "XXX", "sales_2020_02.csv"),
]

SHOPPERS = [
    (1, "Female", "Zoë Adler", "Köln", "NW", "Nordrhein-Westfalen", "50667", "Germany", "Europe", "1/2/2003"),
    (2, "Male", "Ben Ortiz", "Austin", "TX", "Texas", "73301", "United States", "North America", "1/1/2003"),
    (3, "Female", "Chloé Marin", "Napoli", "NA", "Campania", "80100", "Italy", "Europe", "1/1/1991"),
    (4, "Male", "Dev Rao", "Boston", "MA", "Massachusetts", "02108", "United States", "North America", "1/1/1921"),
    (5, "Female", "Eve Lund", "Dallas", "TX", "Texas", "75201", "United States", "North America", "unknown"),
]

GOODS = [
    (10, "Speaker", "Acme", "Black", "$6.00 ", "$12.00 ", 101, "Speakers", 1, "Audio"),
    (11, "Speaker", "Acme", "White", "$9.00 ", "$12.00 ", 101, "Speakers", 1, "Audio"),
    (12, "TV", "Borealis", "Silver", "$300.00 ", "$1,200.00 ", 201, "Televisions", 2, "Video"),
    (13, 'Mount 55", wall', "Borealis", "Red", "$1.5", "$0.00", 202, "Mounts", 2, "Video"),
    (14, "Cable", "Acme", "Black", "tbd", "$5.00", 102, "Cables", 1, "Audio"),
]

SHOPS = [
    (0, "Online", "Online", None, "1/1/2010"),
    (1, "United States", "Texas", 1000.0, "6/1/2010"),
    (2, "Germany", "Berlin", 500.0, "3/4/2015"),
]

FX_RATES = [
    ("12/31/2019", "USD", 1.0),
    ("1/1/2020", "USD", 1.0),
    ("12/31/2019", "EUR", 0.75),
    ("1/1/2020", "EUR", 0.5),
]


def fixture_tables(spark, **overrides) -> RetailTables:
    rows = {
        "order_lines": ORDER_LINES,
        "shoppers": SHOPPERS,
        "goods": GOODS,
        "shops": SHOPS,
        "fx_rates": FX_RATES,
        "bus_lines": [],
    }
    rows.update(overrides)
    return RetailTables({name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()})


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
