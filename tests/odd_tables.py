"""Small edge-case tables. All values, including the corrupt ones, are synthetic.

The data is skewed: a third of the sales belong to the guest customer, and many are duplicates of
one row. It also covers keys that are empty, padded or differ only in case or Unicode normalization
form, amounts that sum to zero, and months and a whole year with no sales.
"""

from __future__ import annotations

import random

from tests.samples import (
    HEADER,
    files_to_records,
    format_csv_line,
    make_csv_sale,
    make_message,
    make_sale,
    make_typed_sale,
)

EMAILS = [
    "",
    " ",
    "ann@a.example",
    "Ann@a.example",
    " ann@a.example",
    "é@b.example",
    "z@c.example",
]
PRODUCTS = [
    "",
    "Ball",
    "ball ",
    "Bell",
    "Bal",
    "Café",
    "Café",
    "Ａ",
    "🐕",
    "🐈",
    'a,"b"\\',
]
STORES = ["", "Web", "web", "North", "Nörth"]
DATES = [
    "12/31/2019",
    "1/1/2020",
    "2/29/2020",
    "3/27/2020",
    "12/31/2020",
    "1/1/2021",
    "3/1/2023",
]
TIMES = [
    "2024-01-09 23:59:59.999999",
    "2024-01-10 00:00",
    "2024-01-10 00:30",
    "2024-03-31 01:30",
]
INVALID_OVERRIDES = [
    {"customer_email": None},
    {"id": "7a", "store_city": None},
    {"customer_age": "2147483647.5"},
    {"sale_total_price": "9999999999999999.995"},
    {"product_price": "1e3"},
    {"product_rating": ""},
    {"sale_date": "2/29/2023"},
]


def build_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all five tables, keyed by table name."""
    rng = random.Random(7)
    duplicate_values = _generate_sale_values(rng)
    zero_sum_keys = {
        "store_name": "Zero",
        "product_name": "Zero",
        "product_category": "Zero",
    }
    return {
        "shop_typed": [make_typed_sale(**_generate_sale_values(rng)) for _ in range(90)]
        + [make_typed_sale(**duplicate_values)] * 20,
        "shop_text": [make_sale(**_generate_sale_values(rng)) for _ in range(90)]
        + [make_sale(**duplicate_values)] * 20
        + [
            make_sale(
                **zero_sum_keys, sale_quantity=" +02.5 ", sale_total_price="1.005"
            ),
            make_sale(**zero_sum_keys, sale_quantity="-2.5", sale_total_price="-1.005"),
            make_sale(
                sale_date=" 01/05/2020 ",
                customer_postal_code="7",
                seller_postal_code="",
            ),
            make_sale(
                sale_date=" 01/05/2020 ",
                customer_postal_code="",
                seller_postal_code="7",
            ),
        ],
        "shop_feed": _generate_feed(rng),
        "csv_typed": files_to_records(_generate_typed_files(rng)),
        "csv_text": files_to_records(_generate_text_files(rng)),
    }


def _generate_sale_values(rng: random.Random) -> dict:
    quantity = rng.choice([-2, -1, 0, 1, 1, 2, 3])
    return {
        "id": rng.randint(1, 20),
        "customer_email": (
            "guest@shop.example" if rng.random() < 0.34 else rng.choice(EMAILS)
        ),
        "customer_first_name": rng.choice("ABCDEFGH"),
        "customer_last_name": rng.choice("ABCDEFGH"),
        "customer_age": rng.randint(20, 22),
        "customer_country": rng.choice(["Aland", "Borland", "borland"]),
        "customer_postal_code": rng.choice(["", "  ", " 100", "100", "200"]),
        "customer_pet_type": rng.choice(["cat", "dog"]),
        "customer_pet_name": rng.choice(["", "Rex", "Tom"]),
        "seller_email": rng.choice(["", "a@staff.example", "b@staff.example"]),
        "product_name": rng.choice(PRODUCTS),
        "product_category": rng.choices(["", "Food", "Toys"], [1, 2, 40])[0],
        "product_price": rng.choice(["0.01", "2.50", "2.50", "19.99"]),
        "product_description": rng.choice(["", 'two\nlines, "quoted"', "long " * 4000]),
        "product_rating": rng.choice(["1.00", "3.33", "5.00"]),
        "product_reviews": rng.choice([0, 3, 5_000_000_000]),
        "sale_date": rng.choice(DATES),
        "sale_quantity": quantity,
        "sale_total_price": f"{quantity * rng.choice([1, 250, 1999]) / 100:.2f}",
        "store_name": "Web" if rng.random() < 0.5 else rng.choice(STORES),
        "store_city": rng.choices(["", "Ash", "Elm"], [1, 3, 30])[0],
        "store_state": rng.choice(["", " ", "TX "]),
        "store_country": rng.choices(["", "Aland", "Borland"], [1, 3, 30])[0],
        "supplier_name": rng.choices(["", "Acme", "Acne", "Zed"], [1, 3, 10, 30])[0],
        "supplier_country": rng.choice(["Aland", "Borland", "Corland"]),
    }


def _generate_feed(rng: random.Random) -> list[dict]:
    valid_overrides = [
        {"customer_email": "new@d.example"},
        {"customer_email": "Aaa@d.example", "customer_postal_code": None},
        {"product_name": "New", "supplier_name": "New"},
        {
            "store_name": "New",
            "seller_email": "new@staff.example",
            "sale_date": "1/10/2024",
        },
        {"customer_age": "2147483647.4", "id": "-9223372036854775808"},
    ]
    messages = [
        make_message(
            10**10 + 3 * i,
            rng.choice(TIMES),
            **(_generate_sale_values(rng) | overrides),
        )
        for i, overrides in enumerate([{}] * 40 + valid_overrides + INVALID_OVERRIDES)
    ]
    messages += rng.sample(messages, 10) + [messages[0]] * 20
    rng.shuffle(messages)
    return messages


def _generate_typed_files(rng: random.Random) -> dict[str, list[str]]:
    def make_record(**overrides) -> str:
        fields = make_sale(**(_generate_sale_values(rng) | overrides)).values()
        return ",".join(
            "" if field is None else format_csv_line([field]) for field in fields
        )

    return {
        "good (1).csv": [HEADER, *(make_record() for _ in range(12))],
        "relabelled [2].csv": ["a,b", make_record(), make_record(store_state=None)],
        "_odd/name*%20.gz": [HEADER, make_record()],
        "header only.csv": [HEADER],
        "faulty.csv": [
            HEADER,
            make_record(),
            *(make_record(**overrides) for overrides in INVALID_OVERRIDES),
            make_record(id="1.0"),
        ],
        "ragged.csv": [HEADER, make_record() + ",extra", "1,2", ""],
        "misquoted.csv": [
            HEADER,
            make_csv_sale() + '"',
            '"open,' + make_csv_sale(),
            make_record(),
        ],
    }


def _generate_text_files(rng: random.Random) -> dict[str, list[str]]:
    rows = [make_sale(**_generate_sale_values(rng)) for _ in range(12)]
    reversed_columns = [name for name in reversed(rows[0]) if name != "store_state"] + [
        "till"
    ]
    return {
        "good (1).csv": [HEADER, *(format_csv_line(row.values()) for row in rows)],
        "again [1].csv": [
            HEADER,
            format_csv_line(rows[0].values()),
            format_csv_line(rows[0].values()),
        ],
        "backwards.csv": [
            format_csv_line(reversed_columns),
            format_csv_line(map(rows[1].get, reversed_columns)),
        ],
        "header only.csv": [HEADER],
        "doubled name.csv": [HEADER + ",id", make_csv_sale() + ",1"],
        "ragged.csv": [HEADER, make_csv_sale(), "1,2"],
        "misquoted.csv": [HEADER, make_csv_sale() + '"'],
    }
