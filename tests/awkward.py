"""Generate small random tables of edge cases.

The data covers nulls, duplicates, ties, hot keys, gaps exactly at a threshold, timestamps in a DST
gap or before 1970, and non-finite numbers. All emails, phone numbers and malformed CSV and JSON
strings are synthetic.
"""

import math
import random
from datetime import datetime, timedelta

# DST starts in New York on 10 March 2024, when clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 9, 22)
MINUTE = timedelta(minutes=1)
JITTER = [timedelta(0)] * 6 + [timedelta(microseconds=1), timedelta(microseconds=-1)]

KINDS = ["view", "view", "click", "click", "purchase", "error", "View", "", None]
CHANNELS = ["app", "app", "web", "store", "phone", "Web", "é", "", None]
OUTCOMES = ["completed", "completed", "returned", "cancelled", "open", "Open ", None]
TIERS = ["basic", "gold", "Gold", None]
BRANDS = [
    "ash",
    " Ash ",
    "birch",
    "ÉLM",
    "élm",
    "fir tree",
    "\tfir",
    "𝒶",
    "ｚ",
    " ",
    "",
    None,
]
CATEGORIES = ["toys", "Toys", " toys", 'a,"b"', "", None]
PROPS = [
    *[
        '{"k":1}',
        ' { "k" : -7 } ',
        '{"a":{"k":5}}',
        '{"k":"3"}',
        '{"k":null}',
        '{"K":4}',
        "{}",
    ],
    *[
        '{"k":1.0}',
        '{"k":1e2}',
        '{"k":2147483647}',
        '{"k":2147483648}',
        '{"k":1,"k":2}',
    ],
    *[
        '{"k":1,"k":"x"}',
        '{"k":1} x',
        '{"k":1}]',
        '{"k":1},{"k":2}',
        '[{"k":1}]',
        '{"k":',
        "null",
    ],
    *["{'k':1}", "7", "", None],
]
WORDS = [
    "good",
    "GOOD",
    "bad",
    "café",
    "café",
    "漢字",
    "it's",
    "a1b",
    "🙂",
    "x-y",
    "\n",
]
CSV_FIELDS = [
    [
        "Ada",
        "Ada",
        " Ada ",
        '"Bo, Ltd"',
        '"Cy ""Direct"""',
        "小店",
        '""',
        "",
        'a"b',
        '"open',
        ' "x"',
    ],
    ["K-1", "K-2", "K-3 ", '"K-4"', "K-5", "K-6", "K-7", "k-1", "K-99", " "],
    [
        *["2024-11-05"] * 3,
        '" 2024-02-29"',
        "1500-03-01",
        "2023-02-29",
        "2024-1-5",
        "2024/1/5",
        "",
    ],
    [
        "12",
        "12.5",
        "¥0.07",
        " 999999999.99",
        "3.5",
        "1234567890",
        "1.234",
        "-3",
        '"1,5"',
        "5.",
        "",
    ],
    ["", "fine", '"a, b"', '"back\\"', '"""quoted"""', "\ttab", '"x"y', "long " * 3000],
]
MEASURES = [
    0.1,
    0.1,
    75.0,
    75.5,
    -0.0,
    900.0,
    -999.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]


def generate_edge_case_rows(seed: int, scale: float = 1.0) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name. `scale` multiplies the row counts."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(n: int) -> list[int]:
        return rng.sample(range(-2, n), max(1, round(n * scale * 0.9)))

    def sample_foreign_key(n: int) -> int | None:
        return choice([1, 1, None, 999, *[rng.randrange(-2, n) for _ in range(4)]])

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_event(event_id: int) -> dict:
        later_ts = START + timedelta(days=choice([6, 7, 30]))
        base_ts = choice([START] * 12 + [later_ts, datetime(1969, 12, 31, 20)])
        event_ts = (
            base_ts
            + 10 * MINUTE * choice([rng.randrange(45), rng.randrange(200)])
            + choice(JITTER)
        )
        delay = MINUTE * choice([0, 0, 1, 3, 9, 10, 10, 11, 3000, -1, -5000]) + choice(
            JITTER
        )
        return {
            "event_id": event_id,
            "shopper_id": sample_foreign_key(12),
            "event_ts": choice([event_ts] * 15 + [None]),
            "logged_ts": event_ts + delay,
            "event_kind": choice(KINDS),
            "product_id": sample_foreign_key(3),
            "dwell_ms": choice(
                [None, 0, -1, 5, 5, 2**31 - 1, *rng.sample(range(300), 9)]
            ),
            "props": choice(PROPS),
        }

    def make_purchase(purchase_id: int) -> dict:
        day_offset = choice([rng.randrange(-420, 300), -68, -69, 0, 1, 206])
        placed_ts = datetime(2024, 3, 9) + timedelta(
            days=day_offset, minutes=choice([0, 150, 1439])
        )
        return {
            "purchase_id": purchase_id,
            "shopper_id": sample_foreign_key(40),
            "city_id": sample_foreign_key(5),
            "placed_ts": placed_ts,
            "channel": choice(CHANNELS),
            "payment": choice(
                ["card", "card", "cash", "Cash", f"rare {purchase_id % 17}", None]
            ),
            "outcome": choice(OUTCOMES),
            "total_cents": choice(
                [None, 0, -50, 100, 100, 10**12, *rng.sample(range(900), 3)]
            ),
            "distance_km": choice([None, -1, 0, 5, 5, rng.randrange(500)]),
            "delivered_ts": choice(
                [None, *[placed_ts + timedelta(hours=h) for h in (-1, 0, 5, 5, 40)]]
            ),
        }

    def make_purchase_line(line_id: int) -> dict:
        return {
            "line_id": line_id,
            "purchase_id": sample_foreign_key(150) or 0,
            "line_no": choice([None, 1, 2, 3]),
            "product_id": choice([sample_foreign_key(30), rng.randrange(30)]),
            "quantity": choice([None, -1, 0, 1, 1, 2, 7]),
            "unit_cents": choice([None, 0, 100, 110, 250]),
            "discount_pct": choice([None, -5, 0, 0, 10, 100, 101]),
            "amount_cents": choice(
                [None, -100, 0, 100, 100, 1900, 100 * rng.randrange(19)]
            ),
            "shipped_on": choice(
                [None, (START + timedelta(days=rng.randrange(-2, 3))).date()]
            ),
        }

    def make_shopper(shopper_id: int) -> dict:
        email = f"m{rng.randrange(25)}@shop.example"
        number = rng.randrange(1, 25)
        return {
            "shopper_id": shopper_id,
            "email": choice([email, f" {email.upper()} ", str(number), "", " ", None]),
            "phone": choice(
                [f"({number})", f"+{number}", f"0{number}", "000-0000", "n/a", None]
            ),
            "city_id": sample_foreign_key(5),
            "income": choice([None, None, 100, 10**10, rng.randrange(5000)]),
            "tier": choice(TIERS),
            "test_arm": choice(["A", "B", "a", None]),
            "balance_cents": choice([None, -1, 0, 7]),
            "signup_ts": START,
        }

    def make_shopper_edit(edit_id: int) -> dict:
        edited_ts = START + 60 * MINUTE * rng.randrange(8)
        return {
            "edit_id": edit_id,
            "shopper_id": sample_foreign_key(50) or 0,
            "edited_ts": edited_ts,
            "arrived_ts": edited_ts + 60 * MINUTE * choice([0, 0, 1, 100]),
            "is_delete": choice([True, False, False]),
            "city_id": sample_foreign_key(5),
            "tier": choice(TIERS),
            "balance_cents": choice([None, edit_id]),
        }

    def make_product(product_id: int) -> dict:
        dimensions = ("length_mm", "width_mm", "height_mm")
        return {
            "product_id": product_id,
            "sku": f"K-{rng.randrange(8)}",
            "brand": choice(BRANDS),
            "category": choice(CATEGORIES),
            "list_cents": choice([None, 0, 350, 1200, 1250]),
            "tags": choice(
                [None, [], rng.choices(BRANDS, k=2), rng.choices(BRANDS, k=6)]
            ),
            "carton": choice(
                [None, *[{d: choice([None, 0, 9, 40, 2**30]) for d in dimensions}] * 3]
            ),
        }

    def make_review(review_id: int) -> dict:
        text = " ".join(rng.choices(WORDS, k=rng.randrange(12)))
        return {
            "review_id": review_id,
            "shopper_id": sample_foreign_key(40),
            "product_id": sample_foreign_key(30) or 0,
            "posted_ts": choice([START, START, datetime(2024, 10, 1)]),
            "stars": choice([None, 0, 1, 2, 3, 4, 5, 6]),
            "review_text": choice([text, text, text, None]),
        }

    def make_offer_line(index: int) -> dict:
        fields = [choice(choice([values[:5], values])) for values in CSV_FIELDS]
        return {
            "offer_line_id": 1000 - index,
            "file_name": f"offers {index % 3}.csv",
            "line_no": index // 3 + 1,
            "raw_line": ",".join(
                choice([fields] * 9 + [[], fields[:4], [*fields, ""]])
            ),
        }

    def make_reading(reading_id: int) -> dict:
        station_id = choice([1, 1, 1, 2, 2, 3, rng.randrange(4, 60)])
        measured_ts = START + MINUTE * (60 * rng.randrange(30) + choice([0, 0, 30, 59]))
        measured_ts += (
            timedelta(days=choice([0, 9, 20])) if station_id == 3 else timedelta(0)
        )

        def sample_measurement() -> float | None:
            return (
                choice(MEASURES) if rng.random() < 0.2 else round(rng.gauss(80, 9), 1)
            )

        return {
            "reading_id": reading_id,
            "station_id": station_id,
            "city_id": station_id if station_id < 3 else sample_foreign_key(5),
            "measured_ts": measured_ts,
            "received_ts": START + timedelta(days=choice([0, 1, 2, 3, 25])),
            **{
                name: sample_measurement()
                for name in ("temp_c", "humidity", "wind", "pm25", "pm10", "no2")
            },
        }

    def make_city(city_id: int) -> dict:
        names = {
            "city_name": choice(["Ay", "Bee"]),
            "province": choice("PQ"),
            "area": choice("EW"),
        }
        return {"city_id": city_id, **names}

    def make_lineitem(_: int) -> dict:
        return {
            "l_orderkey": sample_foreign_key(20) or 0,
            "l_partkey": sample_foreign_key(10),
            "l_extendedprice": choice(MEASURES),
            "l_discount": choice([0.0, 0.05, *MEASURES[-4:]]),
        }

    return {
        "activity": add_duplicates([make_event(i) for i in sample_ids(900)]),
        "purchases": [make_purchase(i) for i in sample_ids(150)],
        "purchase_lines": add_duplicates(
            [make_purchase_line(i) for i in sample_ids(500)]
        ),
        "shoppers": [make_shopper(i) for i in sample_ids(40)],
        "shopper_edits": add_duplicates([make_shopper_edit(i) for i in sample_ids(90)]),
        "products": [make_product(i) for i in sample_ids(30)],
        "reviews": add_duplicates([make_review(i) for i in sample_ids(120)]),
        "offer_lines": [make_offer_line(i) for i in sample_ids(300)],
        "readings": add_duplicates([make_reading(i) for i in sample_ids(450)]),
        "cities": [make_city(i) for i in range(5)],
        "region": [{"r_regionkey": i, "r_name": f"region {i}"} for i in range(2)],
        "nation": [{"n_nationkey": i, "n_regionkey": i % 2} for i in range(4)],
        "customer": [
            {
                "c_custkey": i,
                "c_nationkey": sample_foreign_key(4),
                "c_acctbal": choice(MEASURES),
                "c_mktsegment": choice(TIERS),
            }
            for i in sample_ids(15)
        ],
        "orders": [
            {"o_orderkey": i, "o_custkey": sample_foreign_key(15)}
            for i in sample_ids(20)
        ],
        "part": [{"p_partkey": i, "p_brand": choice(BRANDS)} for i in sample_ids(10)],
        "lineitem": add_duplicates([make_lineitem(i) for i in sample_ids(200)]),
    }
