"""End-to-end tests that check analyses on small tables against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import product

import pytest

from tallyhouse.domain.readings import METRICS
from tallyhouse.registry import discover_analyses
from tests.support import TABLE_SCHEMAS, assert_rows, at, write_tables

NOON = at("2024-11-05 12:00")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
QUARTER = timedelta(minutes=15)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_numbered_table(columns, rows):
    return table(columns, *[(row_id, *row) for row_id, row in enumerate(rows)])


CITIES = table(
    "city_id city_name province area", (1, "Ay", "P", "east"), (2, "Ay", "P", "east")
)
STAR_TABLES = {
    "region": table("r_regionkey r_name", (1, "ASIA")),
    "nation": table("n_nationkey n_regionkey", (5, 1)),
    "customer": make_numbered_table(
        "c_custkey c_nationkey c_mktsegment c_acctbal",
        [(5, "AUTO", 10.0), (5, None, -4.0), (9, "AUTO", math.nan)],
    ),
    "orders": table("o_orderkey o_custkey", (1, 0), (2, 2)),
    "part": table("p_partkey p_brand", (1, "B"), (2, None)),
    "lineitem": table(
        "l_orderkey l_partkey l_extendedprice l_discount",
        *[(1, 1, 100.0, 0.1)] * 2,
        *[(1, 2, math.inf, 0.0), (2, 1, 5.0, 0.0), (1, 7, 5.0, 0.0)],
    ),
}
WEATHER_TABLES = {
    "readings": table(
        "reading_id station_id wind pm25",
        *[(1, 7, 1.0, 10.0)] * 2,
        *[(2, 7, 2.0, 30.0), (3, 7, 3.0, 20.0), (4, 7, 6.0, -999.0)],
    )
}
EXPECTED_CORRELATIONS = {("wind", "wind"): (4, 1.0), ("pm25", "pm25"): (3, 1.0)}
EXPECTED_CORRELATIONS |= dict.fromkeys([("wind", "pm25"), ("pm25", "wind")], (3, 0.5))
# (station_id, city_id, day, n_hours, pm25). 19 hours is below the minimum daily coverage.
STATION_DAYS = [(1, 1, 0, 20, 100.0), (2, 1, 0, 24, 60.0), (1, 1, 1, 20, 75.0)]
STATION_DAYS += [(2, 1, 1, 19, 900.0), (3, 2, 0, 20, 10.0)]
BY_CHANNEL = [(0, "app", 1, 1, 50), (0, "web", 2, 1, -20), (2, None, 3, 1, 30)]

EXAMPLES = {
    "star_revenue": (STAR_TABLES, [("ASIA", "B", 2, 180.0), ("ASIA", None, 1, None)]),
    "subtotals_rollup": (
        STAR_TABLES,
        [
            (0, "ASIA", "AUTO", 1, 10.0),
            (0, "ASIA", None, 1, -4.0),
            (0, None, "AUTO", 1, None),
        ]
        + [
            (1, "ASIA", None, 2, 6.0),
            (1, None, None, 1, None),
            (2, None, None, 3, 6.0),
        ],
    ),
    "subtotals_cube": (
        {
            "cities": CITIES,
            "purchases": make_numbered_table(
                "purchase_id shopper_id city_id channel total_cents",
                [(1, 1, "app", 50), (1, 2, "web", -20), (None, 1, "web", None)],
            ),
        },
        [
            (grouping_id + grouping_offset, area, channel, None, *counts)
            for grouping_offset, area in [
                (0, "east"),
                (1, "east"),
                (4, None),
                (5, None),
            ]
            for grouping_id, channel, *counts in BY_CHANNEL
        ],
    ),
    "melt_metrics": (
        WEATHER_TABLES,
        [(7, "wind", 4, 0, 3.0, 1.0, 6.0), (7, "pm25", 3, 1, 20.0, 10.0, 30.0)]
        + [
            (7, metric, 0, 4, None, None, None)
            for metric in ("temp_c", "humidity", "pm10", "no2")
        ],
    ),
    "corr_matrix": (
        WEATHER_TABLES,
        [
            (*pair, *EXPECTED_CORRELATIONS.get(pair, (0, None)))
            for pair in product(METRICS, METRICS)
        ],
    ),
    "missing_value_patterns": (
        WEATHER_TABLES,
        [
            (["temp_c", "humidity", "pm10", "no2"], 3, 0.75),
            (["temp_c", "humidity", "pm25", "pm10", "no2"], 1, 0.25),
        ],
    ),
    "top_k_per_group": (
        {
            "purchases": table("purchase_id placed_ts", (1, NOON)),
            "products": table("product_id", *zip(range(6))),
            "purchase_lines": 2
            * make_numbered_table(
                "line_id purchase_id product_id amount_cents",
                [
                    *[(1, i, 10) for i in range(6)],
                    (1, 5, 5),
                    (1, 0, -1),
                    (2, 4, 99),
                    (1, 9, 99),
                ],
            ),
        },
        [(date(2024, 11, 1), None, n + 1, n or 5, 10 if n else 15) for n in range(5)],
    ),
    "quantile_bins": (
        {
            "purchases": make_numbered_table(
                "purchase_id total_cents", zip([None, -5, 7, 7, *range(8, 17)])
            )
        },
        [
            (1, 2, -5, 7, 2),
            (2, 2, 7, 8, 15),
            *[(n, 1, n + 6, n + 6, n + 6) for n in range(3, 11)],
        ],
    ),
    "duplicate_keys": (
        {
            "purchase_lines": table(
                "line_id purchase_id line_no",
                *[
                    (5, 1, 1),
                    (5, 1, 1),
                    (7, 1, None),
                    (6, 1, None),
                    (6, 1, None),
                    (8, 2, 1),
                ],
            )
        },
        [(1, 1, 2, 1, False, 5), (1, None, 3, 2, True, 6)],
    ),
    "latest_per_key": (
        {
            "activity": make_numbered_table(
                "event_id shopper_id product_id event_ts dwell_ms",
                [(1, 1, NOON, 5), (1, 1, NOON, None), (1, 1, None, 7), (1, 2, None, 8)]
                + [(None, 1, NOON, 9)],
            )
        },
        [(1, 1, 1, NOON, None, None), (1, 2, 3, None, None, 8)],
    ),
    "orphan_rows": (
        {
            "purchases": table("purchase_id shopper_id", (1, None), (2, 8)),
            "purchase_lines": table(
                "line_id purchase_id product_id", (5, 1, None), (6, 3, 9), (6, 3, 9)
            ),
        },
        [("line_without_purchase", 6, 3), ("line_without_product", 6, 9)]
        + [("purchase_without_shopper", 2, 8), ("purchase_without_line", 2, 2)],
    ),
    # The quartiles are Q1 = 11 and Q3 = 19.
    "iqr_outliers": (
        {
            "activity": make_numbered_table(
                "event_id dwell_ms", zip([-2, -1, 10, 14, 15, 15, 16, 20, 31, 32])
            )
        },
        [(0, None, -2, -1.0, 31.0), (9, None, 32, -1.0, 31.0)],
    ),
    # When the other n - 1 values are equal, the outlier's absolute z-score is (n - 1) / sqrt(n).
    "zscore_outliers": (
        {
            "readings": make_numbered_table(
                "reading_id station_id pm25",
                [(1, 2.0), *[(1, 50.0)] * 15, (1, -999.0), (2, 900.0), *[(2, 0.1)] * 8],
            )
        },
        [(0, 1, 2.0, -3.75)],
    ),
    "winsorized_totals": (
        {
            "purchases": make_numbered_table(
                "purchase_id total_cents", zip([0, 100, 10_100, None])
            )
        },
        [(0, None, 0, 2.0), (1, None, 100, 100.0), (2, None, 10_100, 9900.0)]
        + [(3, None, None, None)],
    ),
    # The three ratings left after deduplication have a mean of 3.
    "product_ratings": (
        {
            "products": table("product_id category", (1, "toys"), (2, "toys")),
            "reviews": make_numbered_table(
                "review_id product_id shopper_id posted_ts stars",
                [
                    (1, 1, NOON + DAY, 5),
                    (1, 1, NOON, 1),
                    (2, None, NOON, 2),
                    (2, None, NOON, 2),
                ],
            ),
        },
        [(1, "toys", 1, 5.0, 35 / 11), (2, "toys", 2, 2.0, 34 / 12)],
    ),
    "resample_fill": (
        {
            "cities": CITIES[:1],
            "purchases": make_numbered_table(
                "purchase_id city_id placed_ts total_cents",
                [(1, NOON, -5), (1, NOON, None), (9, NOON + 2 * DAY, 70)],
            ),
        },
        [
            (1, date(2024, 11, 5), 2, -5),
            (1, date(2024, 11, 6), 0, 0),
            (1, date(2024, 11, 7), 0, 0),
        ],
    ),
    "period_change": (
        {
            "purchases": table(
                "placed_ts total_cents", (at("2023-01-31"), 40), (at("2024-01-01"), 50)
            )
        },
        [(date(2023, 1, 1), 40, None, None, None, None)]
        + [(date(2023, 2, 1), 0, 40, None, -1.0, None)]
        + [(date(2023, month, 1), 0, 0, None, None, None) for month in range(3, 13)]
        + [(date(2024, 1, 1), 50, 0, 40, None, 0.25)],
    ),
    "unusual_sales_days": (
        {
            "purchases": make_numbered_table(
                "purchase_id placed_ts",
                [
                    (NOON + day * DAY,)
                    for day, n_purchases in enumerate([9] * 7 + [0, 36, 25] + [9] * 11)
                    for _ in range(n_purchases)
                ],
            )
        },
        [(date(2024, 11, 12), 0, 9.0, -6.0), (date(2024, 11, 13), 36, 9.0, 6.0)],
    ),
    "air_quality_report": (
        {
            "cities": CITIES,
            "readings": make_numbered_table(
                "reading_id station_id city_id measured_ts received_ts pm25",
                [
                    (
                        station,
                        city,
                        at("2024-11-01") + day * DAY + hour * HOUR,
                        NOON,
                        pm25,
                    )
                    for station, city, day, n_hours, pm25 in STATION_DAYS
                    for hour in range(n_hours)
                ],
            ),
        },
        [(1, "Ay", 2, 77.5, 80.0, 1, 1), (2, "Ay", 1, 10.0, 10.0, 0, 2)],
    ),
    "offer_price_study": (
        {
            "products": make_numbered_table(
                "product_id sku list_cents", [("K", 0), ("K", 1000), ("K", 5)]
            ),
            "offer_lines": make_numbered_table(
                "offer_line_id line_no raw_line",
                enumerate(
                    ["Cy,K,2024-11-01,1,", "Al,K,2024-11-02,¥9,", "Al,K,2024-11-01,1,"]
                    + ['"Bo, Ltd", K,2024-11-01,10.00,', "Di,K,2024-02-30,1,"],
                    start=1,
                ),
            ),
        },
        [(None, 2, 1, 1, 0.95)],
    ),
    "build_shopper_profiles": (
        {
            "shoppers": table("shopper_id tier", (1, "gold"), (2, None)),
            "purchases": table(
                "shopper_id placed_ts channel outcome total_cents",
                *[(1, NOON, "web", None, 30), (1, NOON - DAY, "app", "returned", -10)],
                (1, NOON + DAY, "web", "cancelled", 999),
            ),
            "activity": make_numbered_table(
                "event_id shopper_id event_ts", [(1, NOON), (1, NOON), (1, None)]
            ),
            "reviews": 2
            * make_numbered_table(
                "review_id shopper_id stars", [(1, 4), (1, 0), (9, 1)]
            ),
        },
        [
            (1, "gold", 2, 20, NOON, "app", 3, 1, 2, 4.0),
            (2, None, 0, 0, None, None, 0, 0, 0, None),
        ],
    ),
    "stream_sliding_counts": (
        {
            "activity": make_numbered_table(
                "event_id event_ts logged_ts event_kind",
                [(NOON, NOON, "error"), (NOON + 3 * QUARTER, NOON + 3 * QUARTER, None)]
                + [(NOON, NOON + QUARTER, "error")],
            )
        },
        [
            (NOON + n * QUARTER, NOON + n * QUARTER + HOUR, *counts)
            for n, counts in enumerate(
                [(1, 1, 1.0)] * 3 + [(2, 1, 0.5)] + [(1, 0, 0.0)] * 3, -3
            )
        ],
    ),
}


def compare(spark, name, folder):
    tables, expected = EXAMPLES[name]
    data_dir = write_tables(folder, **dict.fromkeys(TABLE_SCHEMAS, ()) | tables)
    assert_rows(discover_analyses()[name](spark.newSession(), data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    """Run the comparisons concurrently, since they mostly wait on small Spark jobs."""
    base_dir = tmp_path_factory.mktemp("worked")
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, name, base_dir / name)
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_analysis_matches_expected_result(comparisons, name):
    comparisons[name].result()
