"""Tests for the skyline (Pareto frontier) operator against brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.skyline import skyline
from tallyhouse.plans.content import unbeaten_products
from tests.support import assert_rows, write_tables


def brute_force_skyline(rows, n_criteria):
    def dominates(left, right):
        a = left[1 : 1 + n_criteria]
        b = right[1 : 1 + n_criteria]
        return left[0] == right[0] and a != b and all(x <= y for x, y in zip(a, b))

    return [row for row in rows if not any(dominates(other, row) for other in rows)]


@pytest.mark.parametrize(("n_criteria", "broadcast_limit"), [(3, 10**6), (2, 0)])
def test_handles_ties_duplicates_and_mostly_non_dominated_group(
    frame, fine_slices, monkeypatch, n_criteria, broadcast_limit
):
    monkeypatch.setattr("tallyhouse.operators.skyline.GRID_CUTS", 7)
    monkeypatch.setattr(
        "tallyhouse.operators.joins.MAX_BROADCAST_BYTES", broadcast_limit
    )
    rng = random.Random(0)
    rows = [(rng.choice(["a", None]), *rng.choices(range(8), k=3)) for _ in range(300)]
    tradeoff_points = [rng.choices(range(30), k=2) for _ in range(400)]
    rows += [("b", x, y, rng.randrange(2) - x - y) for x, y in tradeoff_points]
    # These values would all be equal if cast to double.
    rows += [("c", *(2**60 + n for n in rng.choices(range(4), k=3))) for _ in range(20)]
    df = frame([*rows, ("a", None, -1, -1)], "group string, x long, point long, z long")
    result = skyline(df, ["group"], list(map(F.col, df.columns[1 : 1 + n_criteria])))
    assert_rows(result, brute_force_skyline(rows, n_criteria))


def test_keeps_products_tied_on_all_criteria(spark, tmp_path):
    # Each tuple is (price, carton height, review ratings).
    offers = [
        (500, 10, [4, 5]),
        (500, 10, [5, 4, 4, 5]),
        (500, 10, [4]),
        (400, 20, [1]),
    ]
    offers += [
        (0, 1, [5]),
        (1, None, [5]),
        (1, 1, [0]),
        (501, 10, [5, 4]),
        (900, 30, [5, 6]),
    ]
    products = [
        {"product_id": i, "list_cents": price}
        | {"carton": {"length_mm": 100, "width_mm": 100, "height_mm": height}}
        for i, (price, height, _) in enumerate(offers)
    ]
    ratings = [
        (product, stars) for product, offer in enumerate(offers) for stars in offer[2]
    ]
    reviews = [
        {"review_id": i, "product_id": p, "stars": n}
        for i, (p, n) in enumerate(ratings)
    ]
    data_dir = write_tables(tmp_path, products=products, reviews=reviews + reviews[:1])
    expected = [(0, 500, 2, 4.5, 0.1), (1, 500, 4, 4.5, 0.1), (3, 400, 1, 1.0, 0.2)]
    result = unbeaten_products(spark, data_dir).drop("category")
    assert_rows(result, [*expected, (8, 900, 1, 5.0, 0.3)])
