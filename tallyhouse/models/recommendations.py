"""Product recommendations based on latent preference groups.

The model is a mixture of multinomials fitted by expectation maximisation (EM): each shopper belongs
to one of a few latent groups, each with its own distribution over products. A shopper is
recommended their group's top-ranked products. This top-k is exact and, unlike matrix factorisation,
does not require scoring every shopper-product pair.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain.shop import is_rated
from tallyhouse.functions.numeric import hashed_uniform, sum_or_zero
from tallyhouse.models.training import TRAINING_END, has_settled
from tallyhouse.operators.joins import join_group_values, broadcast_if_small
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    next_value,
    running_count,
)
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import (
    cached,
    checkpointed,
    checkpointed_with_totals,
    resolve_output_dir,
)

INPUT_TABLES = ("purchases", "purchase_lines", "reviews", "products")
# EM stops when an iteration improves the log-likelihood per unit of weight by less than this.
TOLERANCE = 0.002
# Each group's product weights are smoothed with this share of an average group's, plus a constant.
# Without smoothing, a rare product would lock its only buyer into their initial group.
SMOOTHING_SHARE = 0.3
SMOOTHING_COUNT = 1.0
# Fallback group for cold-start shoppers. It ranks products by overall popularity.
GLOBAL_GROUP = 0
# Bounds memory per task. In a larger block, more preferences share each row of the model.
LIKINGS_PER_BLOCK = 2**23
# Every iteration sends much of the model to each block, so create at most this many blocks just to
# use idle cores.
MIN_BLOCKS = 4
SHARDS_PER_BLOCK = 4

# One preference in a tile. Shopper indices are local to the block, product indices to the tile.
_PREFERENCE_DTYPE = np.dtype(
    [("shopper", np.int32), ("product", np.int32), ("weight", np.float64)]
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PreferenceModel:
    """A fitted mixture model of shopper preferences.

    `affinities` has a `score` per `taste_group` and `product_id`: the product's share of the
    group's total preference weight. `members` maps each `shopper_id` to a `taste_group`.
    """

    affinities: DataFrame
    members: DataFrame


def build_shopper_preferences(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per shopper and catalogue product that they have ordered or reviewed.

    The preference score `liking` is 1 for a product that was bought and kept, and 0 for one that
    was only cancelled, returned or refunded. A rating overrides this, from 0 for one star to 2 for
    five.
    """
    is_reversed = F.col("outcome").isin("cancelled", "returned") | (
        F.col("quantity") <= 0
    )
    ordered_items = purchase_lines.join(purchases, "purchase_id").select(
        "shopper_id",
        "product_id",
        F.when(is_reversed, 0.0).otherwise(1.0).alias("kept"),
    )
    ratings = reviews.select(
        "shopper_id", "product_id", F.when(is_rated(), F.col("stars")).alias("stars")
    )
    preference = F.coalesce((F.max("stars") - 1) / 2, F.max("kept"), F.lit(0.0))
    return (
        ordered_items.unionByName(ratings, allowMissingColumns=True)
        .filter(F.isnotnull("shopper_id"))
        .groupBy("shopper_id", "product_id")
        .agg(preference.alias("liking"))
        .join(products, "product_id", "left_semi")
    )


def fit_preference_model(
    likings: DataFrame, n_groups: int = 8, saturation: float = 60.0, seed: int = 0
) -> PreferenceModel:
    """Fit the mixture with EM from a random initialisation until the log-likelihood converges.

    `likings` must have at most one row per shopper and product. A shopper whose preferences sum to
    t gets a total weight of t / (1 + t / `saturation`), so a shared account cannot dominate a group.

    Shoppers are hash-partitioned into blocks and products into shards (the `shelf` column). The
    preferences of each block-shard pair are serialised once into a tile. Tiles stay cached in their
    partitions; each iteration shuffles only one row of per-product values per tile each way.
    """
    groups = [f"group_{group_no}" for group_no in range(1, n_groups + 1)]
    positives = likings.filter(F.col("liking") > 0)
    n_cores = likings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        min(n_cores, MIN_BLOCKS), math.ceil(positives.count() / LIKINGS_PER_BLOCK)
    )
    n_shards = SHARDS_PER_BLOCK * n_blocks
    shopper_type, product_type = (
        dict(likings.dtypes)[key] for key in ("shopper_id", "product_id")
    )
    tile_fields = f"block int, shelf int, product_ids array<{product_type}>"
    tiles_schema = f"{tile_fields}, likings binary, shopper_ids array<{shopper_type}>"
    sums_schema = f"{tile_fields}, sums binary, fit double"
    ratios_schema = "own_block int, own_shelf int, ratios binary, fit double"
    members_schema = f"shopper_id {shopper_type}, taste_group int"
    scores_schema = f"product_id {product_type}, taste_group int, score double"
    tiles = (
        positives.select("shopper_id", "product_id", F.col("liking").cast("double"))
        .withColumn("block", F.pmod(F.hash("shopper_id"), n_blocks))
        .repartitionById(n_blocks, "block")
        .withColumn("shelf", F.pmod(F.hash("product_id"), n_shards))
        .groupBy("block")
        .applyInArrow(lambda block: _split_into_tiles(block, saturation), tiles_schema)
        .repartitionById(n_blocks, "block")
    )
    random_weights = {
        group: -F.log(hashed_uniform(F.lit(f"{seed} {group}"), "shopper_id"))
        for group in groups
    }
    indexed_ids = F.posexplode("shopper_ids").alias("shopper", "shopper_id")
    initial_weights = tiles.select(
        F.col("block").alias("own_block"), indexed_ids
    ).withColumns(random_weights)
    with cached(tiles):
        # Materialise the cache first, as Spark only knows its partitioning once it is populated.
        tiles.count()
        partial_sums = _apply_per_block(
            tiles, initial_weights, groups, _ShopperBlock.first_sums, sums_schema
        )
        history = []
        while not has_settled(history, TOLERANCE):
            shards, totals, log_likelihood = _product_shares(partial_sums, groups)
            # Coalesce because even an empty partition costs a Python worker call.
            shards = shards.coalesce(n_shards)
            ratios = _apply_per_shard(
                shards, totals, _compute_share_ratios, ratios_schema
            )
            model = ratios.repartitionById(n_blocks, "own_block")
            partial_sums = _apply_per_block(
                tiles, model, totals[1:], _ShopperBlock.next_sums, sums_schema
            )
            history.append(log_likelihood)
        members = _apply_per_block(
            tiles, model, totals[1:], _ShopperBlock.members, members_schema
        )
        scores = _apply_per_shard(shards, totals, _compute_affinities, scores_schema)
        return PreferenceModel(checkpointed(scores), checkpointed(members))


def _split_into_tiles(block: pa.Table, saturation: float) -> pa.Table:
    """Pack a block's preferences into one row per shard. The first row holds all shopper IDs."""
    # Model rows carry no product IDs, so a recomputed tile must have the same deterministic order.
    block = block.sort_by(
        [(key, "ascending") for key in ("shelf", "product_id", "shopper_id")]
    )
    shopper_ids = pc.unique(block["shopper_id"])
    shopper_idx = pc.index_in(block["shopper_id"], shopper_ids).to_numpy()
    preference = block["liking"].to_numpy()
    weight = preference / (
        1 + np.bincount(shopper_idx, preference)[shopper_idx] / saturation
    )
    _, shard_starts = np.unique(block["shelf"].to_numpy(), return_index=True)
    tiles = []
    for rows in map(slice, shard_starts, [*shard_starts[1:], len(block)]):
        product_ids = pc.unique(block["product_id"][rows])
        product_idx = pc.index_in(block["product_id"][rows], product_ids).to_numpy()
        records = np.rec.fromarrays(
            [shopper_idx[rows], product_idx, weight[rows]], dtype=_PREFERENCE_DTYPE
        )
        tile = {
            "block": block["block"][rows][:1],
            "shelf": block["shelf"][rows][:1],
            "product_ids": _to_single_row_list(product_ids),
            "likings": [records.tobytes()],
            "shopper_ids": _to_single_row_list(
                shopper_ids[:0] if tiles else shopper_ids
            ),
        }
        tiles.append(pa.table(tile))
    return pa.concat_tables(tiles)


def _product_shares(
    shared_out: DataFrame, groups: list[str]
) -> tuple[DataFrame, np.ndarray, float]:
    """Aggregate the per-tile partial sums in `shared_out` by shard (the M-step).

    Returns one row per shard with its overall and per-group product weights, the totals that
    normalise these into shares, and the preceding E-step's log-likelihood per unit of weight.
    """
    schema = f"""shelf int, product_ids {dict(shared_out.dtypes)["product_ids"]}, sums binary,
        blocks array<int>, places array<binary>, totals array<double>, fit double"""
    shards = shared_out.groupBy("shelf").applyInArrow(
        lambda tiles: _aggregate_shard(tiles, groups), schema
    )
    totals = [F.sum(F.col("totals")[group_no]) for group_no in range(len(groups) + 1)]
    shards, (log_likelihood, *totals) = checkpointed_with_totals(
        shards, sum_or_zero("fit"), *totals
    )
    totals = [total or 1.0 for total in totals]
    return shards, np.array(totals), log_likelihood / totals[0]


def _aggregate_shard(tiles: pa.Table, groups: list[str]) -> pa.Table:
    """Merge and smooth a shard's partial sums, storing each block's product indices in `places`."""
    tiles = tiles.sort_by("block")
    flattened_ids = pc.list_flatten(tiles["product_ids"])
    product_ids = pc.unique(flattened_ids)
    product_idx = pc.index_in(flattened_ids, product_ids).to_numpy()
    partial_sums = np.hstack(
        [_unpack(cell).reshape(len(groups), -1) for cell in tiles["sums"]]
    )
    global_sums, *group_sums = (np.bincount(product_idx, row) for row in partial_sums)
    sums = np.array([global_sums, *group_sums, global_sums - sum(group_sums)])
    sums[1:] += global_sums * (SMOOTHING_SHARE / len(groups)) + SMOOTHING_COUNT
    end_offsets = np.cumsum(pc.list_value_length(tiles["product_ids"]).to_numpy())
    shard = {
        "shelf": tiles["shelf"][:1],
        "product_ids": _to_single_row_list(product_ids),
        "sums": [_pack(sums)],
        "blocks": _to_single_row_list(tiles["block"].combine_chunks()),
        "places": [
            [_pack(indices) for indices in np.split(product_idx, end_offsets[:-1])]
        ],
        "totals": [sums.sum(axis=1)],
        "fit": [tiles["fit"].to_numpy().sum()],
    }
    return pa.table(shard)


def _apply_per_shard(
    shards: DataFrame,
    totals: np.ndarray,
    step: Callable[[pa.StructScalar, np.ndarray], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `step` to each shard and its product shares (a global row, then one row per group)."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                shares = (
                    _unpack(shard["sums"]).reshape(len(totals), -1) / totals[:, None]
                )
                yield from map(pa.record_batch, step(shard, shares))

    return shards.mapInArrow(process_batches, schema)


def _compute_share_ratios(shelf: pa.StructScalar, shares: np.ndarray) -> Iterator[dict]:
    """Yield each block's per-group product shares, relative to those of the last group.

    Membership probabilities depend on the shares only through these ratios. The log-likelihood term
    that the ratios omit is split evenly across the blocks in the `fit` column.
    """
    ratios = shares[1:-1] / shares[-1]
    global_sums = _unpack(shelf["sums"])[: shares.shape[1]]
    log_likelihood_offset = np.sum(global_sums * np.log(shares[-1]))
    for block, packed_indices in zip(shelf["blocks"].as_py(), shelf["places"].values):
        yield {
            "own_block": pa.array([block], pa.int32()),
            "own_shelf": pa.repeat(shelf["shelf"], 1),
            "ratios": [_pack(ratios[:, _unpack(packed_indices, np.int32)])],
            "fit": [log_likelihood_offset / len(shelf["blocks"])],
        }


def _compute_affinities(shelf: pa.StructScalar, shares: np.ndarray) -> Iterator[dict]:
    """Yield each group's affinity scores for the products in a shard."""
    for group_no, scores in enumerate(shares):
        group_ids = np.full(len(scores), group_no, np.int32)
        yield {
            "product_id": shelf["product_ids"].values,
            "taste_group": group_ids,
            "score": scores,
        }


def _apply_per_block(
    tiles: DataFrame,
    block_params: DataFrame,
    groups: list[str] | np.ndarray,
    step: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `step` to each block, its cogrouped `block_params` and the group names or sizes."""
    cogrouped = tiles.groupBy("block").cogroup(block_params.groupBy("own_block"))
    return cogrouped.applyInArrow(
        lambda block, params: step(_ShopperBlock(block), params, groups), schema
    )


class _ShopperBlock:
    """EM computations over the tiles of one block of shoppers."""

    def __init__(self, tiles: pa.Table):
        self.tiles = tiles.select(["block", "shelf", "product_ids"])
        self.shopper_ids = pc.list_flatten(tiles["shopper_ids"])
        self.likings = tiles["likings"]

    def first_sums(self, initial_weights: pa.Table, groups: list[str]) -> pa.Table:
        """Compute the initial partial sums, with memberships proportional to `initial_weights`."""
        odds = np.array([initial_weights[group].to_numpy() for group in groups])
        odds = odds[:, np.argsort(initial_weights["shopper"].to_numpy())]
        return self._sums(odds / odds.sum(axis=0), -math.inf)

    def next_sums(self, model: pa.Table, sizes: np.ndarray) -> pa.Table:
        """Compute the partial sums from the posterior membership probabilities under `model`."""
        return self._sums(*self._expected(model, sizes))

    def members(self, model: pa.Table, sizes: np.ndarray) -> pa.Table:
        """Assign each shopper to their most probable group."""
        memberships, _ = self._expected(model, sizes)
        assignments = memberships.argmax(axis=0).astype(np.int32) + 1
        return pa.table({"shopper_id": self.shopper_ids, "taste_group": assignments})

    def _expected(self, model: pa.Table, sizes: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each shopper's membership probabilities and the log-likelihood (the E-step)."""
        log_odds = np.log(sizes / sizes.sum())[:, None].repeat(
            len(self.shopper_ids), axis=1
        )
        ratios = dict(zip(model["own_shelf"].to_pylist(), model["ratios"]))
        for shard, (shopper_idx, product_idx, weight) in zip(
            self.tiles["shelf"], self._each_tile()
        ):
            log_ratios = np.log(_unpack(ratios[shard.as_py()])).reshape(
                -1, product_idx.max() + 1
            )
            for group_log_odds, log_ratio in zip(log_odds, log_ratios):
                np.add.at(group_log_odds, shopper_idx, weight * log_ratio[product_idx])
        max_log_odds = log_odds.max(axis=0)
        log_odds -= max_log_odds
        odds = np.exp(log_odds, out=log_odds)
        total = odds.sum(axis=0)
        return np.divide(odds, total, out=odds), np.sum(
            max_log_odds + np.log(total)
        ) + np.sum(model["fit"])

    def _sums(self, memberships: np.ndarray, fit: float) -> pa.Table:
        """Sum each tile's preference weights by product, both overall and per group.

        The last group is omitted, as it equals the overall sum minus the other groups. The
        log-likelihood `fit` is split evenly across the tiles.
        """
        sums = []
        for shopper_idx, product_idx, weight in self._each_tile():
            group_sums = [
                np.bincount(product_idx, weight * row[shopper_idx])
                for row in memberships[:-1]
            ]
            sums.append(
                [_pack(np.array([np.bincount(product_idx, weight), *group_sums]))]
            )
        log_likelihoods = np.full(len(sums), fit / len(sums))
        return self.tiles.append_column("sums", sums).append_column(
            "fit", [log_likelihoods]
        )

    def _each_tile(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for cell in self.likings:
            tile = np.frombuffer(cell.as_buffer(), _PREFERENCE_DTYPE)
            yield tile["shopper"].astype(np.intp), tile["product"].astype(
                np.intp
            ), tile["weight"]


def _pack(values: np.ndarray) -> bytes:
    """Serialise an array with byte stream split encoding, so that Spark can compress it."""
    return values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(cell: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    """Losslessly decode the output of `_pack` into a one-dimensional array."""
    byte_streams = np.frombuffer(cell.as_buffer(), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_streams.T.flatten().view(dtype)


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    """Wrap `values` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def recommend(
    model: PreferenceModel, shoppers: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` products for each `shopper_id`, excluding their products in `seen`.

    Seen products are looked up in the group's ranking, and recommendations are taken in order from
    the gaps between their ranks. The cost per shopper scales with their seen products plus `k`.
    """
    ranking = checkpointed(
        with_running_aggregates(
            model.affinities.withColumn("descending", -F.col("score")),
            ["taste_group"],
            ["descending", "product_id"],
            place=running_count(),
        ).drop("descending")
    )
    shopper_groups = shoppers.join(model.members, "shopper_id", "left").fillna(
        GLOBAL_GROUP, ["taste_group"]
    )
    seen_ranks = join_group_values(seen, shopper_groups, ["shopper_id"]).join(
        ranking, ["taste_group", "product_id"]
    )
    sentinels = shopper_groups.select(
        "shopper_id", "taste_group", F.lit(0).alias("place")
    )
    boundaries = with_running_aggregates(
        checkpointed(sentinels.union(seen_ranks.select(*sentinels.columns))),
        ["shopper_id"],
        ["place"],
        n_marks=running_count(),
        next_taken=next_value("place"),
    )
    n_seen = F.col("n_marks") - 1
    gap_start = F.col("place") + 1
    gap_end = F.least(F.col("next_taken") - 1, n_seen + k)
    gaps = boundaries.filter(gap_start <= gap_end).select(
        "shopper_id",
        "taste_group",
        n_seen.alias("n_taken"),
        F.sequence(gap_start, gap_end).alias("free"),
    )
    selected_ranks = checkpointed(gaps).withColumn("place", F.explode("free"))
    join_keys = ["taste_group", "place"]
    product_lookup = broadcast_if_small(
        ranking.join(selected_ranks.select(*join_keys).distinct(), join_keys)
    )
    rank_no = (F.col("place") - F.col("n_taken")).cast("int").alias("rank_no")
    return join_group_values(selected_ranks, product_lookup, join_keys).select(
        "shopper_id", rank_no, "product_id", "score", "taste_group"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend to each shopper the top `k` products that they have neither ordered nor reviewed.

    The fitted model is saved to the `affinities` and `members` tables.
    """
    inputs = {table: read_validated(spark, data_dir, table) for table in INPUT_TABLES}
    preferences = checkpointed(build_shopper_preferences(**inputs))
    fitted_model = fit_preference_model(preferences)
    output_dir = resolve_output_dir(spark, out_dir, "product_recommendations")
    model = PreferenceModel(
        save_table(fitted_model.affinities, f"{output_dir}/affinities"),
        save_table(fitted_model.members, f"{output_dir}/members"),
    )
    buyers, reviewers = (
        inputs[table].select("shopper_id") for table in ("purchases", "reviews")
    )
    return recommend(model, buyers.union(reviewers).dropna().distinct(), preferences, k)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Backtest the preference model against a best-seller baseline on held-out purchases.

    Both are trained on data before `TRAINING_END`. `n_shoppers` counts the shoppers seen in
    training who also ordered in the holdout period, `n_hits` counts the recommendations they
    ordered, and `hit_rate` is the fraction of those shoppers with at least one hit.
    """
    purchases, lines, reviews, products = (
        read_validated(spark, data_dir, t) for t in INPUT_TABLES
    )
    is_training = F.col("placed_ts") < TRAINING_END
    training_reviews = reviews.filter(F.col("posted_ts") < TRAINING_END)
    training = checkpointed(
        build_shopper_preferences(
            purchases.filter(is_training), lines, training_reviews, products
        )
    )
    holdout = (
        lines.join(purchases.filter(~is_training), "purchase_id")
        .select("shopper_id", "product_id")
        .distinct()
    )
    holdout = checkpointed(
        join_group_values(
            holdout, training.select("shopper_id").distinct(), ["shopper_id"]
        )
    )
    preference_model = fit_preference_model(training)
    popularity = preference_model.affinities.filter(
        F.col("taste_group") == GLOBAL_GROUP
    )
    models = {
        "taste_groups": preference_model,
        "best_sellers": PreferenceModel(popularity, preference_model.members.limit(0)),
    }

    def evaluate(method: str, model: PreferenceModel) -> DataFrame:
        recommendations = recommend(
            model, holdout.select("shopper_id").distinct(), training, k
        )
        return (
            holdout.join(recommendations, ["shopper_id", "product_id"], "left")
            .groupBy("shopper_id")
            .agg(F.count("rank_no").alias("hits"))
            .agg(
                F.lit(method).alias("method"),
                F.count("*").alias("n_shoppers"),
                sum_or_zero("hits").alias("n_hits"),
                F.avg(F.signum("hits")).alias("hit_rate"),
            )
        )

    return reduce(DataFrame.union, map(evaluate, models, models.values()))
