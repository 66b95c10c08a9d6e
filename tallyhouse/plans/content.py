"""Analyses of event JSON, review text and product ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import is_rated
from tallyhouse.functions.numeric import sum_or_zero, to_wide_decimal
from tallyhouse.functions.parsing import parse_json_int, parse_json_fields
from tallyhouse.operators import vocabulary
from tallyhouse.operators.joins import lookup_join, with_group_aggregates
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.operators.skyline import skyline
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.scratch import checkpointed


def json_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the JSON field `k` (list position) and count unparseable JSON per event kind.

    Parsing is far more expensive than counting, so identical payloads are aggregated first.
    """
    n, k = F.col("count"), F.col("k")
    n_with_k = sum_or_zero(F.when(k.isNotNull(), n))
    return (
        read_deduplicated(spark, data_dir, "activity", "event_kind", "props")
        .groupBy("event_kind", "props")
        .count()
        .withColumn("members", parse_json_fields("props", "k"))
        .withColumn("k", parse_json_int(F.col("members.k")))
        .groupBy("event_kind")
        .agg(
            F.sum(n).alias("n_events"),
            sum_or_zero(F.when(F.isnull("members"), n)).alias("n_unreadable"),
            n_with_k.alias("n_with_k"),
            F.try_divide(F.sum(n * k.cast("double")), n_with_k).alias("mean_k"),
            F.max(k).alias("max_k"),
        )
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each word in the reviews."""
    reviews = read_deduplicated(spark, data_dir, "reviews", "review_text")
    return vocabulary.count_words(reviews, "review_text").withColumnRenamed(
        "n_texts", "n_reviews"
    )


def category_key_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` review terms by TF-IDF for each product category."""
    products = read_table(spark, data_dir, "products").filter(F.isnotnull("category"))
    reviews = read_deduplicated(spark, data_dir, "reviews", "product_id", "review_text")
    texts = lookup_join(
        reviews, products.select("product_id", "category"), "product_id"
    )
    terms = vocabulary.extract_key_terms(texts, "category", "review_text", k)
    return terms.select(
        "category",
        "rank_no",
        "word",
        "n_occurrences",
        F.col("n_groups").alias("n_categories"),
        "score",
    )


def review_phrases(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Find bigrams with at least `min_count` occurrences, scored against chance co-occurrence."""
    reviews = read_deduplicated(spark, data_dir, "reviews", "review_text")
    return vocabulary.find_collocations(
        reviews, "review_text", min_count
    ).withColumnsRenamed({"first": "first_word", "second": "second_word"})


def product_ratings(
    spark: SparkSession, data_dir: str, prior_votes: int = 10
) -> DataFrame:
    """Compute each product's Bayesian average rating, using the category mean as the prior.

    Ratings are deduplicated to the latest per shopper and product; all anonymous ratings count.
    `fair_stars` is the mean after adding `prior_votes` votes at the category's mean rating.
    """
    ratings = read_table(spark, data_dir, "reviews").filter(is_rated())
    anonymous_id = F.when(F.isnull("shopper_id"), F.col("review_id")).alias(
        "anonymous_id"
    )
    latest_ratings = keep_latest(
        ratings.select(
            "product_id", "shopper_id", anonymous_id, "posted_ts", "review_id", "stars"
        ),
        ["product_id", "shopper_id", "anonymous_id"],
        ["posted_ts", "review_id"],
    )
    n, stars = F.col("n_votes"), F.col("stars")
    totals = checkpointed(
        latest_ratings.groupBy("product_id")
        .agg(F.count("*").alias("n_votes"), F.sum(stars).alias("stars"))
        .join(read_table(spark, data_dir, "products"), "product_id")
        .select("product_id", "category", n, stars)
    )
    return with_group_aggregates(
        totals, ["category"], prior=F.sum(stars) / F.sum(n)
    ).select(
        "product_id",
        "category",
        n,
        (stars / n).alias("mean_stars"),
        ((stars + prior_votes * F.col("prior")) / (n + prior_votes)).alias(
            "fair_stars"
        ),
    )


def unbeaten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's Pareto frontier (skyline) of products by price, rating and volume.

    Only rated products with a positive price and three positive carton dimensions are included.
    """
    ratings = (
        read_deduplicated(spark, data_dir, "reviews", "product_id", "stars")
        .filter(is_rated())
        .groupBy("product_id")
        .agg(F.count("*").alias("n_reviews"), F.sum("stars").alias("stars"))
    )
    price = F.col("list_cents")
    stars = F.col("stars")
    n = F.col("n_reviews")
    length, width, height = (
        F.col(f"carton.{dim}_mm") for dim in ("length", "width", "height")
    )
    products = (
        read_table(spark, data_dir, "products")
        .filter((price > 0) & (length > 0) & (width > 0) & (height > 0))
        .withColumn("cubic_mm", to_wide_decimal(length) * width * height)
        .select("product_id", "category", price, "cubic_mm")
        .join(ratings, "product_id")
    )
    # The quotient has scale 25, enough to distinguish any two means of up to 10^12 ratings.
    exact_mean = stars.cast("decimal(13, 0)") / n.cast("decimal(24, 0)")
    return skyline(
        products, ["category"], [price, F.col("cubic_mm"), -exact_mean]
    ).select(
        "product_id",
        "category",
        price,
        n,
        (stars / n).alias("mean_stars"),
        (F.col("cubic_mm").cast("double") / 1_000_000).alias("litres"),
    )
