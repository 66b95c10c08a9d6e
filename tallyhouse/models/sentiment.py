"""Naive Bayes sentiment classification of review text.

The model is a table with one weight per term, trained with one aggregation and applied with one
join. The vocabulary size is therefore unbounded, and each term's weight is easy to inspect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.text import words
from tallyhouse.models.logistic import sigmoid
from tallyhouse.models.training import classify_with_time_split
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_deduplicated
from tallyhouse.sources.scratch import checkpointed_with_totals, resolve_output_dir

# Class-neutral pseudocount added to each term, which shrinks the weights of rare terms towards zero.
SMOOTHING_COUNT = 6.0
# Sentinel term added to every review. Its weight is the prior log odds of a positive review.
INTERCEPT = ""


def _extract_terms(reviews: DataFrame) -> DataFrame:
    """Explode each review's full text into one row per distinct `term`, with `review_id` and `label`.

    Terms are unigrams and bigrams, so that a negation can reverse a word's polarity.
    """
    tokens = F.col("words")
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(tokens, next_tokens, lambda a, b: F.concat_ws(" ", a, b))
    terms = F.array_distinct(F.concat(F.lit([INTERCEPT]), tokens, bigrams))
    return reviews.withColumn("words", words("review_text")).select(
        "review_id", "label", F.explode(terms).alias("term")
    )


def fit_term_weights(training: DataFrame) -> DataFrame:
    """Return each `term` with its `weight`, the smoothed positive/negative log-likelihood ratio."""
    positive = F.col("positive")
    negative = F.col("negative")
    counts = (
        _extract_terms(training)
        .groupBy("term")
        .agg(
            F.count_if("label").alias("positive"),
            F.count_if(~F.col("label")).alias("negative"),
        )
    )
    counts, (total_positive, total_negative) = checkpointed_with_totals(
        counts, F.sum(positive), F.sum(negative)
    )
    smoothing = SMOOTHING_COUNT / (total_positive + total_negative)
    odds = F.when(F.col("term") == INTERCEPT, positive / negative).otherwise(
        (positive / total_positive + smoothing)
        / (negative / total_negative + smoothing)
    )
    # Decimal sums are exact and order-independent, so identical texts get identical scores.
    return counts.select("term", F.log(odds).cast("decimal(8, 5)").alias("weight"))


def score_texts(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `review_id`, `label` and the positive-class `probability`, ignoring unknown terms."""
    log_odds = sum_or_zero("weight").cast("double")
    return (
        lookup_join(_extract_terms(reviews), weights, "term", "left")
        .groupBy("review_id", "label")
        .agg(sigmoid(log_odds).alias("probability"))
    )


def _train_and_score(training: DataFrame, newer: DataFrame, folder: str) -> DataFrame:
    return score_texts(
        newer, save_table(fit_term_weights(training), f"{folder}/term_weights")
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a sentiment model, and score held-out reviews, even unrated ones.

    Four or five stars are labelled positive and one or two negative; other reviews are unlabelled.
    """
    stars = F.col("stars")
    reviews = (
        read_deduplicated(
            spark, data_dir, "reviews", "posted_ts", "stars", "review_text"
        )
        .filter(F.col("review_text") != "")
        .withColumn("label", F.when(stars.isin(1, 2, 4, 5), stars > 3))
    )
    output_dir = resolve_output_dir(spark, out_dir, "review_sentiment")
    scores = classify_with_time_split(
        reviews, "review_id", "posted_ts", _train_and_score, output_dir
    )
    return scores.withColumnsRenamed(
        {"label": "is_positive", "probability": "positive_score"}
    )
