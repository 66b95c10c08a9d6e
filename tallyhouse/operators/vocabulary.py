"""Corpus word statistics: word counts, TF-IDF key terms and collocations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import words
from tallyhouse.operators.joins import join_group_values, with_group_aggregates
from tallyhouse.operators.ranking import top_k
from tallyhouse.sources.scratch import checkpointed

SCORE_DECIMALS = 6


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return the total frequency `n_occurrences` and document frequency `n_texts` of each `word`.

    Each text's distinct words are prepended to its full word list. Both counts are then plain sums,
    so the shuffle carries one row per word and task instead of one per word and text.
    """
    tokenized = df.select(words(text_col).alias("words")).withColumn(
        "distinct", F.array_distinct("words")
    )
    is_occurrence = F.col("index") >= F.col("n_distinct")
    return (
        tokenized.select(
            F.size("distinct").alias("n_distinct"),
            F.concat("distinct", "words").alias("listing"),
        )
        .select("n_distinct", F.posexplode_outer("listing").alias("index", "word"))
        .filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_texts"),
        )
    )


def extract_key_terms(
    df: DataFrame, group_col: str, text_col: str, k: int
) -> DataFrame:
    """Return the top `k` words per group by TF-IDF `score`, treating each group as one document.

    The score is `n_occurrences` * ln((total groups + 1) / `n_groups` containing the word). Ranking
    uses scores rounded to `SCORE_DECIMALS`, so that floating-point error cannot break ties.
    """
    counts = checkpointed(
        df.select(group_col, F.explode(words(text_col)).alias("word"))
        .groupBy(group_col, "word")
        .agg(F.count("*").alias("n_occurrences"))
    )
    total_groups = counts.select(group_col).distinct().agg(F.count("*")).scalar()
    scored = with_group_aggregates(counts, ["word"], n_groups=F.count("*")).withColumn(
        "score", F.col("n_occurrences") * F.log((total_groups + 1) / F.col("n_groups"))
    )
    return top_k(
        scored, [group_col], [F.round("score", SCORE_DECIMALS).desc(), F.asc("word")], k
    )


def find_collocations(df: DataFrame, text_col: str, min_count: int) -> DataFrame:
    """Return the bigrams (`first`, `second`) with at least `min_count` occurrences.

    `pmi_bits` is the pointwise mutual information, which measures how much more often the words
    co-occur than expected by chance.
    """
    tokens, n = F.col("words"), F.col("n_occurrences")
    bigrams = F.arrays_zip(tokens, F.slice(tokens, 2, F.size(tokens)))
    counts = checkpointed(
        df.select(words(text_col).alias("words"))
        .select(F.inline(bigrams).alias("first", "second"))
        .filter(F.isnotnull("second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("n_occurrences"))
    )
    frequent = counts.filter(n >= min_count)
    for side in ("first", "second"):
        frequent = join_group_values(
            frequent, counts.groupBy(side).agg(F.sum(n).alias(f"n_{side}")), [side]
        )
    expected_count = (
        F.col("n_first") / counts.agg(F.sum(n)).scalar() * F.col("n_second")
    )
    return frequent.select(
        "first", "second", n, F.log2(n / expected_count).alias("pmi_bits")
    )
