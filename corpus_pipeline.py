"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All
stages except the last preserve their input columns, including any extra ones. Every stage accepts
an empty DataFrame, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import balance_steps, pack_documents
from tallyhouse.llm.pii import redact_personal_data
from tallyhouse.llm.queries import (
    END_ID,
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    fit_corpus_tagger,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tokens import get_tokenizer_path
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text is scored as empty."""
    corpus, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    redacted = redact_personal_data(docs, fit_corpus_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using the target source weights.

    Upsampled rows keep their original id, and a null source is treated as its own source.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, details=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences and training steps. Null text counts as empty."""
    return balance_steps(
        pack_documents(docs, get_tokenizer_path(VOCABULARY_FILE), END_ID)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Rerunning with the same `out_dir` resumes after the last completed stage, so use a new
    directory if the corpus has changed.
    """
    folder = Folder(spark, resolve_output_dir(spark, out_dir, "corpus_pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.has(name):
            staging_path = folder.new_draft()
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            folder.move_in(staging_path, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs
