"""Queries that run each operator on a full corpus table with production settings.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
toxic), `embeddings` (vec_id, embedding, label), `pages` (page_id, url, html) and `benchmark`
(text). For operators with large outputs, the query returns checksums so that runs can be compared.
"""

import hashlib
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import read_vocabulary, round_trip
from tallyhouse.llm.grid_join import find_near_duplicate_vectors
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.importance import sample_by_weight, compute_importance_weights
from tallyhouse.llm.mixing import mix_sources, tempered_weights
from tallyhouse.llm.packing import balance_steps, pack_documents
from tallyhouse.llm.pii import (
    Tagger,
    find_personal_data,
    fit_tagger,
    find_lower_case_words,
)
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.pii_patterns import PATTERN_KINDS
from tallyhouse.llm.quantization import compress_vectors
from tallyhouse.llm.search import threshold_top_k
from tallyhouse.llm.sharding import assign_minimax_shards
from tallyhouse.llm.simhash import find_near_duplicate_texts
from tallyhouse.llm.tasks import to_utf8
from tallyhouse.llm.tokens import get_tokenizer_path
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.vectors import quantize
from tallyhouse.llm.warc_reader import header_field, read_archives, resolve_revisits
from tallyhouse.llm.warc_writer import base32_digest, build_warc_records, write_archives
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.scratch import resolve_output_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
ENGLISH_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Per-record overhead in a shard: the text length, stored as a long.
RECORD_HEADER_BYTES = 8
# Weighting by the square root of size upsamples small sources without excessive repetition.
SOURCE_WEIGHTS = tempered_weights(0.5)


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, co-locating identical texts.

    Null and empty texts count only their header bytes, and null texts form their own group. A text
    or group larger than the average shard size gets a dedicated shard. Empty input yields no rows.
    """
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(to_utf8("text")).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(to_utf8("text")).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    return assign_minimax_shards(
        docs_df, n_shards, group="digest", size="size", order="doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def top_inner_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top `k` neighbours of every 50th embedding by integer inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    top_k_df = threshold_top_k(
        quantized_df.filter(F.col("vec_id") % 50 == 0), quantized_df, k
    )
    return top_k_df.withColumnRenamed("match_id", "vec_id")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens and group them into balanced steps."""
    docs_df = read_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs_df, tokenizer_path or get_tokenizer_path(VOCABULARY_FILE), END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "tier")
    return balance_steps(
        chunks_df.select(
            "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols
        )
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    clusters_df = find_near_duplicate_texts(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to compressed WARC archives, then read them back and summarise each record."""
    archive_dir = resolve_output_dir(spark, out_dir, "warc_round_trip")
    write_archives(
        build_warc_records(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    records_df = read_archives(spark, archive_dir).select(
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Page-ID").cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    return resolve_revisits(records_df, "page_id", "payload_bytes", "sha1").select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        base32_digest(F.coalesce("original.sha1", "sha1")).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving paragraph, list and table layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on an 80% training split and score every document."""
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter(~is_held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def fit_corpus_tagger(docs_df: DataFrame, ranks_path: str | None = None) -> Tagger:
    """Train a PII tagger on synthetic mentions injected into corpus passages."""
    english_vocabulary = read_vocabulary(
        ranks_path or get_tokenizer_path(ENGLISH_RANKS_FILE)
    )
    return fit_tagger(
        generate_synthetic_examples(docs_df),
        find_lower_case_words(english_vocabulary.ranks),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the pattern-based matches by kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs_df = read_table(spark, data_dir, "documents")
    return find_personal_data(docs_df, fit_corpus_tagger(docs_df)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding as eight codebook indices and sum the quantisation error per label."""
    codes_df, codebooks = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    # Encode the label as JSON to make the join key null-safe.
    codes_df = codes_df.withColumn("label", F.to_json(F.array("label")))
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    components = ",".join(map(str, codebooks.entries.flat))
    return lookup_join(codes_df, label_errors_df, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def benchmark_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark texts and take a 5% weighted sample."""
    docs_df, target_df = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return sample_by_weight(
        compute_importance_weights(docs_df, target_df), Fraction(5, 100)
    ).drop("n_words")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with a multilingual byte-level BPE vocabulary."""
    vocabulary = read_vocabulary(
        ranks_path or get_tokenizer_path(MULTILINGUAL_RANKS_FILE)
    )
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_trip(docs_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
