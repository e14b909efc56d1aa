"""Predefined queries that apply each operator to a full table in a dataset directory.

They return verdicts, counts and digests rather than full text, which makes runs easy to compare.
Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from apronlake.llm import byte_bpe, packing
from apronlake.llm.embedding_dedup import find_near_duplicate_vectors
from apronlake.llm.html_extraction import extract_main_text, fit_block_labeller
from apronlake.llm.language_id import fit_language_filters, identify_languages
from apronlake.llm.quality_rules import apply_quality_rules
from apronlake.llm.randomness import fit_randomness_model, generate_labelled_samples
from apronlake.llm.secret_scan import PATTERN_KINDS, scan_for_secrets
from apronlake.llm.simhash import find_near_duplicate_groups
from apronlake.llm.substring_dedup import remove_repeated_passages
from apronlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

# Crawl policy rules as (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that serves as an independent reference for the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl policy verdict and the matching rule for each page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, formatted as ``kind:start:end``.

    The counts and digest cover regex findings only. A regex finding spans the whole match, so an
    assignment's span includes the variable name.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = fit_randomness_model(generate_labelled_samples(docs))
    scanned = scan_for_secrets(docs, model, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(
        get_tokenizer_path(MULTILINGUAL_RANKS)
    )
    ids = col("ids")
    return byte_bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` of training for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text", "clean_text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group and group representative flag."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents for ``packing.pack``, with a checksum of each chunk's ids."""
    tokenizer = packing.load_tokenizer(
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    chunks = packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def sequence_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack(
        build_document_pieces(read_table(spark, sf_dir, "documents")).drop("ids")
    )
