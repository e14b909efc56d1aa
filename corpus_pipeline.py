"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, when

from apronlake.llm.language_id import fit_language_filters, filter_known_languages
from apronlake.llm.packing import pack
from apronlake.llm.queries import build_document_pieces, read_table
from apronlake.llm.randomness import fit_randomness_model, generate_labelled_samples
from apronlake.llm.secret_scan import redact, scan_for_secrets
from apronlake.llm.simhash import drop_near_duplicates
from apronlake.llm.substring_dedup import remove_repeated_passages
from apronlake.sources.scratch import IterationStore

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame, changed_expr: str) -> DataFrame:
    """Select the document columns, recomputing ``n_chars`` where ``changed_expr`` is true."""
    n_chars = when(expr(changed_expr), length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in the corpus's labelled languages and fill missing labels with predictions."""
    filtered = filter_known_languages(docs, fit_language_filters(docs))
    return filtered.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves empty."""
    deduplicated = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), "n_removed > 0"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder. No documents are dropped."""
    scanned = scan_for_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs))
    )
    redacted = scanned.withColumn("text", redact(col("text"), col("secrets")))
    return _recompute_n_chars(redacted, "size(secrets) > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack(build_document_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    store = IterationStore(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store.save(stage(spark, docs, sf_dir))
    return docs
