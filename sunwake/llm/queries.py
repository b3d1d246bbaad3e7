"""Predefined queries that run each operator with default settings on a directory of tables.

The inputs are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``pages`` (page_id, url, html). Queries that train a model hold out one fold and flag its rows.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.llm.html_text import extract_main_text
from sunwake.llm.jaccard_join import JaccardJoin
from sunwake.llm.language import LanguageModel
from sunwake.llm.line_quality import clean_lines
from sunwake.llm.lm_scoring import score_by_corpus
from sunwake.llm.mixing import assign_cyclic_weights, plan_mix
from sunwake.llm.packing import cut_pieces, pack
from sunwake.llm.pii import replace_personal_data
from sunwake.llm.tokens import tokenize
from sunwake.llm.toxicity import ToxicityModel
from sunwake.sources.storage import read_input

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SURROGATE_KEY_CONF = "spark.sunwake.surrogate.secret"
INSECURE_DEFAULT_KEY = "public key for trial runs"


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured secret key for surrogates, or warn and use the insecure default."""
    secret_key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not secret_key:
        log.warning(
            "%s is unset, so anybody can test guesses at replaced values.",
            SURROGATE_KEY_CONF,
        )
    return secret_key or INSECURE_DEFAULT_KEY


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents and split the ids into pieces that fit in a sequence.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    tokenized = tokenize(docs, os.path.join(resolved_dir, TOKENIZER_FILE), EOS_TOKEN_ID)
    return cut_pieces(tokenized.select("doc_id", "ids"), SEQUENCE_TOKENS)


def _texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    docs = _texts(spark, data_dir)
    is_held_out = in_fold(5, 0)
    labels = read_input(spark, data_dir, "labels").where(~is_held_out)
    scored = ToxicityModel.from_documents(docs, labels).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "spans"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    docs = _texts(spark, data_dir, "lang")
    is_held_out = in_fold(4, 2)
    predictions = LanguageModel.fit(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    replaced = replace_personal_data(_texts(spark, data_dir), get_surrogate_key(spark))
    return replaced.withColumn("n_replaced", F.size("surrogates"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return JaccardJoin(_texts(spark, data_dir)).classes()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(_texts(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_input(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2 and 1."""
    docs = _texts(spark, data_dir, "source")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    scored = score_by_corpus(_texts(spark, data_dir), ~in_fold(5, 1))
    renamed = scored.withColumnRenamed("is_training", "held_out")
    return renamed.withColumn("held_out", ~F.col("held_out"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, what the line filters removed, and if it is kept."""
    cleaned = clean_lines(_texts(spark, data_dir))
    clean_chars = F.length("clean_text").cast("long")
    return cleaned.withColumn("clean_chars", clean_chars).drop("text", "clean_text")
