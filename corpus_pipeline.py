"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, whatever their names. Every stage passes through nulls in
non-text columns, reads long texts without truncation, and returns empty output for empty input.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.llm.columns import quoted
from sunwake.llm.jaccard_join import JaccardJoin
from sunwake.llm.language import UNDETERMINED, LanguageModel
from sunwake.llm.mixing import assign_cyclic_weights, mix
from sunwake.llm.packing import pack
from sunwake.llm.pii import replace_personal_data
from sunwake.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    get_surrogate_key,
    tokenize_into_pieces,
)
from sunwake.session import start_session
from sunwake.sources.storage import (
    read_input,
    read_table,
    save_table,
    scratch_folder,
    scratch_space,
)

log = logging.getLogger("sunwake.corpus_pipeline")

MIN_LANGUAGE_SCORE = 0.5


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest all non-text columns in the ``own`` struct so output columns cannot overwrite them."""
    input_struct = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", input_struct.alias("own"))


def _restore_input_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "own.*").select(*map(quoted, docs.columns))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no confident language prediction.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. The model is
    trained on rows with a ``lang`` label; if there are none, the result is empty.
    """
    predictions = LanguageModel.fit(docs).identify(_nest_input_columns(docs))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_input_columns(predictions.where(is_confident), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID from each group of exact and near duplicates.

    Identical rows are kept once, null IDs sort last, and all texts with no words form one group.
    """
    return JaccardJoin(docs).one_per_class()


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values, and recompute ``n_chars``.

    No rows are dropped. Null and empty texts are unchanged, and duplicates are masked identically.
    """
    masked_df = _restore_input_columns(
        replace_personal_data(_nest_input_columns(docs), get_surrogate_key(spark)), docs
    )
    result_df = masked_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(*map(quoted, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to match the target source weights.

    Null counts as a separate source, texts with no words are dropped, and duplicate rows get the
    same number of copies.
    """
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token IDs and position in a sequence.

    Every copy of a document is packed. A null or empty text yields only the end-of-document token.
    """
    return pack(tokenize_into_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    first_stage: str = STAGES[0][0],
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is saved under its stage name in ``output``, or a shared scratch folder by default.
    Pass a later ``first_stage`` to resume an interrupted run from the previous stage's output.
    """
    output_dir = output or scratch_folder(spark)
    stage_names = [name for name, _ in STAGES]
    if start_index := stage_names.index(first_stage):
        docs = read_table(spark, f"{output_dir}/{stage_names[start_index - 1]}")
    else:
        docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES[start_index:]:
        with scratch_space(spark):
            docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        log.info("Stage %s saved %d rows", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    parser.add_argument("--first-stage", choices=dict(STAGES), default=STAGES[0][0])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(options.master)
    run(spark, options.tables, options.output, options.first_stage)


if __name__ == "__main__":
    main()
