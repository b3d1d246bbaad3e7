"""Pseudonymise PII by replacing it with surrogates that are consistent across the corpus.

Mentions are extracted into a narrow table, each distinct entity is assigned one surrogate, and the
texts are rewritten from that mapping. Uses only built-in expressions, aggregations and joins.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunwake.llm.columns import (
    let,
    row_key,
    sanitize_text,
    with_struct_fields,
    join_lookup,
)
from sunwake.llm.entities import GIVEN_NAMES, GivenNames, entity_pattern, parse_mention
from sunwake.llm.surrogates import (
    canonicalize_mention,
    given_name_surrogate,
    propose_surrogate,
    format_surrogate,
)
from sunwake.sources.storage import materialize


def find_mentions(docs: DataFrame, given_names: GivenNames = GIVEN_NAMES) -> DataFrame:
    """Return one row per mention: document key, index (``number``), parsed fields and ``entity``."""
    matches = let(
        sanitize_text(),
        lambda text: F.regexp_extract_all(text, entity_pattern(text, given_names), 0),
    )
    mentions = docs.select(
        *row_key(), F.posexplode(matches).alias("number", "mention")
    ).distinct()
    parsed = with_struct_fields(
        mentions, parse_mention(F.col("mention"), given_names)
    ).drop("mention")
    return parsed.withColumn(
        "entity", canonicalize_mention(F.col("kind"), F.col("body"))
    )


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct ``(kind, entity)`` a unique ``surrogate`` that is not a real entity.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it
    collides with a real entity, an assigned surrogate, or the candidate of an entity that sorts first.
    """
    reserved = entities.select("kind", F.col("entity").alias("surrogate"))
    collision_window = Window.partitionBy("kind", "surrogate").orderBy("entity")
    pending = entities
    assigned = None
    entity_count = entities.count()
    for attempt in count():
        candidate = propose_surrogate(
            F.col("kind"), F.col("entity"), secret_key, attempt
        )
        checked = materialize(
            with_struct_fields(pending, F.struct(candidate.alias("surrogate")))
            .join(
                reserved.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left"
            )
            .withColumn(
                "won",
                F.col("clash").isNull() & (F.row_number().over(collision_window) == 1),
            ),
            narrow_rows=entity_count,
        )
        accepted = checked.where("won").select("kind", "entity", "surrogate")
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = checked.where("NOT won").select("kind", "entity")
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(accepted.drop("entity"))


def _replace_mentions(lookup_row: Column, given_names: GivenNames) -> Column:
    replacements = F.coalesce(lookup_row["changes"], F.array())

    def apply_replacements(text: Column) -> Column:
        segments = F.split(text, entity_pattern(text, given_names))
        parts = F.zip_with(
            segments,
            replacements["surrogate"],
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        )
        return F.concat_ws("", parts)

    text = F.when(
        F.size(replacements) > 0, let(sanitize_text(), apply_replacements)
    ).otherwise(F.col("text"))
    surrogates = F.transform(
        replacements, lambda replacement: replacement.dropFields("number")
    )
    return F.struct(text.alias("text"), surrogates.alias("surrogates"))


def replace_personal_data(
    docs: DataFrame, secret_key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` and list each mention's ``(kind, surrogate)`` in order.

    Detects e-mail and IP addresses, phone, card, bank and social security numbers, secrets and
    personal names. An entity gets the same surrogate in every document regardless of formatting,
    and no two entities share one. ``given_names`` are permuted within their script and gender; no
    other surrogate equals a real entity in the corpus. Results are deterministic for a given corpus
    and ``secret_key``. Keep the key secret: anyone who has it can test guesses at original values.

    Null or empty texts and texts without mentions are unchanged and have empty ``surrogates``.
    Texts are scanned in full regardless of length. All rows are returned, including duplicates and
    rows with a null id. Other columns pass through, except an existing ``surrogates`` column.
    Empty input produces empty output.
    """
    mentions = materialize(find_mentions(docs, given_names))
    is_given_name = F.col("kind") == "given_name"
    entities = mentions.where(~is_given_name).select("kind", "entity").distinct()
    matched = join_lookup(
        mentions, assign_surrogates(entities, secret_key), ["kind", "entity"]
    )
    given_name = F.when(
        is_given_name, given_name_surrogate(F.col("body"), secret_key, given_names)
    )
    body = given_name.otherwise(format_surrogate(F.col("body"), F.col("surrogate")))
    replacement = F.struct(
        "number", "kind", F.concat("lead", body, "tail").alias("surrogate")
    )
    doc_replacements = matched.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(replacement)).alias("changes")
    )
    return join_lookup(
        docs,
        doc_replacements,
        row_key(),
        lambda lookup_row: _replace_mentions(lookup_row, given_names),
    )
