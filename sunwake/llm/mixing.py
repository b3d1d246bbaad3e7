"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same fractional expected copy count. Documents are paired, and
their fractional parts, weighted by word count, are randomly shifted until one becomes 0 or 1.
This preserves the source total and each document's expected copy count. The remaining fraction of
each group moves up a reduction tree, so a source of any size is rounded in small groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.numbers import deterministic_uniform
from sunwake.llm.columns import (
    row_key,
    temp_column_name,
    sanitize_text,
    join_lookup,
    words,
)
from sunwake.operators.series import BlockedSeries
from sunwake.schema import SEED
from sunwake.sources.storage import materialize

SAMPLING_KEY_COLUMNS = ("source", "doc_id", "text_hash")


@dataclass(frozen=True)
class MixSettings:
    """Mix settings, including its size as a share of all words and the copy limit per document."""

    total_share: float = 1.0
    max_copies: int = 3
    seed: int = SEED
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError(
                "A node of the reduction tree must join at least two others."
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, ordered by code point with nulls last."""
    sources = materialize(docs.select("source").distinct()).withColumns(
        {"unnamed": F.col("source").isNull(), "name": F.coalesce("source", F.lit(""))}
    )
    numbered = (
        BlockedSeries.of(sources, None, ["unnamed", "name"]).numbered("number").rows
    )
    weight = F.lit(list(map(float, weight_cycle)))[
        ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def with_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count, computed from ``source_size`` and ``weight``.

    The word budget is allocated by weight. Each target is capped at ``max_copies`` times the source
    size, and the excess is iteratively redistributed among the uncapped sources.
    """
    cap = settings.max_copies * F.col("source_size").cast("double")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap < scale * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (settings.total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, scale * weight))
        scale = next_scale


def pivot(
    sizes: Sequence[float], probabilities: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving expectations and the weighted sum."""
    result = [0.0] * len(sizes)
    carry_idx = 0
    carry_mass = probabilities[0] * sizes[0]
    for idx in range(1, len(sizes)):
        pair_mass = carry_mass + probabilities[idx] * sizes[idx]
        upper = min(sizes[carry_idx], pair_mass)
        lower = max(0.0, pair_mass - sizes[idx])
        carry_wins = draws[idx] * (upper - lower) < carry_mass - lower
        winner, loser = (carry_idx, idx) if carry_wins else (idx, carry_idx)
        if pair_mass >= sizes[winner]:
            result[winner], carry_idx, carry_mass = (
                1.0,
                loser,
                pair_mass - sizes[winner],
            )
        else:
            carry_idx, carry_mass = winner, pair_mass
    result[carry_idx] = min(1.0, carry_mass / sizes[carry_idx])
    return result


def _round_node(node: pa.Table) -> pa.Table:
    """Round one tree node, largest documents first so the remainder tends to fall on a small one."""
    node = node.sort_by(
        [
            ("words", "descending"),
            *((name, "ascending") for name in SAMPLING_KEY_COLUMNS),
        ]
    )
    probabilities = pivot(
        *(node[name].to_pylist() for name in ("words", "chance", "draw"))
    )
    if node["nodes"][0].as_py() == 1:
        probabilities = [float(probability >= 0.5) for probability in probabilities]
    return node.set_column(
        node.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )


def _round_fractions(units: DataFrame, settings: MixSettings) -> DataFrame:
    """Round each sampling unit's ``chance`` to 0 or 1, using one reduction tree per source."""
    pending = units.withColumn("nodes", F.ceil(F.col("units") / settings.fan_in))
    pending = pending.withColumn(
        "node", F.pmod(F.xxhash64(*SAMPLING_KEY_COLUMNS), "nodes")
    )
    is_rounded = F.col("chance").isin(0.0, 1.0)
    levels = []
    for level in count():
        with_draws = pending.withColumn(
            "draw",
            deterministic_uniform(
                SAMPLING_KEY_COLUMNS, f"pivot {level}", settings.seed
            ),
        )
        nodes = with_draws.groupBy("source", "node")
        levels.append(
            materialize(nodes.applyInArrow(_round_node, with_draws.schema.toNullable()))
        )
        parent_columns = {
            "nodes": F.ceil(F.col("nodes") / settings.fan_in),
            "node": F.floor(F.col("node") / settings.fan_in),
        }
        pending = levels[-1].where(~is_rounded).withColumns(parent_columns)
        if not pending.count():
            return reduce(DataFrame.unionByName, levels).where(is_rounded)


def _build_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    word_count = F.size(words(sanitize_text())).cast("long").alias("size")
    doc_sizes = docs.select("source", *row_key(), word_count)
    doc_count = docs.count()
    units = materialize(
        doc_sizes.groupBy(*SAMPLING_KEY_COLUMNS, "size").agg(
            F.sum("size").alias("words")
        ),
        doc_count,
    )
    source_sizes = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("units")
    )
    sources = join_lookup(
        source_sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        lambda lookup_row: F.struct(
            F.greatest(lookup_row["weight"], F.lit(0.0)).alias("weight")
        ),
    )
    allocations = join_lookup(
        units,
        with_source_targets(materialize(sources, doc_count), settings),
        ["source"],
    )
    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    allocations = allocations.withColumns(
        {"whole": F.floor(epochs), "chance": epochs % 1}
    )
    rounded = _round_fractions(allocations.where("chance > 0"), settings).select(
        *allocations.columns
    )
    copies = F.col("whole") + F.col("chance").cast("long")
    return rounded.union(allocations.where("chance = 0")).select(
        *SAMPLING_KEY_COLUMNS,
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the integer number of ``copies`` of each document to include in the mix.

    ``weights`` maps each ``source`` to a ``weight``. Sources without a weight get no copies, and
    null is a valid source. Also adds ``size`` in words, ``source_size``, the source's ``target``,
    and ``taken``, the word count across all copies. The last fraction in each source is rounded to
    the nearest integer, so a source misses its target by at most half a document.

    Null, empty or blank texts have size 0 and no copies, and texts are never truncated. Rows with
    the same source, id and text are rounded as one document, and null is a valid id. Size ties are
    broken by id, so results are deterministic. Other columns pass through unless an output column
    has the same name. Empty input produces empty output.
    """
    return join_lookup(
        docs, _build_plan(docs, weights, settings), ["source", *row_key()]
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each document by its ``plan_mix`` copy count, preserving the input columns."""
    copies_col = temp_column_name(docs)
    copy_counts = _build_plan(docs, weights, settings).select(
        *SAMPLING_KEY_COLUMNS, F.col("copies").alias(copies_col)
    )
    with_counts = join_lookup(docs, copy_counts, ["source", *row_key()])
    return with_counts.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)
