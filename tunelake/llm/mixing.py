"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

All documents in a source have the same expected number of copies. Pairs of documents randomly redistribute their
fractional parts until one count is an integer, preserving each expectation and their combined word count. Remaining
fractions are paired at higher levels of a tree, so a source misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tunelake.llm.arrays import NOT_SPACE, HASH_MULTIPLIER, TokenizedTexts, mix64
from tunelake.llm.frames import (
    map_text_chunks,
    select_deduplicated,
    num_partitions_for,
    materialize_with_cleanup,
    materialize_with_metrics,
    deduplicate_by_key,
)
from tunelake.operators.ranking import add_row_numbers, union_all
from tunelake.session import release_checkpoints

_PLAN_COLUMNS = ("doc_id", "source", "size", "source_size", "target")


def _with_source_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key for `source` that sorts nulls last."""
    return df.withColumn("key", coalesce(concat(lit("0"), "source"), lit("1")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize (doc_id, source, size) for each document, where size is the whitespace-delimited word count."""

    def count_words(chunk: pa.RecordBatch):
        yield chunk.drop_columns("text").append_column(
            "size", pa.array(TokenizedTexts(chunk["text"], NOT_SPACE).counts)
        )

    unique_docs = select_deduplicated(docs, "doc_id", "text", "source")
    return materialize_with_cleanup(
        map_text_chunks(
            unique_docs, count_words, "doc_id long, source string, size long"
        )
    )


def cycled_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Build a (source, weight) table by repeating `cycle` over the sources in code point order, nulls last."""
    numbered = add_row_numbers(
        _with_source_join_key(sizes.select("source").distinct()), "key", "number"
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("number") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute each source's `source_size`, number of `documents` and `target` word count.

    A `share` of the total word count is allocated across sources by weight. Each target is capped at `max_copies`
    times the source size, and the excess is redistributed by weight until no source exceeds its cap. Sources
    without a positive weight get a target of zero.
    """
    size_aggs = F.sum("size").alias("source_size"), count("*").alias("documents")
    totals = _with_source_join_key(sizes).groupBy("key", "source").agg(*size_aggs)
    valid_weights = _with_source_join_key(weights).filter(
        (col("weight") > 0) & (col("weight") < float("inf"))
    )
    weighted = totals.join(
        valid_weights.groupBy("key").agg(F.max("weight").alias("weight")), "key", "left"
    )
    sources, metrics = materialize_with_metrics(
        weighted.fillna(0, "weight"), words=F.sum("source_size")
    )
    weight = col("weight")
    cap = (max_copies * col("source_size")).cast("double")
    scale, prev_num_capped = 0.0, -1
    while True:
        exceeds_cap = scale * weight > cap
        cap_aggs = (
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, weight)),
        )
        num_capped, capped_words, uncapped_weight = sources.agg(*cap_aggs).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(scale * weight, cap).alias("target")
            return sources.select("source", "source_size", "documents", target)
        scale = (share * metrics["words"] - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def pivot(copies: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round all but at most one of `copies` to integers, preserving each expectation and the sum of copies * sizes.

    `draws` holds 64 random bits per document, which determine both the pairing and every rounding outcome.
    """
    integer_parts, fractions = np.divmod(copies, 1)
    pending = np.argsort(draws)
    while (
        len(pending := pending[(fractions[pending] > 0) & (fractions[pending] < 1)]) > 1
    ):
        left, right = pending[:-1:2], pending[1::2]
        mass = fractions * sizes
        capacity = (1 - fractions) * sizes
        gain = np.minimum(capacity[left], mass[right])
        loss = np.minimum(mass[left], capacity[right])
        draws = mix64(draws + HASH_MULTIPLIER)
        transfer = np.where(draws[left] / 2.0**64 * (gain + loss) < loss, gain, -loss)
        for indices, delta in ((left, transfer), (right, -transfer)):
            new_fractions = np.clip((mass[indices] + delta) / sizes[indices], 0, 1)
            fractions[indices] = np.where(delta == capacity[indices], 1, new_fractions)
    return integer_parts + fractions


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    copies = pivot(
        node["copies"].to_numpy(),
        node["size"].to_numpy(),
        node["draw"].to_numpy().view(np.uint64),
    )
    return node.set_column(
        node.column_names.index("copies"), "copies", pa.array(copies)
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 1024
) -> DataFrame:
    """Build a per-document plan: source, size, source_size, target, integer `copies` and sampled words (`taken`).

    Each tree node holds about `fan_in` documents from one source, regardless of source size. Node assignments and
    random draws are derived from the ids and `seed`, so results are reproducible on any cluster. The last
    fractional count at a source's root is rounded to the nearest integer.

    With input from `document_sizes`: null or empty texts have size 0 and no copies; null is treated as its own
    source; rows with a null doc_id are dropped, and the rest are deduplicated by doc_id; other columns are ignored;
    empty input produces an empty plan.
    """
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    joined = _with_source_join_key(sizes).join(
        _with_source_join_key(targets).drop("source"), "key"
    )
    level, metrics = materialize_with_metrics(
        joined.select(*_PLAN_COLUMNS, "documents", expected_copies.alias("copies")),
        most=F.max("documents"),
    )
    levels = [level]
    is_integer = col("copies") % 1 == 0
    subtree_size = 1
    while num_partitions_for(metrics["most"], subtree_size) > 1:
        subtree_size *= fan_in
        node = pmod(
            xxhash64("doc_id", lit(seed)), ceil(col("documents") / subtree_size)
        )
        draw = xxhash64("doc_id", lit(seed), lit(subtree_size))
        pending = level.filter(~is_integer).withColumns({"node": node, "draw": draw})
        level = materialize_with_cleanup(
            pending.groupBy("source", "node").applyInArrow(
                _pivotal_sample_node, pending.schema.toNullable()
            )
        )
        levels.append(level)
    rounded_levels = [lower_level.filter(is_integer) for lower_level in levels[:-1]]
    combined = union_all(
        df.select(*_PLAN_COLUMNS, "copies") for df in [*rounded_levels, level]
    )
    copies = F.round("copies").cast("int")
    plan = materialize_with_cleanup(
        combined.select(
            *_PLAN_COLUMNS,
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )
    )
    release_checkpoints(*levels)
    return plan


def plan_cycled_mix(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Run `plan_mix` on (doc_id, text, source) rows, allocating the total word count by repeating `cycle` weights."""
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, source_targets(sizes, cycled_weights(sizes, cycle)))
    release_checkpoints(sizes)
    return plan


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned, adding a 1-based `copy` column that replaces any existing one."""
    copy_counts = plan.filter(col("copies") > 0).select(
        "doc_id", col("copies").alias("copy")
    )
    # The plan grows with the corpus, so never broadcast it; a shuffle hash join avoids sorting the texts.
    sampled = (
        deduplicate_by_key(docs, "doc_id", "text", "source")
        .drop("copy")
        .join(copy_counts.hint("shuffle_hash"), "doc_id")
    )
    return sampled.withColumn("copy", explode(sequence(lit(1), "copy")))
