"""Mix sources to target weights using capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.llm.columns import (
    WORD,
    AliasedTable,
    sanitise_text,
    num_splits,
    word_count,
)
from ebbwatch.llm.positions import with_row_numbers
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import materialize

# A source's documents are hashed into buckets ("lots"), and only the boundary bucket is scanned
# document by document. A single task sums a source's bucket sizes, so the bucket count is capped
# and very large sources get larger buckets instead.
LOT_SIZE = 512
MAX_BUCKETS = 1 << 20


def _source_key(source: Column | str) -> Column:
    """Build a null-safe join key that treats null as a distinct source."""
    return coalesce(concat(lit("="), source), lit("")).alias("key")


def cyclic_weights(docs_df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources_df = docs_df.select("source").distinct().withColumn("all", lit(0))
    numbered_df = with_row_numbers(
        sources_df, "all", [asc_nulls_last("source")], "place"
    )
    weight = get(lit([float(value) for value in cycle]), col("place") % len(cycle))
    return numbered_df.select("source", weight.alias("weight"))


def allocate_targets(
    sources_df: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight``.

    A budget of ``epochs`` times the total size is allocated by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed among the others until none
    exceeds its cap. If every source is capped, the remaining budget is unused.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    # The loop terminates because the water level only rises when more sources become capped.
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        capped_total = F.sum(when(is_capped, cap).otherwise(0.0))
        remaining_budget = F.sum("source_size") * float(epochs) - capped_total
        (next_level,) = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources_df.withColumn("target", least(cap, weight * level))
        level = next_level


def plan_mix(
    docs_df: DataFrame,
    weights: DataFrame,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count in the mix, without truncating or shuffling the text.

    Adds ``size`` in words, the ``source_size`` and ``target`` of the document's source, and
    ``repeats``. Every document is included once per full epoch of its source. For the fractional
    epoch, documents are sampled in seeded order until the target is met, to within the size of a
    short document.

    Null is treated as a distinct source. Sources without a weight and texts without words get zero
    repeats. Rows with the same id, text and source get the same ``repeats``. Existing columns with
    the output names are overwritten. The result does not depend on partitioning.

    Args:
        weights: Rows of ``source`` and a non-negative ``weight``, summed per source.
        epochs: Size of the mix, as a multiple of the total size of all documents.
        max_epochs: Maximum amount sampled from any source, as a multiple of its size.
    """
    aliased = AliasedTable(docs_df)
    sample_hash = xxhash64(lit(seed), aliased["doc_id"], sanitise_text(aliased["text"]))
    hashed_df = aliased.rows.withColumns(
        {
            "key": _source_key(aliased["source"]),
            "draw": sample_hash,
            "size": word_count(aliased["text"]),
        }
    )
    sizes_df = materialize(hashed_df.select("key", "draw", "size"), "sizes")

    negative_check = when(
        col("weight") < 0, raise_error("weights must not be negative")
    )
    weight = F.sum(negative_check.otherwise(col("weight").cast("double"))).alias(
        "weight"
    )
    num_buckets = least(num_splits(count("*"), LOT_SIZE), lit(MAX_BUCKETS)).alias(
        "lots"
    )
    sources_df = (
        sizes_df.groupBy("key")
        .agg(F.sum("size").alias("source_size"), num_buckets)
        .join(weights.groupBy(_source_key("source")).agg(weight), "key", "left")
        .fillna(0.0, "weight")
    )
    targets_df = allocate_targets(
        materialize(sources_df, "sources"), epochs, max_epochs
    ).withColumn("whole", coalesce(floor(try_divide("target", "source_size")), lit(0)))
    plan_df = materialize(
        targets_df.join(_plan_fractional_epochs(sizes_df, targets_df), "key", "left"),
        "mix",
    )

    bucket = pmod("draw", "lots")
    in_fractional_epoch = (bucket < col("last_lot")) | (
        (bucket == col("last_lot")) & array_contains("last_draws", col("draw"))
    )
    repeats = col("whole") + when(in_fractional_epoch, 1).otherwise(0)
    with_repeats_df = lookup_join(
        hashed_df, plan_df, ["key"], skewed_like=sizes_df
    ).withColumn(
        "repeats",
        when(sanitise_text(aliased["text"]).rlike(WORD), repeats).otherwise(0),
    )
    return aliased.restore(with_repeats_df, "size", "source_size", "target", "repeats")


def _plan_fractional_epochs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the bucket where each source's fractional epoch ends, and the hashes sampled from it."""
    fractional_target = col("target") - col("whole") * col("source_size")
    fractional_targets_df = targets_df.select(
        "key", "lots", fractional_target.alias("goal")
    )
    bucketed_df = lookup_join(sizes_df, fractional_targets_df, ["key"]).withColumn(
        "last_lot", pmod("draw", "lots")
    )

    running_total = F.sum("lot_size").over(
        Window.partitionBy("key").orderBy("last_lot")
    )
    boundary_buckets_df = (
        bucketed_df.groupBy("key", "last_lot", "goal")
        .agg(F.sum("size").alias("lot_size"))
        .withColumn("gap", col("goal") - running_total + col("lot_size"))
        .where((col("gap") > 0) & (col("gap") <= col("lot_size")))
        .drop("goal")
    )
    bucket_cols = ["key", "last_lot", "gap", "lot_size"]
    return (
        lookup_join(
            bucketed_df, materialize(boundary_buckets_df, "lots"), ["key", "last_lot"]
        )
        .groupBy(*bucket_cols, "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy(*bucket_cols)
        .agg(sort_array(collect_list(struct("draw", "size"))).alias("entries"))
        .select("key", "last_lot", _select_boundary_samples().alias("last_draws"))
    )


def _select_boundary_samples() -> Column:
    """Greedily select document hashes from the boundary bucket to fill the remaining budget.

    An entry is selected if it fits, or if its overshoot is smaller than the shortfall from skipping
    it and selecting all later entries.
    """

    def merge_entry(acc: Column, entry: Column) -> Column:
        remaining_size = acc["unseen"] - entry["size"]
        overshoot = entry["size"] - acc["gap"]
        acc_if_skipped = acc.withField("unseen", remaining_size)
        acc_if_selected = acc_if_skipped.withField("gap", -overshoot).withField(
            "draws", array_append(acc["draws"], entry["draw"])
        )
        should_select = (overshoot <= 0) | (overshoot < acc["gap"] - remaining_size)
        return when(should_select, acc_if_selected).otherwise(acc_if_skipped)

    empty_hashes = array().cast("array<long>").alias("draws")
    initial_acc = struct("gap", col("lot_size").alias("unseen"), empty_hashes)
    return aggregate("entries", initial_acc, merge_entry)["draws"]


def mix_sources(
    docs_df: DataFrame,
    weights: DataFrame,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by repeating each row per ``plan_mix``, keeping the input columns."""
    aliased = AliasedTable(docs_df)
    input_df = aliased.rows.withColumns(
        {name: aliased[name] for name in ("doc_id", "text", "source")}
    )
    with_repeats_df = plan_mix(input_df, weights, epochs, max_epochs, seed)
    copies = explode(array_repeat(lit(0), col("repeats").cast("int")))
    return aliased.restore(with_repeats_df.select("*", copies))
