"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
capped at the capacity of each child's subtree. Any excess is redistributed to the child's siblings,
and reaches its ancestors' siblings only once all of those are exhausted too. Each leaf then samples
its documents in epochs, each with its own seeded shuffle order, until its budget is reached.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import all_of, create_literal_df, materialize, stage
from wellatlas.llm.tables import (
    WORD_PATTERN,
    doc_id,
    pack_input_row,
    text_or_empty,
    unpack_input_row,
)
from wellatlas.operators.joins import lookup_join
from wellatlas.operators.ranking import running_totals

# An epoch's shuffle keys are bucketed into 2 ** RANGE_BITS ranges, so only one range has to be sorted.
RANGE_BITS = 8

MixtureLevel = tuple[Column, Mapping[str, float]]


def sample_mixture(
    docs: DataFrame,
    levels: list[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the sampled rows, once per zero-based ``epoch`` that includes them, with ``n_tokens``.

    ``levels`` defines the hierarchy from the top. Each level gives the column that names a
    document's node and the nodes' weights relative to their siblings. Unlisted and null names have
    weight 1; weight 0 excludes a subtree. ``total_tokens`` defaults to the size of the corpus, and
    is missed only if ``max_epochs`` full epochs fall short of it. ``tokens`` defaults to the word count.

    Documents are never split, so a leaf exceeds its budget by less than its last document. Rows
    with the same id and text are sampled together; rows without tokens, such as null texts, are
    never sampled. The sample depends only on the seed and the rows, not on order or partitioning.
    """
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    packed_rows = pack_input_row(
        docs,
        F.array(*(name_col.cast("string") for name_col, _ in levels)).alias("leaf"),
        F.xxhash64(doc_id(), text_or_empty()).alias("identity"),
        tokens.cast("long").alias("tokens"),
    )
    doc_sizes = stage(packed_rows.drop("row")).filter("tokens > 0")
    leaf_totals = doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    budgets = allocate_leaf_budgets(
        leaf_totals, [weights for _, weights in levels], total_tokens, max_epochs
    )
    epochs = materialize(
        budgets.selectExpr(
            "leaf", "budget div supply AS whole", "budget % supply AS rest"
        )
    )

    shuffle_key = F.xxhash64(F.lit(seed), "whole", "identity")
    partial_epoch = lookup_join(
        doc_sizes, epochs.filter("rest > 0"), ["leaf"]
    ).withColumn("place", shuffle_key)
    sampling_plan = epochs.join(_find_epoch_cutoffs(partial_epoch), "leaf", "left")
    num_epochs = F.col("whole") + F.when(
        shuffle_key <= F.col("last_place"), 1
    ).otherwise(0)
    epoch_numbers = F.when(
        (num_epochs > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), num_epochs - 1)
    )
    sampled = lookup_join(packed_rows, sampling_plan, ["leaf"]).withColumn(
        "epoch", F.explode(epoch_numbers)
    )
    return unpack_input_row(
        sampled, {"epoch": F.col("epoch").cast("int"), "n_tokens": F.col("tokens")}
    )


def allocate_leaf_budgets(
    leaf_totals: DataFrame,
    weights: list[Mapping[str, float]],
    total_tokens: int | None = None,
    max_epochs: int = 2,
) -> DataFrame:
    """Add a token ``budget`` to rows of ``leaf`` (path of node names) and ``supply`` (available tokens).

    Leaves in a subtree with weight 0 are excluded.
    """
    if max_epochs < 1 or any(
        weight < 0 for level in weights for weight in level.values()
    ):
        raise ValueError(
            "max_epochs must be at least 1, and no weight may be negative."
        )
    leaf_totals = materialize(leaf_totals)
    if total_tokens is None:
        total_tokens = leaf_totals.agg(F.sum("supply")).first()[0] or 0
    nodes = _build_tree_nodes(leaf_totals, weights, max_epochs)

    # For each node, compute the tokens per unit of remaining weight, assuming that its preceding
    # siblings are at capacity. The maximum of these rates is the one that uses up the parent's budget.
    remaining_budget = F.expr("budget - (capacity_so_far - capacity)")
    rate = F.max(
        remaining_budget / F.expr("greatest(weight_total - weight_so_far, 0) + weight")
    )
    root_rows = [("", float(max(total_tokens, 0)))]
    budgets = create_literal_df(
        leaf_totals.sparkSession, root_rows, "name string, budget double"
    )
    budgets = budgets.selectExpr("slice(array(name), 1, 0) AS node", "budget")
    for _ in weights:
        children = lookup_join(
            nodes, budgets.selectExpr("node AS parent", "budget"), ["parent"]
        )
        rates = children.groupBy("parent").agg(rate.alias("rate"))
        budgets = lookup_join(nodes, rates, ["parent"]).selectExpr(
            "node", "supply", "least(capacity, rate * weight) AS budget"
        )
    return budgets.selectExpr(
        "node AS leaf", "supply", "bigint(round(budget)) AS budget"
    )


def _build_tree_nodes(
    leaf_totals: DataFrame, weights: list[Mapping[str, float]], max_epochs: int
) -> DataFrame:
    """Return all nodes with running totals over their siblings, in the order that they reach capacity."""

    def get_weight(depth: int) -> Column:
        name = F.col("leaf")[depth]
        weight_cases = (
            F.when(name == key, float(weight)) for key, weight in weights[depth].items()
        )
        return F.coalesce(*weight_cases, F.lit(1.0))

    depths = range(len(weights))
    path_nodes = (
        F.struct(
            F.slice("leaf", 1, depth).alias("parent"),
            F.slice("leaf", 1, depth + 1).alias("node"),
            get_weight(depth).alias("weight"),
        )
        for depth in depths
    )
    nodes = (
        leaf_totals.filter(all_of(get_weight(depth) > 0 for depth in depths))
        .select("supply", F.inline(F.array(*path_nodes)))
        .groupBy("parent", "node", "weight")
        .agg(
            F.sum("supply").alias("supply"),
            (F.sum("supply") * max_epochs).alias("capacity"),
        )
    )
    order_by = [F.expr("capacity / weight"), "node"]
    return materialize(
        running_totals(nodes, ["parent"], order_by, ["capacity", "weight"])
    )


def _find_epoch_cutoffs(partial_epoch: DataFrame) -> DataFrame:
    """Return each leaf's ``last_place``: the highest shuffle key preceded by fewer than ``rest`` tokens."""
    bucketed = partial_epoch.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("range")
    )
    cutoff_ranges = (
        bucketed.groupBy("leaf", "rest", "range")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("wanted", F.col("rest") - (cumulative_tokens - F.col("tokens")))
        .filter("wanted BETWEEN 1 AND tokens")
        .select("leaf", "range", "wanted")
    )
    tokens_by_key = (
        lookup_join(bucketed, cutoff_ranges, ["leaf", "range"])
        .groupBy("leaf", "wanted", "place")
        .agg(F.sum("tokens").alias("tokens"))
    )
    with_totals = running_totals(tokens_by_key, ["leaf"], ["place"], ["tokens"])
    selected_keys = with_totals.filter("tokens_so_far - tokens < wanted")
    return selected_keys.groupBy("leaf").agg(F.max("place").alias("last_place"))
