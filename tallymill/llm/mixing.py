"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame operations.

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent sampling would randomly deviate from the target. The pivotal method
(Deville and Tillé, 1998) instead pairs two documents and randomly transfers expected word count
between them until one probability is 0 or 1. The other document, the residual, is paired again.

This preserves each document's expected number of copies and keeps a source's word count at its
target until a single residual remains. Rounding runs in small groups whose residuals are merged in
a reduction tree, so a source of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import count_words, index_range, let, row_key
from tallymill.operators.joins import join_lookups
from tallymill.operators.running import with_running_totals
from tallymill.parallelism import repartition_small_input
from tallymill.workspace import materialise


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(
        F.col(source_column).alias("source"), F.lit(1).alias("n")
    ).distinct()
    ranked_sources = with_running_totals(sources, ["n"], F.asc_nulls_last("source"))
    weight = F.lit([float(w) for w in weight_cycle])[
        (F.col("running_n") - 1) % len(weight_cycle)
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    ``share`` of the total word count is allocated to sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed by weight. A source's sampled word count differs from its target by less than one
    of its documents. The plan depends on the rows and ``seed``, not on row order or partitioning.

    Returns one row per input row: the id, ``size`` in words, ``source_size``, ``target``, ``taken``
    (sampled words), ``copies``, the source, and the join ``key`` used by ``apply_mix``.

    Null is treated as a regular source, and sources without a positive weight are not sampled. A
    text that is null or has no words has size 0 and is sampled at its source's rate. Rows with the
    same id, text and source share one sampling decision, so they count as one long document. Empty
    input returns no rows.
    """
    if fan_in < 2:
        raise ValueError(
            f"the reduction tree needs a fan-in of 2 or more, not {fan_in}"
        )
    units = materialise(
        repartition_small_input(docs.select(id_column, text_column, source_column))
        .groupBy(
            _source_join_key(source_column).alias("label"),
            row_key(id_column, text_column, source_column).alias("key"),
            count_words(text_column).alias("size"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    targets = materialise(_compute_source_targets(units, weights, share, max_copies))
    rates = targets.select("label", "n_units", (F.col("rate") % 1).alias("chance"))
    max_units = targets.agg(F.max("n_units")).first()[0] or 0
    rounded = _round_probabilities(
        join_lookups(units, {"label": rates}), max_units, fan_in, seed
    )

    copies = (F.floor("rate") + F.col("chance")).cast("int")
    return (
        join_lookups(rounded, {"label": targets.drop("n_units")})
        .withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
        .select(
            F.col("key.id").alias(id_column),
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            F.when(F.col("label") != "", F.substr("label", F.lit(2))).alias(
                source_column
            ),
            "key",
        )
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate or drop rows of ``docs`` according to a ``plan_mix`` plan. Copies keep their ids.

    Rows are sorted pseudorandomly within each partition to spread the copies out.
    """
    key = row_key(id_column, text_column, source_column).alias("key")
    copy_counts = plan.filter(F.col("copies") > 0).select("key", "copies").distinct()
    return (
        docs.select(key, F.struct("*").alias("row"))
        .join(materialise(copy_counts), "key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .sortWithinPartitions(F.xxhash64("key", "copy"))
        .select("row.*")
    )


def _source_join_key(source_column: str) -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, ``target`` and ``rate`` (expected copies per document)."""
    sizes = units.groupBy("label").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.count("*").alias("n_units"),
    )
    source_weights = weights.groupBy(_source_join_key("source").alias("label")).agg(
        F.max("weight").alias("weight")
    )
    weight, cap = F.col("weight"), F.col("cap")
    sources = materialise(
        sizes.join(source_weights, "label", "left").withColumns(
            {
                "weight": F.greatest(weight, F.lit(0.0)),
                "cap": F.col("source_size") * max_copies,
            }
        )
    )
    # Water-filling: sources reach their caps in order of cap / weight. For each source, cap all
    # preceding ones and divide the remaining words by the remaining weight. The level is the max.
    saturation_order = F.struct(F.try_divide(cap, weight), "label")
    cumulative = with_running_totals(sources, ["cap", "weight"], saturation_order)
    remaining_words = F.col("total_cap") / max_copies * share - (
        F.col("running_cap") - cap
    )
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    level = (
        cumulative.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(cap.cast("double"), weight * level)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "label", "source_size", "n_units", target.alias("target"), rate.alias("rate")
    )


def _round_probabilities(
    units: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each sampling unit's ``chance`` to 0 or 1, one reduction tree level at a time."""
    prob = F.col("chance")
    is_fractional = (prob > 0) & (prob < 1)
    is_pairable = is_fractional & (F.col("size") > 0)
    columns = units.columns
    level_outputs = []
    level = 0
    while fan_in**level < max_source_units:
        level += 1
        level_outputs.append(units.filter(~is_pairable))
        n_groups = F.ceil(F.col("n_units") / float(fan_in**level))
        group_id = F.pmod(
            F.xxhash64(F.lit("group"), F.lit(seed), F.lit(level), "key"), n_groups
        )
        # Pair long documents first so that the residual tends to be a short one.
        member = F.struct(
            (-F.col("size") * F.col("n_rows")).alias("order"),
            _deterministic_uniform(seed, level).alias("draw"),
            "key",
            "size",
            "n_rows",
            "chance",
        )
        units = materialise(
            units.filter(is_pairable)
            .groupBy("label", "n_units", group_id)
            .agg(F.sort_array(F.collect_list(member)).alias("members"))
            .select(
                "label", "n_units", F.inline(_apply_pivotal_sampling(F.col("members")))
            )
            .select(*columns)
        )
    # Only each source's final residual and zero-word texts can still be fractional here.
    sampled = (_deterministic_uniform(seed, 0) < prob).cast("double")
    return reduce(DataFrame.union, [*level_outputs, units]).withColumn(
        "chance", sampled
    )


def _apply_pivotal_sampling(members: Column) -> Column:
    """Pair each member with the running residual, leaving at most one fractional probability."""

    def n_words(member: Column) -> Column:
        return member["size"] * member["n_rows"]

    def make_state(residual: Column, prob: Column, selected: Column) -> Column:
        return F.struct(
            residual.alias("holder"), prob.alias("chance"), selected.alias("winners")
        )

    def round_pair(acc: Column, index: Column) -> Column:
        residual = members[acc["holder"]]
        current = members[index]
        residual_mass = acc["chance"] * n_words(residual)
        mass = residual_mass + current["chance"] * n_words(current)
        upper = F.least(mass, n_words(residual))
        lower = F.greatest(mass - n_words(current), F.lit(0.0))
        # Move the residual's mass to its upper or lower bound, preserving its expected value.
        residual_increases = current["draw"] * (upper - lower) < residual_mass - lower
        ordered_pair = F.when(residual_increases, F.array(acc["holder"], index))

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            excess = mass - n_words(members[receiver])
            selected = acc["winners"]
            receiver_selected = make_state(
                donor,
                excess / n_words(members[donor]),
                F.array_append(selected, receiver),
            )
            donor_rejected = make_state(
                receiver, mass / n_words(members[receiver]), selected
            )
            return F.when(excess >= 0, receiver_selected).otherwise(donor_rejected)

        return let(ordered_pair.otherwise(F.array(index, acc["holder"])), transfer_mass)

    def finalise(acc: Column) -> Column:
        def update_probability(member: Column, index: Column) -> Column:
            is_selected = F.array_contains(acc["winners"], index).cast("double")
            prob = F.when(index == acc["holder"], acc["chance"]).otherwise(is_selected)
            return member.withField("chance", prob)

        return F.transform(members, update_probability)

    initial_state = make_state(
        F.lit(0), members[0]["chance"], F.array().cast("array<int>")
    )
    return F.aggregate(
        index_range(F.lit(1), F.size(members)), initial_state, round_pair, finalise
    )


def _deterministic_uniform(seed: int, level: int) -> Column:
    """Hash the row key to a uniform value in [0, 1), so task retries draw the same value."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit(level), "key"), 11
    ) / float(1 << 53)
