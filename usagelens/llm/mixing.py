"""Mixing sources to target weights.

Weights belong to a tree of groups, such as domain, language and source. A
token budget runs down from the root: each group's share follows its weight
among its siblings, but no group gets more than its documents can give in
``max_epochs`` readings. What a group can't use goes to its siblings first, and
only what all of them can't use goes to the groups further up.

A leaf then reads its documents in whole epochs, and for the rest of its budget
the first documents of a seeded order. That order is cut by ranges of a hash,
so no task has to sort a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.stored import fresh, stored

WORD = r"[^\x20\x09-\x0D]+"

#: Hash ranges that a leaf's documents are counted in; only the range in which
#: the budget ends is sorted.
RANGE_BITS = 16


def _path(levels: Sequence[Column], depth: int) -> Column:
    """The group at ``depth`` as text; null and empty names stay apart."""
    return F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in levels[:depth]]))


def leaf_budgets(leaves: DataFrame, depth: int, budget: int | Column, max_epochs: float) -> DataFrame:
    """Tokens that every leaf may give.

    ``leaves`` has ``p1`` to ``p<depth>`` (the paths of the groups), ``w1`` to
    ``w<depth>`` (their weights among siblings) and ``tokens``. Siblings share
    by weight; those whose tokens end first are filled, and the others share
    what is left, which one pass over the siblings in order of tokens per
    weight settles.
    """
    # What lies below a group of weight 0 can't be used by the groups above it either.
    leaves = leaves.where(" and ".join(f"w{k} > 0" for k in range(1, depth + 1)))
    level = leaves.agg((F.sum("tokens") * max_epochs).alias("room")).select(
        F.lit("").alias("parent"), F.least(F.lit(budget) if isinstance(budget, int) else budget, F.col("room")).alias("given")
    )
    for k in range(1, depth + 1):
        above = F.col(f"p{k - 1}") if k > 1 else F.lit("")
        nodes = leaves.groupBy(above.alias("parent"), F.col(f"p{k}").alias("node")).agg(
            (F.sum("tokens") * max_epochs).alias("room"), F.max(f"w{k}").alias("weight")
        )
        order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        shared = (
            nodes.join(level, "parent")
            .withColumn("left", F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
            .withColumn("rate", F.col("left") / F.sum("weight").over(after))
            # The first group that isn't emptied sets the rate of all after it.
            .withColumn("open", F.when(F.col("rate") * F.col("weight") < F.col("room"), F.col("rate")))
            .withColumn("fill", F.first("open", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        )
        level = shared.select(
            F.col("node").alias("parent"), F.least(F.coalesce(F.col("fill") * F.col("weight"), F.col("room")), F.col("room")).alias("given")
        )
    return level.select(F.col("parent").alias("leaf"), F.col("given").alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with the number of times each document is read (``copies``).

    ``levels`` names the tree's levels from the root down and gives the column
    of each; ``weights[level][name]`` is a group's weight among its siblings (1
    if not given, 0 to leave it out). The budget is ``budget_share`` times the
    words of all documents. Documents read no time are left out.

    Null texts have no words and are left out, as are empty ones. Null group
    names form a group. Rows of one ``doc_id`` share their place in the order.
    A column of ``docs`` called ``copies`` is replaced.
    """
    columns, depth = list(levels.values()), len(levels)
    names = [fresh(docs.columns, n) for n in ("mix_leaf", "mix_place")]
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sizes = stored(
        docs.select(
            *[_path(columns, k).alias(f"p{k}") for k in range(1, depth + 1)],
            *[
                F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in named.items() for x in kv]), c.cast("string")) if (named := weights.get(level)) else F.lit(None), F.lit(1.0)).cast("double").alias(f"w{k}")
                for k, (level, c) in enumerate(levels.items(), 1)
            ],
            place.alias("place"),
            F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))).cast("long").alias("tokens"),
        ).where("tokens > 0"),
        "mix-sizes",
    ).withColumnRenamed(f"p{depth}", "leaf")

    group = ["leaf", *[f"p{k}" for k in range(1, depth)], *[f"w{k}" for k in range(1, depth + 1)]]
    ranges = stored(
        sizes.groupBy(*group, F.shiftright("place", 64 - RANGE_BITS).alias("range")).agg(F.sum("tokens").alias("tokens")), "mix-ranges"
    )
    leaves = ranges.groupBy(*group).agg(F.sum("tokens").cast("double").alias("tokens")).withColumn(f"p{depth}", F.col("leaf"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    given = stored(
        leaf_budgets(leaves, depth, int(total * budget_share), max_epochs)
        .join(leaves.select("leaf", "tokens"), "leaf")
        .select("leaf", F.floor(F.col("budget") / F.col("tokens")).alias("epochs"), (F.col("budget") % F.col("tokens")).alias("rest")),
        "mix-budgets",
    )

    # The range in which a leaf's last, partial epoch ends, then the place in it.
    so_far = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("range"))
    ends = (
        ranges.withColumn("upto", so_far)
        .join(given, "leaf")
        .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest")))
        .select("leaf", "range", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest"))
    )
    inside = sizes.select("leaf", "place", "tokens", F.shiftright("place", 64 - RANGE_BITS).alias("range")).join(ends, ["leaf", "range"])
    within = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    last = inside.withColumn("upto", within).where("upto <= rest").groupBy("leaf").agg(F.max("place").alias("last"))
    cuts = stored(
        given.join(ends.select("leaf", "range"), "leaf", "left")
        .join(last, "leaf", "left")
        .select(
            F.col("leaf").alias(names[0]),
            "epochs",
            F.coalesce("last", F.shiftleft(F.col("range").cast("long"), 64 - RANGE_BITS) - 1).alias(names[1]),
            (F.col("range") == -(1 << (RANGE_BITS - 1))).alias("first"),
            F.col("last").isNull().alias("none"),
        ),
        "mix-cuts",
    )
    cut = F.struct("epochs", names[1], "first", "none").alias("mix")
    kept = [F.col(c) for c in docs.columns if c.lower() != "copies"]
    joined = docs.withColumn(names[0], _path(columns, depth)).join(cuts.select(names[0], cut), names[0])
    partial = (place <= F.col(f"mix.{names[1]}")) & ~(F.col("mix.first") & F.col("mix.none"))
    copies = F.col("mix.epochs") + F.coalesce(partial.cast("int"), F.lit(0))
    has_words = F.col("text").rlike(WORD)
    return joined.where((copies > 0) & has_words).select(*kept, copies.cast("int").alias("copies"))
