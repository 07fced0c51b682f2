"""Mixing sources to target weights.

Leaves are the domain, language and source combinations. Their weights add up along the tree, and the
token budget flows down it in proportion. What a leaf cannot supply goes to its siblings first; only
what a whole language or domain cannot supply goes to its own siblings. Each leaf then contributes a
prefix of its documents in a seeded order, after as many whole passes as its share holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import materialize

ORDER_BITS = 12  # documents of a leaf are summed in 2**12 slices of the seeded order first


def word_count(text: str = "text") -> Column:
    """Words of a text, the default measure of tokens; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` over its nodes by ``weight``, none above its ``supply``; what a
    node cannot take is divided over the others in the same way."""
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(1))
    by_need = family.orderBy(F.col("supply") / F.col("weight"), "path")
    taken = F.coalesce(F.sum("supply").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("rate", (F.col("budget") - taken) / weight_left)
            .withColumn("full", F.col("supply") <= F.col("weight") * F.col("rate"))
            .withColumn("rate", F.first(F.when(~F.col("full"), F.col("rate")), ignorenulls=True).over(
                by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("budget", F.when(F.col("full"), F.col("supply"))
                        .otherwise(F.col("weight") * F.col("rate"))))


def divide_budget(leaves: DataFrame, levels: list[str], budget: Column) -> DataFrame:
    """``leaves`` (the columns ``levels``, a positive ``weight`` and a ``supply`` of tokens) with
    ``budget``, the tokens that each is to contribute. ``budget`` given is an aggregate over leaves."""
    above = leaves.agg(budget.cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[:depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("weight").cast("double").alias("weight"),
                                          F.sum("supply").cast("double").alias("supply"))
        nodes = nodes.join(above, parents) if parents else nodes.join(F.broadcast(above))  # one row
        above = _share(nodes.withColumn("path", F.struct(*path)), parents).select(*path, "budget")
    return leaves.join(above, levels)


def mix_sources(docs: DataFrame, *, levels: dict[str, Column], id_col: str = "doc_id",
                tokens: Column | None = None, weights: DataFrame | None = None, damping: float = 0.5,
                fraction: float = 1.0, most_epochs: int = 4, most_share: float | None = None,
                seed: int = 0) -> DataFrame:
    """The rows of ``docs`` to train on, with ``epoch`` (from 0), the pass a row is taken in.

    ``levels`` names the tree's levels from the top and says how to tell them from a row; null is a
    value of its own. The budget is ``fraction`` of all tokens. ``weights`` has the levels' columns and
    ``weight`` for each leaf; leaves it lacks, or with no positive weight, contribute nothing. Without
    it a leaf weighs its tokens to the power ``damping``. No document is taken more than
    ``most_epochs`` times, and no leaf contributes more than ``most_share`` times its weight's share of the
    budget, if that is given. A leaf stays below its share by less than one document. A leaf whose texts
    hold no tokens at all is taken once. Rows equal in id are taken together. Columns of ``docs`` are kept as they are; an ``epoch`` of their own is
    replaced."""
    names = [f"mix_{n}" for n in levels]
    keys = [F.coalesce(c.cast("string"), F.lit("\0")).alias(n) for n, c in zip(names, levels.values())]
    sizes = materialize(docs.select(F.col(id_col).alias("id"), *keys, (
        word_count() if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")).alias("n")), "mix")
    leaves = sizes.groupBy(*names).agg(F.sum("n").alias("tokens"))
    total = F.sum("tokens") * fraction
    if weights is None:
        leaves = leaves.withColumn("weight", F.pow(F.greatest("tokens", F.lit(1)), F.lit(damping)))
    else:
        own = weights.select(*[F.coalesce(F.col(n).cast("string"), F.lit("\0")).alias(k)
                               for n, k in zip(levels, names)], "weight")
        leaves = leaves.join(own, names, "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    empty = leaves.where("weight > 0 and tokens = 0").select(
        *names, F.lit(1).alias("passes"), F.lit(None).cast("long").alias("end"))
    leaves = leaves.where("tokens > 0")
    totals = leaves.agg(total.alias("t"), F.sum(F.greatest("weight", F.lit(0.0))).alias("all_weight"))
    usable = leaves.where("weight > 0").join(F.broadcast(totals))  # one row
    supply = (F.col("tokens") * most_epochs).cast("double")
    if most_share is not None:
        supply = F.least(supply, most_share * F.col("t") * F.col("weight") / F.col("all_weight"))
    usable = usable.withColumn("supply", supply)
    shares = (divide_budget(usable, names, F.least(F.max("t"), F.sum("supply")))
              .withColumn("passes", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
              .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("passes") * F.col("tokens")))
              .select(*names, "passes", "rest"))
    shares = materialize(shares, "mix-shares")

    place = F.xxhash64(F.lit(seed), F.col("passes"), F.col("id"))
    placed = (sizes.join(shares, names).withColumn("place", place)
              .withColumn("slice", F.shiftright("place", 64 - ORDER_BITS)))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed.groupBy(*names, "slice", "rest").agg(F.sum("n").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .where("before <= rest and before + n > rest").select(*names, "slice", "before"))
    inside = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (placed.join(slices, [*names, "slice"])
            .withColumn("upto", F.col("before") + F.sum("n").over(inside)).where("upto > rest")
            .groupBy(*names).agg(F.min("place").alias("end")))
    plan = materialize(shares.join(ends, names, "left").select(*names, "passes", "end").union(empty), "mix-plan")

    columns = [c for c in docs.columns if c != "epoch"]
    taken = F.col("passes") + F.when(F.xxhash64(F.lit(seed), F.col("passes"), F.col(id_col))
                                     < F.col("end"), 1).otherwise(0)
    taken = F.least(taken, F.lit(most_epochs))  # rows without tokens fit after the last pass, too
    return (docs.select(*columns, *keys).join(plan, names).withColumn("mix_taken", taken)
            .where("mix_taken > 0")
            .select(*columns, F.explode(F.sequence(F.lit(0), F.col("mix_taken") - 1)).alias("epoch")))
