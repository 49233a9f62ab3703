"""Draw a training mix in which every branch of a source tree gets its weight.

The tree is given by columns, outermost first (for example domain, language,
source).  A token budget is shared out from the root: at each level the children
of a node get it in proportion to their weights.  A child that can't use its share
(its texts times the allowed epochs are fewer) takes all it has, and its
shortage goes to its siblings; only what none of them can use is left to the
other branches above.  Each leaf then repeats its documents for whole epochs
and adds a prefix of one more epoch, shuffled by a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.session import table_path


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float
) -> DataFrame:
    """Add ``budget`` to leaves that have ``capacity``; see the module's text.

    ``weights``: for each level the weight of each value; values without one
    weigh 1.  Weights must be positive.
    """
    nodes = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        given = weights.get(level, {})
        if any(w <= 0 for w in given.values()):
            raise ValueError(f"weights of {level} must be positive")
        weight = reduce(lambda rest, item: F.when(F.col(level) == item[0], float(item[1])).otherwise(rest), given.items(), F.lit(1.0))
        path = list(levels[: depth + 1])
        # Children in the order in which they run out.  Those before the first that
        # doesn't take all they have; the others split the rest by weight.
        order = Window.partitionBy(*levels[:depth]).orderBy(F.col("capacity") / F.col("weight"), level)
        before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        children = (
            nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
            .withColumn("weight", weight)
            .withColumn("share", left / F.sum("weight").over(onward))
            .withColumn("share", F.when(F.col("share") * F.col("weight") < F.col("capacity"), F.col("share")))
            .withColumn("share", F.first("share", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select(*path, F.coalesce(F.col("share") * F.col("weight"), "capacity").alias("budget"))
        )
        nodes = nodes.drop("budget").join(children, path)
    return nodes


def mix_sources(
    df: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column,
    row_key: Column,
    budget: float | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    least_epochs: int = 0,
) -> DataFrame:
    """Return the drawn rows of ``df`` with the ``epoch`` (from 0) each is drawn for.

    ``levels``: name and value of each level of the tree, outermost first; null
    is the value ``(none)``.  ``tokens``: length of a row; null counts as 0.
    ``budget``: tokens to draw; by default as many as the table holds.  A leaf's last epoch
    takes rows while the tokens before them are within its budget, so that it
    exceeds the budget by less than one row.  A leaf without any tokens is taken
    once.  Every leaf is drawn for ``least_epochs``, even beyond its budget: with 1 no row is
    left out, and weights only settle what is repeated.  Repeated rows are drawn separately.  A column named ``epoch`` is replaced.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    kept = [c for c in df.columns if c.lower() != "epoch"]
    order = F.xxhash64(row_key, F.lit(seed))
    rows = df.select(
        F.struct(*(df[f"`{c}`"] for c in kept)).alias("row"),
        *(F.coalesce(value.cast("string"), F.lit("(none)")).alias(n) for n, value in zip(names, levels.values())),
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
        order.alias("order"),
        F.shiftrightunsigned(order, 52).cast("int").alias("bin"),
    )
    # Only the totals of 4,096 bins of each leaf's order are summed up in one place.
    bins = rows.groupBy(*names, "bin").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
    sizes = bins.groupBy(*names).agg(F.sum("tokens").alias("size"))
    sizes = sizes.withColumn("capacity", F.col("size") * F.lit(float(max_epochs)))
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    plan = leaf_budgets(sizes, names, {n: weights.get(level, {}) for n, level in zip(names, levels)}, budget)
    whole = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size") + 1e-9)).otherwise(1).cast("int")
    whole = F.greatest(whole, F.lit(least_epochs))
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("size"))
    bins = bins.join(plan, names).select(*names, "bin", "before", "whole", "rest")

    inside = Window.partitionBy(*names, "bin").orderBy("order", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    copies = F.col("whole") + (before < F.col("rest") - 0.5).cast("int")
    return (
        rows.join(bins, [*names, "bin"])
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
    )


def document_levels(prefix: str = "") -> dict[str, Column]:
    """The tree of the documents: long or short form, then language, then source.

    ``prefix``: path of the struct that holds the columns, with its dot.
    """
    long_form = F.coalesce(F.octet_length(f"{prefix}text"), F.lit(0)) >= 2000
    return {
        "form": F.when(long_form, "long").otherwise("short"), "lang": F.col(f"{prefix}lang"), "source": F.col(f"{prefix}source"),
    }


#: Target weights of the training mix; everything not named weighs 1.
MIX_WEIGHTS = {"form": {"long": 4.0, "short": 1.0}, "lang": {"en": 4.0}}


def word_count(text: str) -> Column:
    """Words of a text, as an estimate of its tokens."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, each drawn at most four times."""
    documents = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", *(c.alias(n) for n, c in document_levels().items()), word_count("text").alias("tokens")
    )
    levels = {n: F.col(n) for n in document_levels()}
    return mix_sources(documents, levels, MIX_WEIGHTS, F.col("tokens"), F.col("doc_id"), max_epochs=4)
