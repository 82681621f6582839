"""Mixing sources to target weights with a hierarchical token budget.

Documents belong to the leaves of a tree, say domain, language, source.  Each
node's budget is shared among its children by weight.  A child that can't use its
share leaves the rest to its siblings; only what all of them can't use goes to
their parent's siblings.  Each leaf then takes the first documents, up to its
budget, of seeded orders of its documents, one order per epoch.

Only DataFrame functions are used.  Texts are never shuffled: the plan is a small
table with one row per leaf, and a leaf of any size is cut by the value of a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.tables import free_name, read_table, written

LEVELS = ("domain", "lang", "source")

#: Target weights by level and value, relative to siblings; others weigh 1.
WEIGHTS = {
    "domain": {"short": 1.0, "article": 4.0, "long": 3.0},
    "lang": {"en": 3.0},
}

#: Hash values fall into this many ranges, so that one range of a leaf is a small part of it.
RANGE_BITS = 16


def domain(text: Column) -> Column:
    """Domain of a text by its length: short notes, articles and long reads behave differently in training."""
    size = F.length(F.coalesce(text, F.lit("")))
    return F.when(size < 1000, "short").when(size < 8000, "article").otherwise("long")


def token_estimate(text: Column) -> Column:
    """About one token per four bytes, and one at least."""
    return F.ceil((F.octet_length(F.coalesce(text, F.lit(""))) + 1) / F.lit(4)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    weight = F.lit(1.0)
    for value, w in weights.get(level, {}).items():
        weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], weights: dict, share: float, epochs: int) -> DataFrame:
    """Add ``budget`` to leaves with their ``supply`` of tokens.

    ``share`` is the budget of the whole tree as a part of all tokens; a leaf's
    documents are used ``epochs`` times at most.  A node of weight 0 gets nothing.
    """
    budgets = leaves.groupBy().agg((F.sum("supply") * share).alias("budget"))
    parents: list[str] = []
    for level in levels:
        path = [*parents, level]
        nodes = (leaves.groupBy(*path).agg((F.sum("supply") * epochs).cast("double").alias("capacity"))
                 .withColumn("weight", _weight(level, weights)).where("weight > 0"))
        # One row in all at the root, afterwards one per parent.
        nodes = nodes.join(budgets, parents) if parents else nodes.join(F.broadcast(budgets))
        # The fill level that uses up the budget: children fill in the order in which they run out.
        order = Window.partitionBy(*(parents or [F.lit(0)])).orderBy(F.col("capacity") / F.col("weight"), level)
        used = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        fill = F.max("fill").over(Window.partitionBy(*(parents or [F.lit(0)]))) * F.col("weight")
        budgets = (nodes.withColumn("fill", (F.col("budget") - used) / open_weight)
                   .select(*path, F.when(F.col("capacity") <= fill * (1 + 1e-9), F.col("capacity")).otherwise(fill).alias("budget")))
        parents = path
    return leaves.join(budgets, list(levels))


def _position(seed: int, epoch: Column | str) -> Column:
    """Place of a document in an epoch's order; rows that repeat an id share it."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def mixing_plan(sizes: DataFrame, levels: tuple[str, ...], weights: dict, share: float, epochs: int, seed: int) -> DataFrame:
    """One row per leaf: how many whole epochs it gives, and the last position of the epoch after them.

    ``sizes`` has doc_id, tokens and the levels of every document.
    """
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("supply"))
    plan = written(leaf_budgets(leaves, levels, weights, share, epochs)
                   .withColumn("whole", F.floor(F.col("budget") / F.col("supply")).cast("int"))
                   .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply")), "mixing-budgets")
    placed = (sizes.join(plan.select(*levels, "whole", "rest"), list(levels))
              .withColumn("position", _position(seed, "whole"))
              .withColumn("range", F.shiftright("position", 64 - RANGE_BITS)))
    running = Window.partitionBy(*levels).orderBy("range")
    ranges = (placed.groupBy(*levels, "rest", "range").agg(F.sum("tokens").alias("size"))
              .withColumn("until", F.sum("size").over(running)))
    # Written, so that Spark knows its size and picks out the few documents of these ranges before it groups them.
    cut = written(ranges.where("until > rest").groupBy(*levels)
                  .agg(F.min(F.struct("range", (F.col("until") - F.col("size")).alias("before"))).alias("cut"))
                  .select(*levels, "cut.range", "cut.before"), "mixing-cuts")
    # Documents of the one range in which the budget runs out; one that is half inside still counts.
    taken = F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("position")) - F.col("tokens") / 2
    last = (placed.join(cut, [*levels, "range"]).withColumn("taken", taken).where("taken <= rest")
            .groupBy(*levels).agg(F.max("position").alias("inside")))
    before_range = F.shiftleft(F.col("range").cast("long"), 64 - RANGE_BITS)
    return (plan.join(cut, list(levels), "left").join(last, list(levels), "left")
            .select(*levels, "whole", F.coalesce("inside", before_range).alias("end"), F.col("inside").isNotNull().alias("at_end")))


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict = WEIGHTS, share: float = 0.8, epochs: int = 2, seed: int = 42,
        text_col: str = "text") -> DataFrame:
    """The selected rows of ``docs``, all columns, once per epoch that selects them, with the number of the ``epoch``.

    ``levels`` names the tree's levels from the root and how a row's value is found;
    null values form a node of their own.  Ties in the order and rows that repeat an
    id are selected together.  An empty table gives an empty result.  Where ``docs`` has
    a column ``epoch``, it stays and the number is in ``epoch_``.
    """
    names = tuple(free_name(docs, f"_{level}") for level in levels)
    chosen, epoch = free_name(docs, "plan"), free_name(docs, "epoch")
    placed = docs.select("*", *(F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in zip(names, levels.values())))
    sizes = written(placed.select("doc_id", *names, token_estimate(F.col(text_col)).alias("tokens")), "document-sizes")
    plan = written(mixing_plan(sizes, names, {name: weights[level] for name, level in zip(names, levels) if level in weights}, share, epochs, seed), "mixing-plan")
    plan = plan.select(*names, F.struct("whole", "end", "at_end").alias(chosen))
    of_plan = lambda field: F.col(chosen).getField(field)
    position = _position(seed, epoch)
    return (placed.join(plan, list(names)).withColumn(epoch, F.explode(F.sequence(F.lit(0), of_plan("whole"))))
            .where((F.col(epoch) < of_plan("whole")) | (position < of_plan("end")) | (of_plan("at_end") & (position == of_plan("end"))))
            .select(*docs.columns, epoch))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a training mix of 80 percent of the corpus's tokens, each used twice at most."""
    docs = read_table(spark, data_dir, "documents")
    levels = {"domain": domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    chosen = mix(docs, levels)
    return chosen.select("doc_id", "epoch", domain(F.col("text")).alias("domain"), "lang", "source", token_estimate(F.col("text")).alias("tokens"))
