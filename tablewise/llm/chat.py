"""Chat conversations as training texts, without snapshots of longer ones.

Chat logs often store a conversation again after every turn.  A rolling hash over
the turns so far marks each state of a conversation; one whose last state is an
earlier state of another is a snapshot and is dropped by an anti-join before any
text is put together.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.tables import read_table, written

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, turns, state (128 bits over the turns so far) and last, for each distinct turn.

    Two 64-bit hashes of every turn's number, role and text are combined by
    exclusive or as the window runs.
    """
    content = ["role", "text", F.col("role").isNull(), F.col("text").isNull()]
    own = (turns.select("conv_id", "turn", *(F.xxhash64(F.lit(seed), *content).alias(f"h{seed}") for seed in (1, 2))).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    numbered = own.withColumn("turns", F.row_number().over(order)).withColumn("last", F.lead(F.lit(1)).over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*(F.bit_xor(F.xxhash64("turns", f"h{seed}")).over(so_far).alias(f"s{seed}") for seed in (1, 2)))
    return numbered.select("conv_id", "turns", state.alias("state"), "last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turns and copies of the conversations that no other one continues.

    Of equal conversations the one with the smallest id stays; ``copies`` counts them.
    """
    prefixes = written(turn_prefixes(turns), "conversation-states")
    complete = (prefixes.where("last").groupBy("turns", "state")
                .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    continued = prefixes.where("not last").select("turns", "state").distinct()
    return complete.join(continued, ["turns", "state"], "left_anti").select("conv_id", "turns", "copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, turns, copies, text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are put in the order of their number, then of role and text.  A turn that is
    repeated in full counts once, a null role is written as ``unknown`` and a null
    text as nothing.  Rows without a conversation id are left out.  Markers inside
    texts are broken up, so that a text can't end its own turn.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
    plain = lambda column, default: F.replace(F.coalesce(column, F.lit(default)), F.lit("<|"), F.lit("< |"))
    before, between, after = TURN.replace("{text}", "{role}").split("{role}")
    rendered = lambda x: F.concat(F.lit(before), plain(x.role, "unknown"), F.lit(between), plain(x.text, ""), F.lit(after))
    kept = maximal_conversations(turns)
    texts = (turns.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("all")))  # one conversation
    return texts.join(kept, "conv_id").select("conv_id", "turns", "copies", F.array_join(F.transform("all", rendered), "").alias("text"))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all conversations that aren't snapshots of longer ones."""
    return format_chats(read_table(spark, data_dir, "conversations"))
