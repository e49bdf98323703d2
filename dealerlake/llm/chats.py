"""Training texts from logged conversations.

A logger that saves a conversation after every turn leaves snapshots that are
beginnings of longer ones.  Hashes that roll over the turns identify every
beginning; a conversation that equals the beginning of another goes, and the
maximal ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What stands around a turn: {role} and {text} are filled in.
TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turn_hash(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("")) for c in columns], *[F.col(c).isNull() for c in columns])


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, length, low, high, whole) for every beginning of every
    conversation: a 128-bit hash of its turns, rolled on by one turn at a time.

    Turns follow their number; equal rows count once, and different rows under
    one number follow their hashes.
    """
    # Moved once by conversation; all that follows stays in place.
    turns = turns.select("conv_id", "turn", _turn_hash(1, "role", "text").alias("x"), _turn_hash(2, "role", "text").alias("y"))
    turns = turns.repartition("conv_id").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "x", "y")
    turns = turns.withColumn("length", F.row_number().over(order))
    rolled = lambda c: F.bit_xor(F.xxhash64("length", c)).over(order)
    return turns.select("conv_id", "length", rolled("x").alias("low"), rolled("y").alias("high"),
                        F.lead("length").over(order).isNull().alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, copies) of the conversations that no other one continues.  Of
    equal conversations the least conv_id stays, and ``copies`` counts them."""
    found = beginnings(turns)
    same = ["length", "low", "high"]
    whole = found.where("whole").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = found.where("not whole").select(*same).distinct()
    return whole.join(continued, same, "left_anti").select("conv_id", "copies")


def render(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, n_turns, text) of every conversation, its turns in order."""
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    pieces = F.struct("turn", _turn_hash(1, "role", "text").alias("x"), _turn_hash(2, "role", "text").alias("y"), "role", "text")
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(pieces)).alias("turns"))
    text = lambda t: F.concat(F.lit(before), F.coalesce(t.role, F.lit("")), F.lit(between), F.coalesce(t.text, F.lit("")), F.lit(after))
    return talks.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", text), "").alias("text"))


def chat_texts(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One training text for every maximal conversation of (conv_id, turn, role,
    text): conv_id, n_turns, copies and text.

    Turns without a conv_id belong to no conversation and are left out.  A null
    role or text is rendered empty.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    kept = maximal_conversations(turns)
    return render(turns.join(kept, "conv_id", "left_semi"), template).join(kept, "conv_id").select("conv_id", "n_turns", "copies", "text")
