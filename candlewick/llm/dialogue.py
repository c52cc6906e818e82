"""Training texts from dialogues, one for each participant's point of view.

Every participant is the assistant once: that person's messages become assistant
turns to learn from, and all others speak as named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def perspectives(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``speaker``, the rendered ``text`` and the ``mask`` of what to learn.

    ``mask`` lists start and end (in characters) of the speaker's own words and
    the end mark after them.  System messages set the scene: they are shown to all
    and are nobody's point of view.  Each view is one row with the whole
    dialogue, however long, so that every answer stands after all it refers to.

    Messages go by turn, then role and text where turns tie; repeated rows count
    once.  A null text is an empty message, a null role the speaker ``unknown``,
    and messages without a turn come first.  Rows without a ``conv_id`` form one
    dialogue.  Marks inside a text are broken by a space, so no message can pose as another's.
    """
    rows = messages.select(
        "conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).distinct()
    speakers = rows.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    name = F.regexp_replace("role", r"[\s<>|]+", "_")
    head = F.when(own, "<|assistant|>").when(F.col("role") == "system", "<|system|>").otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>")))
    turn = F.struct("turn", "role", "text", own.alias("own"), head.alias("head"), F.concat("text", F.lit("<|end|>")).alias("body"))
    views = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).groupBy("conv_id", "speaker").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("mask"))

    def step(done, t):
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        mine = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(t["own"], F.concat(done["mask"], mine)).otherwise(done["mask"]).alias("mask"))

    return views.select(
        "conv_id", "speaker", F.size("turns").alias("n_turns"),
        F.concat(F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "\n"), F.lit("\n")).alias("text"),
        F.aggregate("turns", begin, step, lambda done: done["mask"]).alias("mask"))
