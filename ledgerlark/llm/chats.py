"""Chat transcripts for training, without snapshots of unfinished conversations.

Chat logs often store a conversation again after every turn, so one dialogue
appears as many conversations that are prefixes of each other. A rolling hash
over the turns names every prefix; a conversation whose whole hash is also the
hash of a shorter prefix of another one is a snapshot and goes. What remains
is rendered as one text per conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table, text_or_empty

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
UNKNOWN_ROLE = "unknown"


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Turns with ``n_turns``, ``prefix`` and ``is_last``.

    ``prefix`` is a 128-bit hash of the conversation up to and including the
    turn: turns are hashed with their place and combined by exclusive or, so the
    hash rolls along a running window. Turns are ordered by number, nulls first;
    exact repeats of a turn count once, and different turns that share a number
    are all kept, ordered by role and text.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty("text").alias("text"),
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(
        "*",
        F.row_number().over(order).alias("n_turns"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_last"),
    )
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = ("n_turns", "role", "text")
    halves = [
        F.bit_xor(F.xxhash64(*place)).over(rolling),
        F.bit_xor(F.xxhash64(F.lit("second half"), *place)).over(rolling),
    ]
    return placed.withColumn("prefix", F.struct(*(h.alias(n) for n, h in zip("ab", halves, strict=True))))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv_id) of the conversations that no other one continues.

    Of equal conversations the one with the smallest id stays.
    """
    whole = (
        prefixes.where("is_last")
        .groupBy("prefix", "n_turns")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    continued = prefixes.where("not is_last").select("prefix", "n_turns").distinct()
    return whole.join(continued, ["prefix", "n_turns"], "left_anti").select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: its number of turns and its text in chat markup.

    Chat markup inside a message is broken up by a space, so that a message
    cannot open or close a turn.
    """
    message = F.replace(F.col("text"), F.lit("<|"), F.lit("< |"))
    role = F.regexp_replace("role", r"[<|>\s]+", "_")
    turn = F.concat(F.lit(TURN_START), role, F.lit("\n"), message, F.lit(TURN_END + "\n"))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("n_turns", turn.alias("turn")))).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.turn", "").alias("text"),
        )
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) for every maximal conversation.

    Takes conv_id, turn, role and text; other columns are ignored. A null role
    reads as "unknown" and a null text as empty. Rows with a null conv_id belong
    to no conversation and are left out. An empty table gives an empty result.
    """
    prefixes = turn_prefixes(conversations.where("conv_id is not null"))
    kept = prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi")
    return render(kept)


def rendered_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return format_chats(read_table(spark, tables, "conversations"))
