"""Preference pairs for training chat models: one shared prompt and two masked completions.

A pair is two conversations, a chosen and a rejected one.  The turns they have in common from the
start are the prompt, written once; what follows are the completions, cut into segments that say
whether a model trains on them.  Only the words of the assistant are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def preference_segments(chosen: DataFrame, rejected: DataFrame, *, pair_col: str = "conv_id",
                        trained_role: str = "assistant") -> DataFrame:
    """A row for each turn of a pair: ``part`` (prompt, chosen or rejected), ``turn``, texts.

    Both tables have ``turn``, ``role`` and ``text`` beside the pair's id.  The prompt ends before
    the first turn that is not the same in both.  ``head`` is the turn's opening, ``body`` its
    words and closing; ``trained`` marks bodies that count in the loss.  NULL roles count as user
    and NULL texts as empty; rows that repeat count once; one turn with several texts keeps them
    all; rows without pair or turn belong to no conversation and are left out.
    """
    def turns(table: DataFrame, side: str) -> DataFrame:
        return table.where(F.col(pair_col).isNotNull() & F.col("turn").isNotNull()).select(
            F.col(pair_col).alias("pair_id"), "turn", F.coalesce("role", F.lit("user")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"), F.lit(side).alias("side"))

    both = (turns(chosen, "chosen").union(turns(rejected, "rejected"))
            .groupBy("pair_id", "turn", "role", "text").agg(F.collect_set("side").alias("sides")))
    parts = both.groupBy("pair_id").agg(
        F.min(F.when(F.size("sides") < 2, F.col("turn"))).alias("differs"))
    in_prompt = F.col("differs").isNull() | (F.col("turn") < F.col("differs"))
    return both.join(parts, "pair_id").select(
        "pair_id", F.explode(F.when(in_prompt, F.array(F.lit("prompt"))).otherwise(F.col("sides")))
        .alias("part"), "turn", F.concat(F.lit(START), "role", F.lit("\n")).alias("head"),
        F.concat("text", F.lit(END)).alias("body"),
        (~in_prompt & (F.col("role") == trained_role)).alias("trained"))


def preference_examples(chosen: DataFrame, rejected: DataFrame, *, pair_col: str = "conv_id",
                        trained_role: str = "assistant") -> DataFrame:
    """One row for each pair: ``pair_id``, ``n_shared`` turns, ``prompt``, and for ``chosen`` and
    ``rejected`` the completion's text and, in ``..._trained``, the spans to train on.

    A span is the offset of its first character in the completion and its length.  Conversations
    without a difference have empty completions.  A row holds a whole pair, as trainers read it;
    ``preference_segments`` gives the same without putting a pair together.
    """
    segments = preference_segments(chosen, rejected, pair_col=pair_col, trained_role=trained_role)
    pairs = segments.groupBy("pair_id").agg(*(
        F.sort_array(F.collect_list(F.when(F.col("part") == part, F.struct(
            "turn", "head", "body", "trained")))).alias(part)
        for part in ("prompt", "chosen", "rejected")))
    return pairs.select(
        "pair_id", F.size("prompt").alias("n_shared"), _joined("prompt").alias("prompt"),
        *(column for side in ("chosen", "rejected") for column in (
            _joined(side).alias(side), _spans(side).alias(f"{side}_trained"))))


def _joined(part: str) -> Column:
    return F.array_join(F.transform(part, lambda x: F.concat(x.head, x.body)), "")


def _spans(part: str) -> Column:
    """Offset and length of each trained body in the joined text of a part."""
    def step(state: Column, x: Column) -> Column:
        body = state.at + F.char_length(x.head)
        span = F.struct(body.alias("first"), F.char_length(x.body).alias("length"))
        return F.struct(
            (body + F.char_length(x.body)).alias("at"),
            F.when(x.trained, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<first:int,length:int>>").alias("spans"))
    return F.aggregate(part, start, step, lambda state: state.spans)
