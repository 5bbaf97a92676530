"""Preference pairs in a chat format: a shared prompt and two masked completions.

A chosen and a rejected conversation with the same id usually begin alike.
The turns up to their first difference are rendered once, as the prompt; the
rest follows for each side, with the spans that the loss counts on.

:func:`format_preferences` gives one record per conversation, and
:func:`rendered_turns` the turns it consists of, for conversations too long
to hold as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before the role, between role and text, and after the text.
OPENING, HEADER_END, CLOSING = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    return rows.groupBy("conv_id", "turn").agg(F.min(said).alias(side))


def _plain(text: Column) -> Column:
    """``text`` with a blank inside anything that looks like a turn marker."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def rendered_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``turn``, ``role``, ``rendered``, ``loss_start`` and ``loss_end``.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  ``part`` is ``prompt``, ``chosen`` or ``rejected``.
    Read by ``turn``, the prompt's rows and then those of one side make that
    side's conversation.  The loss counts on ``rendered`` from character
    ``loss_start`` up to ``loss_end``, in a completion's assistant turns only;
    elsewhere both are NULL.

    A NULL role or text counts as empty.  Rows without ``conv_id`` or ``turn``
    are left out.  Of rows that repeat a turn, the smallest role and text
    stays.  Equal conversations have a prompt only.
    """
    both = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), ["conv_id", "turn"], "full")
    first = both.filter(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("conv_id").agg(F.min("turn").alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    sides = [F.struct(F.lit(side).alias("part"), F.col(side).alias("said")) for side in ("chosen", "rejected")]
    parts = F.when(shared, F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(F.array(*sides))
    rows = both.join(first, "conv_id", "left").select("conv_id", "turn", F.inline(parts)).filter("said IS NOT NULL")

    header = F.concat(F.lit(OPENING), _plain(F.col("said.role")), F.lit(HEADER_END))
    rendered = F.concat(header, _plain(F.col("said.text")), F.lit(CLOSING))
    trained = (F.col("part") != "prompt") & (F.col("said.role") == TRAINED_ROLE)
    return rows.select(
        "conv_id",
        "part",
        "turn",
        F.col("said.role").alias("role"),
        rendered.alias("rendered"),
        F.when(trained, F.length(header)).alias("loss_start"),
        F.when(trained, F.length(rendered)).alias("loss_end"),
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``conv_id``, ``prompt``, ``chosen``, ``rejected``, ``chosen_loss`` and ``rejected_loss``: a record per conversation.

    ``prompt`` and either completion make that side's whole conversation.  A
    completion's ``_loss`` lists the spans (``start``, ``end`` in characters
    of the completion) that are trained on; all else is masked.  Turns are
    taken as :func:`rendered_turns` does, so equal conversations have empty
    completions.
    """
    before = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0))
    spans = F.when(F.col("loss_start").isNotNull(), F.struct((offset + F.col("loss_start")).alias("start"), (offset + F.col("loss_end")).alias("end")))
    turns = rendered_turns(chosen, rejected).select("conv_id", "part", "turn", "rendered", spans.alias("span"))

    def of(part: str, value: str) -> Column:
        rows = F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("turn", value))))
        return F.transform(rows, lambda row: row[value])

    return turns.groupBy("conv_id").agg(
        *[F.array_join(of(part, "rendered"), "").alias(part) for part in ("prompt", "chosen", "rejected")],
        *[F.array_compact(of(part, "span")).alias(f"{part}_loss") for part in ("chosen", "rejected")],
    )
