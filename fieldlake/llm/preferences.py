"""Format chosen and rejected conversations as a shared prompt and two loss-masked completions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import first_true_name, is_true, alias_columns
from fieldlake.llm.frames import (
    common_prefix_length,
    null_to_empty,
    integer_divide,
    stage,
)
from fieldlake.operators.ordered import with_offset, with_ordinal

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def _defused(self, text: Column) -> Column:
        """Escape each marker with a space after its first character to prevent turn injection."""
        marker_pattern = "|".join(map(re.escape, (self.start, self.end)))
        has_marker = text.contains(self.start) | text.contains(self.end)
        escaped = F.regexp_replace(text, f"(?={marker_pattern})(.)", "$1 ")
        return F.when(has_marker, escaped).otherwise(text)

    def _opening(self, turn: Column) -> Column:
        role = F.replace(self._defused(turn["role"]), F.lit("\n"), F.lit(" "))
        return F.concat(F.lit(self.start), role, F.lit("\n"))

    def _body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn["text"]), F.lit(self.end))

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(self._opening(turn), self._body(turn), F.lit("\n"))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render``, with one digit per character.

        The digit is 1 for the text and end marker of ``trained_role`` turns, and 0 elsewhere.
        """

        def mask_turn(turn: Column) -> Column:
            mask_digit = F.when(turn["role"] == self.trained_role, "1").otherwise("0")
            return F.concat(
                F.repeat(F.lit("0"), F.length(self._opening(turn))),
                F.repeat(mask_digit, F.length(self._body(turn))),
                F.lit("0"),
            )

        return F.array_join(F.transform(turns, mask_turn), "")


def _aggregate_conversations(
    turns: DataFrame, part: Column, template: ChatTemplate, chunk_size: int
) -> DataFrame:
    """Collect both conversations per ``(pair_id, part)``, along with their boundary positions.

    The boundaries are turn offsets within the full conversation: where the sides diverge
    (``fork``), where each side ends, and where its trained turns end. Each is computed from this
    part alone and is null if the part has no such position.
    """
    message = F.struct("role", "text").alias("said")
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", message
    )
    conversations = {
        side: F.sort_array(F.collect_set(F.when(F.col("side") == side, sortable_turn)))[
            "said"
        ]
        for side in SIDES
    }
    (chosen, rejected), part_offset = map(F.col, SIDES), F.col("part") * chunk_size

    def get_trained_end(turn: Column, index: Column) -> Column:
        return F.when(turn["role"] == template.trained_role, part_offset + index + 1)

    boundaries = {
        "fork": F.when(
            chosen != rejected, part_offset + common_prefix_length(chosen, rejected)
        )
    }
    for side in SIDES:
        boundaries[f"{side}_end"] = F.when(F.size(side) > 0, part_offset + F.size(side))
        boundaries[f"{side}_trained"] = F.array_max(F.transform(side, get_trained_end))
    grouped = turns.groupBy("pair_id", part.cast("long").alias("part"))
    return grouped.agg(*alias_columns(**conversations)).withColumns(boundaries)


def _aggregate_in_chunks(
    turns: DataFrame, template: ChatTemplate, chunk_size: int
) -> DataFrame:
    """Apply ``_aggregate_conversations`` to parts of ``chunk_size`` turns per side.

    Boundaries are aggregated over the whole pair and joined back to every part.
    """
    distinct_turns = (
        turns.filter(F.col("side").isin(*SIDES))
        .distinct()
        .withColumn("turns", F.lit(1))
    )
    ordered = with_ordinal(
        distinct_turns, "pair_id", "side", F.asc_nulls_last("turn"), "role", "text"
    )
    ranked = with_offset(ordered, ["pair_id", "side"], "place", "turns")
    parts = stage(
        _aggregate_conversations(
            ranked, integer_divide("offset", chunk_size), template, chunk_size
        )
    )
    end_aggs = {
        f"{side}_{suffix}": F.max(f"{side}_{suffix}")
        for side in SIDES
        for suffix in ("end", "trained")
    }
    pair_stats = parts.groupBy("pair_id").agg(
        *alias_columns(fork=F.min("fork"), **end_aggs, n_parts=F.count("*"))
    )
    return parts.select("pair_id", "part", *SIDES).join(stage(pair_stats), "pair_id")


def _parts(turns: DataFrame, template: ChatTemplate, chunk_size: int) -> DataFrame:
    turn_counts = turns.filter(F.col("side").isin(*SIDES)).groupBy("pair_id").count()
    long_pairs = stage(
        turn_counts.filter(F.col("count") > len(SIDES) * chunk_size).drop("count")
    )
    short_pairs = _aggregate_conversations(
        turns.join(long_pairs, "pair_id", "left_anti"), F.lit(0), template, chunk_size
    )
    short_pairs = short_pairs.withColumn("n_parts", F.lit(1).cast("long"))
    if long_pairs.isEmpty():
        return short_pairs
    return short_pairs.unionByName(
        _aggregate_in_chunks(
            turns.join(long_pairs, "pair_id", "left_semi"), template, chunk_size
        )
    )


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 4096
) -> DataFrame:
    """Build one training example per pair from ``(pair_id, side, turn, role, text)`` rows.

    ``side`` is ``chosen`` or ``rejected``. The ``n_prompt_turns`` leading turns whose role and text
    match on both sides are rendered once as ``prompt``. The remaining turns form the ``chosen`` and
    ``rejected`` completions. ``chosen_mask`` and ``rejected_mask`` have one digit per character, 1
    where loss applies, and can be converted to token masks using a tokenizer's offsets. ``fault``
    is null for a valid pair, otherwise ``missing_side``, ``identical`` or ``nothing_to_train``;
    invalid pairs are still returned.

    Nothing is truncated. A pair averaging more than ``turns_per_row`` turns per side is split into
    ``n_parts`` rows so that no task holds the entire pair. Concatenating these in ``part`` order
    reproduces the unsplit row exactly, and each carries that row's ``fault``.

    Null text is treated as empty and a null role as ``unknown``. Turns are ordered by number, nulls
    last, with ties broken by role and text; duplicate rows count once. Rows with a null ``pair_id``
    are dropped, and rows with any other ``side`` are excluded from both conversations. Other
    columns are ignored, and empty input produces empty output.
    """
    divergence = F.col("fork")
    n_prompt_turns = F.col("n_prompt_turns")
    message_cols = alias_columns(
        role=F.coalesce("role", F.lit("unknown")), text=null_to_empty("text")
    )
    paired_turns = turns.select("pair_id", "side", "turn", *message_cols).filter(
        "pair_id IS NOT NULL"
    )
    prefix_length = F.least(
        F.size("chosen"), divergence - F.col("part") * turns_per_row
    )
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in SIDES
    }
    chosen_trainable, rejected_trainable = (
        is_true(F.col(f"{side}_trained") > divergence) for side in SIDES
    )
    parts = _parts(paired_turns, template, turns_per_row)
    return parts.withColumn(
        "n_prompt_turns", F.greatest(prefix_length, F.lit(0)).cast("int")
    ).select(
        "pair_id",
        "part",
        "n_parts",
        n_prompt_turns,
        template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        first_true_name(
            missing_side=F.expr("chosen_end IS NULL OR rejected_end IS NULL"),
            identical=divergence.isNull(),
            nothing_to_train=~(chosen_trainable & rejected_trainable),
        ).alias("fault"),
    )
