"""Convert a log of chat turns into training text using only built-in Spark expressions.

Chat services often log a conversation again each time it grows. To deduplicate these snapshots, a rolling hash
is computed for every prefix, and an anti-join drops conversations whose full hash matches a proper prefix of
another. Only the remaining (maximal) conversations are rendered.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a null
``conv_id`` are dropped. A null role defaults to ``unknown`` and a null text to the empty string.
Turns are sorted by turn number (nulls first), then by role and the text's SHA-256. Duplicate rows count once.
Text is never truncated, and empty input produces an empty result.

Conversations are split into parts of ``part_turns`` turn numbers, so a very long one is spread across tasks.
Tied, null or negative turn numbers and duplicate rows can still cause skew. If a part has more than four times
``part_turns`` rows, that conversation's turns are renumbered from 0, preserving their order.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned
from spoolway.llm.support.expressions import running
from spoolway.llm.support.frames import materialize_with_cleanup
from spoolway.operators.joins import lookup_join
from spoolway.operators.ordering import with_row_number

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER_COLUMNS = ["turn", "role", "digest"]
_MAX_SKEW_FACTOR = 4
# Two independent 64-bit hashes form a 128-bit hash.
_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML.

    Markers inside a role or text are escaped by inserting a space, so that content cannot inject a fake turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), self._defused(role), F.lit("\n"))

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closing + "\n"))

    def _defused(self, content: Column) -> Column:
        for marker in filter(None, (self.opening, self.closing)):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            )
        return content


def find_maximal_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and ``part`` for conversations that are not a proper prefix of another.

    Conversations are compared by role and text, not turn number. Among duplicates, the smallest id is kept.
    """
    return _find_maximal_parts(_split_into_parts(turns, part_turns))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    Loss spans are zero-based, end-exclusive code point ranges covering the trained role's messages, including
    the closing marker. A conversation with turn numbers of ``part_turns`` or more spans several rows;
    concatenate their text in ``part`` order to get the full conversation.
    """
    header = template.header(F.col("role")).alias("header")
    body = template.body(F.col("text")).alias("body")
    turns = _split_into_parts(turns, part_turns)
    parts = (
        turns.repartition(*_PART_KEYS)
        .join(_find_maximal_parts(turns), _PART_KEYS, "left_semi")
        .groupBy(_PART_KEYS)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "role", _text_digest(), header, body))
            ).alias("turns")
        )
    )

    def build_loss_span(turn: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(turn["body"])).alias("start"), (end - 1).alias("end")
        )
        return F.when(turn["role"] == template.trained_role, span)

    rendered = F.transform("turns", lambda turn: F.concat(turn["header"], turn["body"]))
    end_offsets = running(F.transform(rendered, F.length), operator.add)
    return parts.select(
        *_PART_KEYS,
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    def build() -> DataFrame:
        turn_hashes = pinned(_hash_turns(turns))
        prefixes = pinned(_prefix_hashes(turn_hashes))
        join_keys = ["position", *_HASH_HALVES]
        conversations = (
            prefixes.where("is_whole")
            .groupBy(join_keys)
            .agg(F.min("conv_id").alias("conv_id"))
        )
        maximal = conversations.join(
            prefixes.where("NOT is_whole").select(join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        return (
            turn_hashes.select(_PART_KEYS)
            .distinct()
            .join(maximal, "conv_id", "left_semi")
        )

    return materialize_with_cleanup(turns.sparkSession, build)


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign turns to parts of bounded size. Skew detection does not read the text column."""
    turns = _clean_turns(turns, part_turns)
    skewed = (
        turns.groupBy(_PART_KEYS)
        .count()
        .where(F.col("count") > _MAX_SKEW_FACTOR * part_turns)
    )
    skewed, skewed_count = save_with_metrics(
        skewed.selectExpr("conv_id", "true AS is_crowded").distinct(), "count(*)"
    )
    if not skewed_count:
        return turns
    # Deduplicate first, since salting cannot spread identical rows across partitions.
    flagged = pinned(
        lookup_join(
            pinned(turns.distinct()), skewed, ["conv_id"], ["turn", "role", "text"]
        )
    )
    renumbered = with_row_number(
        flagged.where("is_crowded").select("*", _text_digest()),
        ["conv_id"],
        _TURN_ORDER_COLUMNS,
        "number",
    )
    renumbered = _clean_turns(
        renumbered.withColumn("turn", F.col("number") - 1), part_turns
    )
    return (
        flagged.where("is_crowded IS NULL")
        .drop("is_crowded")
        .unionByName(pinned(renumbered))
    )


def _clean_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    return turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"greatest(turn, 0) DIV {part_turns:d} AS part",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _preceding_parts_window() -> Window:
    return (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's ``position`` in its conversation and a hash of its position, role and text."""
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "role", _text_digest()))
    ).alias("said")
    parts = pinned(
        turns.groupBy(_PART_KEYS).agg(sorted_turns).withColumn("size", F.size("said"))
    )
    offsets = parts.select(
        *_PART_KEYS,
        F.coalesce(F.sum("size").over(_preceding_parts_window()), F.lit(0)).alias(
            "offset"
        ),
        F.sum("size").over(Window.partitionBy("conv_id")).alias("length"),
    )
    position = F.col("offset") + F.col("index") + 1
    hashes = [
        F.xxhash64(F.lit(half), position, "one.role", "one.digest").alias(half)
        for half in _HASH_HALVES
    ]
    return (
        parts.join(offsets, _PART_KEYS)
        .select(
            *_PART_KEYS, "offset", "length", F.posexplode("said").alias("index", "one")
        )
        .select(
            *_PART_KEYS,
            position.alias("position"),
            (position == F.col("length")).alias("is_whole"),
            *hashes,
        )
    )


def _prefix_hashes(turn_hashes: DataFrame) -> DataFrame:
    """Compute the rolling hash at each turn: the cumulative XOR within its part, XORed with earlier parts' totals."""
    totals = turn_hashes.groupBy(_PART_KEYS).agg(
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    carries = [
        F.coalesce(F.bit_xor(half).over(_preceding_parts_window()), F.lit(0)).alias(
            f"{half}_carry"
        )
        for half in _HASH_HALVES
    ]
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_hashes = [
        F.bit_xor(half)
        .over(running_window)
        .bitwiseXOR(F.col(f"{half}_carry"))
        .alias(half)
        for half in _HASH_HALVES
    ]
    return turn_hashes.join(totals.select(*_PART_KEYS, *carries), _PART_KEYS).select(
        "conv_id", "position", "is_whole", *rolling_hashes
    )
