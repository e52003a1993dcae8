"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

Services often log the full history again with every new turn. A rolling hash identifies each conversation prefix, and
an anti-join keeps the conversations whose hash matches no proper prefix of another. Only those are rendered.

The rolling hash is the cumulative XOR of two 64-bit hashes of each turn and its position. It can be computed in parts,
and the output has one row per turn, so no task has to hold an arbitrarily long conversation. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.llm.frames import stage_and_clean_shuffle
from panelspark.operators.joins import join_lookup
from panelspark.operators.ordering import number_rows

# Tie-break order for turns with the same turn number. Unlisted roles sort first.
ROLE_ORDER = ("system", "user", "assistant")
UNKNOWN_ROLE = "unknown"

_TURN_COLUMNS = ["turn", "role", "text"]
_SORT_COLUMNS = ["unnumbered", "turn", "role_rank", "digest"]
_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ["low", "high"]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + after_role + text + closing + after_turn``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def _sort_keys(turn: Column, role: Column, text: Column) -> list[Column]:
    """Build the ``_SORT_COLUMNS`` expressions. They are recomputed at each use to avoid shuffling them with the text."""
    digest = F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)),
        1,
        _DIGEST_BYTES,
    )
    keys = [
        turn.isNull(),
        turn,
        F.array_position(F.lit(list(ROLE_ORDER)), role),
        digest,
    ]
    return [key.alias(name) for key, name in zip(keys, _SORT_COLUMNS, strict=True)]


def _split_into_parts(chat_log: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the turns with ``part`` and ``in_last_part`` added. Only multi-part conversations need to be sorted."""
    turns = chat_log.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    long_convs = turns.groupBy("conv_id").count().where(F.col("count") > turns_per_part)
    long_convs = stage_and_clean_shuffle(
        long_convs.select("conv_id"), "long-conversations"
    )
    single_part = turns.withColumns(
        {"part": F.lit(0).cast("long"), "in_last_part": F.lit(True)}
    )
    if long_convs.isEmpty():
        return single_part

    long_turns = turns.join(long_convs, "conv_id", "left_semi").distinct()
    numbered = number_rows(
        long_turns, ["conv_id", *_sort_keys(*map(F.col, _TURN_COLUMNS))], "place"
    )
    conv_stats = numbered.groupBy("conv_id").agg(
        F.min("place").alias("first_place"), F.count("*").alias("n_turns")
    )
    multi_part = join_lookup(numbered, conv_stats, "conv_id").withColumn(
        "part", F.expr(f"(place - first_place) div {turns_per_part}")
    )
    multi_part = multi_part.withColumn(
        "in_last_part", F.expr(f"part = (n_turns - 1) div {turns_per_part}")
    )
    return single_part.join(long_convs, "conv_id", "left_anti").unionByName(
        multi_part.select(single_part.columns)
    )


def _cumulative_hash(window: WindowSpec) -> list[Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [
        F.bit_xor(name).over(cumulative_window).alias(name) for name in _HASH_COLUMNS
    ]


def _compute_prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation prefix, with its ``n_turns``, hash and ``is_whole`` (full conversation) flag."""
    keyed = (
        turns.select(
            *_PART_KEYS, "in_last_part", *_sort_keys(*map(F.col, _TURN_COLUMNS))
        )
        .repartition(*_PART_KEYS)
        .distinct()
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(*_SORT_COLUMNS)
    numbered = keyed.withColumn(
        "n_turns", F.col("part") * turns_per_part + F.row_number().over(part_window)
    )
    hashed = numbered.withColumns(
        {
            "low": F.xxhash64("digest", "n_turns"),
            "high": F.xxhash64("n_turns", "digest"),
        }
    )
    is_whole = F.col("in_last_part") & F.lead("digest").over(part_window).isNull()
    rolling_hashes = hashed.select(
        *_PART_KEYS,
        "n_turns",
        is_whole.alias("is_whole"),
        *_cumulative_hash(part_window),
    )
    rolling_hashes = stage_and_clean_shuffle(rolling_hashes, "turn-hashes")

    # Carry the cumulative hash at the end of each full part over to the next part.
    full_parts = rolling_hashes.where(F.col("n_turns") % turns_per_part == 0)
    carried = full_parts.select(
        "conv_id",
        F.col("part") + 1,
        *_cumulative_hash(Window.partitionBy("conv_id").orderBy("part")),
    )
    carried = stage_and_clean_shuffle(
        carried.toDF(*_PART_KEYS, *(f"{name}_carried" for name in _HASH_COLUMNS)),
        "carried-hashes",
    )
    hash_exprs = [
        f"{name} ^ coalesce({name}_carried, 0) AS {name}" for name in _HASH_COLUMNS
    ]
    return rolling_hashes.join(carried, _PART_KEYS, "left").selectExpr(
        "conv_id", "is_whole", "n_turns", *hash_exprs
    )


def _find_maximal_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conv_id, part, n_turns, n_copies`` for distinct conversations that are not a prefix of a longer one."""
    prefixes = _compute_prefix_hashes(turns, turns_per_part)
    content_keys = ["n_turns", *_HASH_COLUMNS]
    proper_prefixes = prefixes.where("NOT is_whole").select(content_keys).distinct()
    duplicate_groups = prefixes.where("is_whole").groupBy(content_keys)
    deduplicated = duplicate_groups.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    part_index = F.explode(
        F.sequence(F.lit(0), F.expr(f"(n_turns - 1) div {turns_per_part}"))
    ).alias("part")
    maximal = deduplicated.join(proper_prefixes, content_keys, "left_anti").select(
        "conv_id", part_index, "n_turns", "n_copies"
    )
    return stage_and_clean_shuffle(maximal, "maximal-conversations")


def _render_turn(template: ChatTemplate) -> Column:
    suffix = F.lit(template.closing + template.after_turn)
    return F.concat(
        F.lit(template.opening), "role", F.lit(template.after_role), "text", suffix
    )


def _compute_part_offsets(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the start offset in the rendered conversation of every part after the first."""
    lengths = (
        turns.where("NOT in_last_part")
        .groupBy(*_PART_KEYS)
        .agg(F.sum(F.length(_render_turn(template))).alias("length"))
    )
    end = F.sum("length").over(Window.partitionBy("conv_id").orderBy("part"))
    return lengths.select("conv_id", F.col("part") + 1, end).toDF(
        *_PART_KEYS, "part_start"
    )


def format_chats(
    chat_log: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Deduplicate and render the conversations in a ``conv_id, turn, role, text`` log, with one output row per turn.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among identical conversations, the
    one with the smallest id is kept. Diverging branches are all kept. Returns ``conv_id``, the turn's zero-based
    ``position``, ``n_turns``, ``n_copies`` and the rendered ``text``. Concatenating the texts by position gives the
    full conversation. ``start`` is the turn's offset in it, and ``loss_start`` and ``loss_end`` delimit the trained
    role's text, including its closing delimiter. Offsets are in code points, and end offsets are exclusive.

    Turns are ordered by turn number, which may have gaps, with nulls last. Ties are broken by ``ROLE_ORDER`` and then
    by a digest of role and text. Duplicate rows count once. A null role becomes ``unknown``, null text becomes empty,
    and text is never truncated. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input
    gives an empty result.

    ``turns_per_part`` limits how many turns of a conversation a task holds at once. It does not affect the output.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    turns = _split_into_parts(chat_log, turns_per_part)
    parts = _find_maximal_parts(turns, turns_per_part).join(
        _compute_part_offsets(turns, template), _PART_KEYS, "left"
    )
    keyed = turns.join(parts, _PART_KEYS).withColumns(
        dict(zip(_SORT_COLUMNS, _sort_keys(*map(F.col, _TURN_COLUMNS)), strict=True))
    )

    # Deduplicate over the same window that assigns positions, so the text is shuffled only once.
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(*_SORT_COLUMNS)
    length = F.length(_render_turn(template))
    flagged = keyed.withColumn(
        "is_first", F.rank().over(part_window) == F.row_number().over(part_window)
    )
    positioned = flagged.where("is_first").withColumns(
        {
            "position": F.col("part") * turns_per_part
            + F.row_number().over(part_window)
            - 1,
            "end": F.coalesce("part_start", F.lit(0)) + F.sum(length).over(part_window),
        }
    )
    loss_end = F.when(
        F.col("role") == template.trained_role, F.col("end") - len(template.after_turn)
    )
    return positioned.select(
        *("conv_id", "position", "n_turns", "n_copies"),
        _render_turn(template).alias("text"),
        (F.col("end") - length).alias("start"),
        (loss_end - len(template.closing) - F.length("text")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
