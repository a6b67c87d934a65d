"""Conversations as training text, with a mask over what the model is to learn. Uses only built-in functions.

A turn is written as ``### role``, a line break, its text, ``</turn>`` and a line break. Roles and texts are escaped so
that neither marker can occur in them, and no message can pose as another turn.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.reply_trees import CONV_ID

TURN_START, TURN_END = "### ", "</turn>\n"
TRAINABLE_ROLES = ("assistant",)

# Control strings with their codes. The backslash is first, so that afterwards every backslash begins a code.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", r"\n"))

MAX_TURNS_PER_PART = 1024

BRANCH_KEY = [CONV_ID, "branch"]
PART_KEY = [*BRANCH_KEY, "part", "n_parts"]


def format_conversations(
    paths: DataFrame,
    learned_roles: Collection[str] = TRAINABLE_ROLES,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Each path of ``reply_trees.best_paths`` as one conversation.

    That is one row, unless it has more than ``part_turns`` turns. Then it comes in parts, written by different tasks,
    whose texts join up to the whole. Returns ``conv_id``, ``branch``, ``part`` from 0, ``n_parts``, ``branch_score``,
    the ``first_depth`` in the part, its ``text`` and its ``spans``.

    ``spans`` has an entry per turn: the ``start`` and ``end`` of its escaped text, in code points of the part, and
    whether it is under the ``loss`` mask. A null role or text is written as an empty one.
    """
    header = F.concat(
        F.lit(TURN_START),
        escape(F.coalesce("role", F.lit("")), ROLE_ESCAPES),
        F.lit("\n"),
    )
    body = escape(F.coalesce("text", F.lit("")))
    loss = F.coalesce(F.col("role").isin(list(learned_roles)), F.lit(False)).alias(
        "loss"
    )
    parts = {
        "part": F.floor(F.col("depth") / part_turns),
        "n_parts": F.ceil(F.col("length") / part_turns),
    }
    turns = paths.withColumns(parts).select(
        *PART_KEY,
        "branch_score",
        "depth",
        header.alias("header"),
        body.alias("body"),
        loss,
    )

    width = F.length("header") + F.length("body") + len(TURN_END)
    end = F.sum(width).over(Window.partitionBy(PART_KEY).orderBy("depth")) - len(
        TURN_END
    )
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"), "loss")
    turn = F.struct(
        "depth",
        F.concat("header", "body", F.lit(TURN_END)).alias("text"),
        span.alias("span"),
    )
    gathered = turns.select(*PART_KEY, "branch_score", turn.alias("turn")).groupBy(
        *PART_KEY, "branch_score"
    )
    return gathered.agg(F.sort_array(F.collect_list("turn")).alias("turns")).selectExpr(
        "* EXCEPT (turns)",
        "turns[0].depth AS first_depth",
        "array_join(turns.text, '') AS text",
        "turns.span AS spans",
    )


def parse_turns(formatted: DataFrame) -> DataFrame:
    """Undo ``format_conversations``. Per turn: the columns that name its part, its ``depth``, ``role`` and ``text``,
    the ``chars`` that it takes up, and ``learned``, the unescaped text under the loss mask there, or null.
    """
    blocks = F.array_remove(F.split("text", TURN_END), "").alias("block")
    turns = formatted.select(
        *PART_KEY,
        "first_depth",
        F.posexplode(F.arrays_zip(blocks, "spans")).alias("place", "turn"),
    )
    block = F.col("turn.block")
    span = F.col("turn.spans")
    chars = F.length(block) + len(TURN_END)
    line_break = F.instr(block, "\n")
    before = F.sum(chars).over(Window.partitionBy(PART_KEY).orderBy("place")) - chars
    masked = F.substr(
        block,
        (span["start"] - before + 1).cast("int"),
        (span["end"] - span["start"]).cast("int"),
    )
    return turns.select(
        *PART_KEY,
        (F.col("first_depth") + F.col("place")).alias("depth"),
        unescape(
            F.substr(F.left(block, line_break - 1), F.lit(len(TURN_START) + 1)),
            ROLE_ESCAPES,
        ).alias("role"),
        unescape(F.substr(block, line_break + 1)).alias("text"),
        chars.alias("chars"),
        F.when(span["loss"], unescape(masked)).alias("learned"),
    )


def round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what each formatted conversation reads back as, to compare with its source.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_chars`` and ``loss_sha256``
    cover the text under the loss mask. Digests of parts cannot be combined, so this is the one step that brings a
    conversation of several parts to one task. Any other is digested where it lies.
    """
    is_whole = F.col("n_parts") == 1
    texts = {
        "turns_sha256": F.concat("role", F.lit("\n"), "text", F.lit("\n")),
        "loss_sha256": F.col("learned"),
    }

    def joined(text: Column, order: str, digest_if: Column) -> Column:
        whole = F.array_join(
            F.sort_array(F.collect_list(F.struct(order, text.alias("text"))))["text"],
            "",
        )
        return F.when(digest_if, F.sha2(whole, 256)).otherwise(whole)

    parts = (
        parse_turns(formatted)
        .groupBy(PART_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.coalesce(F.sum(F.length("learned")), F.lit(0)).alias("loss_chars"),
            F.sum("chars").alias("chars"),
            *(
                joined(text, "depth", is_whole).alias(name)
                for name, text in texts.items()
            ),
        )
    )
    digests = parts.groupBy(*BRANCH_KEY, "n_parts").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("loss_chars").alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        *(joined(F.col(name), "part", ~is_whole).alias(name) for name in texts),
    )
    return digests.select(
        CONV_ID,
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "branch",
    )


def escape(text: Column, codes: Sequence[tuple[str, str]] = TEXT_ESCAPES) -> Column:
    for control, code in codes:
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescape(text: Column, codes: Sequence[tuple[str, str]] = TEXT_ESCAPES) -> Column:
    return escape(text, [(code, control) for control, code in reversed(codes)])
