"""Chat transcripts as one training string per conversation, with a loss mask.

Turns are sorted, neighbouring turns of one role share a block, and the string
is joined from Spark expressions only::

    ### user: first text</part>second text</turn>
    ### assistant: answer</turn>

Control strings inside texts and roles are escaped, so the original turns can
be read back exactly with ``read_turns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.tables import let

HEAD, ROLE_END, PART, END = "### ", ": ", "</part>", "</turn>"
#: What each control string becomes inside a text, after every backslash was doubled.
ESCAPES = {"###": r"\h", "</part>": r"\p", "</turn>": r"\t"}
#: Only roles must not hold the mark that ends them.
ROLE_ESCAPES = {ROLE_END: r"\c"}
LOSS_ROLE = "assistant"


def escape(text: Column, controls: dict[str, str] = ESCAPES) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control, escaped in controls.items():
        out = F.replace(out, F.lit(control), F.lit(escaped))
    return out


def unescape(text: Column) -> Column:
    """Undo ``escape``: doubled backslashes are taken out first, so the rest are escapes."""

    def controls(piece: Column) -> Column:
        for control, escaped in (ESCAPES | ROLE_ESCAPES).items():
            piece = F.replace(piece, F.lit(escaped), F.lit(control))
        return piece

    return F.array_join(F.transform(F.split(text, r"\\\\"), controls), "\\")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. NULL
    texts and roles are empty. Rows with equal ``turn`` are ordered by role and
    text, and repeated rows are repeated turns. ``segments`` cuts ``formatted``
    into pieces ``(text, loss)``; training counts the loss on pieces with
    ``loss`` true, which hold exactly the assistant texts.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", empty("role").alias("role"), empty("text").alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def blocks(rows: Column) -> Column:
        """Runs of neighbouring turns with one role, as arrays of turns."""
        first = F.filter(
            F.sequence(F.lit(1), F.size(rows)),
            lambda i: (i == 1) | (F.get(rows, i - 1)["role"] != F.get(rows, i - 2)["role"]),
        )
        last = lambda f, k: F.coalesce(F.get(f, k + 1), F.size(rows) + 1)
        return let(first, lambda f: F.transform(f, lambda at, k: F.slice(rows, at, last(f, k) - at)))

    def pieces(block: Column) -> Column:
        """The block's control strings and texts, in order, each marked for the loss."""
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        role = F.get(block, F.lit(0))["role"]
        head = F.concat(F.lit(HEAD), escape(role, ESCAPES | ROLE_ESCAPES), F.lit(ROLE_END))
        texts = F.flatten(
            F.transform(
                block,
                lambda t, i: F.array(
                    piece(F.when(i == 0, head).otherwise(F.lit(PART)), F.lit(False)),
                    piece(escape(t["text"]), role == LOSS_ROLE),
                ),
            )
        )
        return F.concat(texts, F.array(piece(F.lit(END + "\n"), F.lit(False))))

    segments = F.flatten(F.transform(let(F.col("rows"), blocks), pieces))
    return sorted_turns.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, END + "\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        head_end = F.locate(ROLE_END, block)
        role = unescape(F.substring(block, F.lit(len(HEAD) + 1), head_end - len(HEAD) - 1))
        body = F.substring(block, head_end + len(ROLE_END), F.length(block))
        return F.transform(F.split(body, PART), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Check figures per conversation, all read back from the formatted output."""
    hashed = lambda text: F.sha2(text.cast("binary"), 256)
    formatted = format_chats(turns)
    loss = F.filter("segments", lambda s: s["loss"])
    read_back = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(loss, lambda s: unescape(s["text"])), "").alias("loss_text"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        hashed(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        hashed(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )
