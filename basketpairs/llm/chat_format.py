"""Conversations as training text, with typed content parts.

A message is a list of parts: text, image, audio or document.  Each kind has
its own rule for how it enters the text: text is escaped, an attachment
becomes a placeholder, is listed with its reference, and counts for the tokens
it will expand to.  The order of parts is kept.

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are escaped, so a text can neither end its turn
nor open another, and reading back gives the very same text.

Built from DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
#: The role that a model learns to write.
TRAINED = "assistant"
PART = "struct<kind:string,text:string,ref:string,size:bigint>"

#: Tokens that an attachment expands to, by its size: pixels, milliseconds or pages.
EXPANSION: dict[str, Callable[[Column], Column]] = {
    "image": lambda size: F.ceil(size / 784),
    "audio": lambda size: F.ceil(size / 40),
    "document": lambda size: size * 600,
}


def escape(text: Column) -> Column:
    """``text`` without ``<|``: backslashes are doubled, and one goes between the two characters."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _placed(part: Column) -> Column:
    """What a part puts into the text."""
    text = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind in EXPANSION:
        text = text.when(part["kind"] == kind, f"<|{kind}|>")
    return text.otherwise("")


def _expanded(part: Column) -> Column:
    tokens = F.lit(0).cast("bigint")
    for kind, rule in EXPANSION.items():
        tokens = F.when(part["kind"] == kind, rule(F.coalesce(part["size"], F.lit(0))).cast("bigint")).otherwise(tokens)
    return tokens


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``messages`` (``conv_id, turn, role, parts``).

    ``parts`` is an array of ``kind, text, ref, size``.  Returns ``conv_id,
    pieces, attachments, expanded_tokens``.  The formatted text is the
    ``pieces`` put together (``formatted``); each is ``text`` and ``trained``,
    the loss mask.

    Turns go by number, nulls first; equal numbers by role, then content.  A
    null role or text is empty, null parts are none, and an unknown kind adds
    nothing.  Repeated rows are repeated turns; rows without conv_id form one
    conversation.  Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    turns = messages.select(
        "conv_id", "turn", F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        F.array_join(F.transform(parts, _placed), "").alias("text"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*EXPANSION)),
                    lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"))).alias("attachments"),
        F.aggregate(parts, F.lit(0).cast("bigint"), lambda n, p: n + _expanded(p)).alias("tokens"))
    rows = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "attachments"))).alias("turns"),
        F.sum("tokens").alias("expanded_tokens"))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
        piece(t["text"], t["role"] == TRAINED), piece(F.lit(END), F.lit(False)))))
    return rows.select("conv_id", pieces.alias("pieces"),
                       F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"), "expanded_tokens")


def formatted(pieces: Column) -> Column:
    """The text that a model is trained on."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(text: Column) -> Column:
    """``role, text`` of each turn of a formatted text, as they were; placeholders stay."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), "\n", 1),
                           F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.lit(2**31 - 1))).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation (``conv_id, turn, role, text``) formatted and read back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.
    """
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("bigint").alias("size"))
    done = format_conversations(conversations.select("conv_id", "turn", "role", F.array(part).alias("parts")))
    whole = done.select("conv_id", formatted(F.col("pieces")).alias("whole"), F.array_join(F.transform(
        F.filter("pieces", lambda p: p["trained"]), lambda p: unescape(p["text"])), "").alias("loss"))
    read = whole.select("conv_id", "loss", F.length("whole").cast("bigint").alias("formatted_chars"),
                        read_turns(F.col("whole")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
