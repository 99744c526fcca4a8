"""Chat formatting: conversations as one string each, with typed content parts.

A turn is written as ``<|im_start|>role``, a line break, its content and ``<|im_end|>``. Its
content parts are visited in order: a text is escaped, and an image, audio clip or document
becomes a placeholder such as ``<|image|>``, whose reference and number of model tokens are
recorded. Control strings inside texts and roles are escaped with a backslash after ``<``,
so nothing a user writes can open or close a turn, and reading removes exactly that.

Defined results for odd input: a null text, role or part list is empty. Turns are ordered by
turn number (nulls first), then role and content; repeated rows stay repeated turns. Parts
of another type are treated as text. One conversation is one string, so it must fit a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"
# Model tokens per unit of an attachment: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|break|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as the only content part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(list(TOKENS_PER_UNIT)), F.lit(False))


def flatten_parts(parts: Column) -> Column:
    """Content parts as one string, a line each."""
    return F.array_join(F.transform(parts, lambda p: F.when(_is_attachment(p), F.concat(F.lit("<|"), p["type"], F.lit("|>")))
                                    .otherwise(escape(F.coalesce(p["text"], F.lit(""))))), "\n")


def attachments(parts: Column) -> Column:
    """Type, reference and expanded token count of the parts that are not text, in order."""
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return F.transform(F.filter(parts, _is_attachment), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        F.ceil(F.coalesce(p["units"], F.lit(1.0)) * rate[p["type"]]).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans`` (start and length in
    code points of the content to train on), ``attachments`` in order and the sum of their
    ``attachment_tokens``. One shuffle, by conversation, serves offsets and grouping."""
    content = flatten_parts(F.coalesce(F.col(parts), F.array().cast(PARTS)))
    heading = F.regexp_replace(escape(F.coalesce(F.col(role), F.lit(""))), "\n", BREAK)
    rows = turns.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.concat(F.lit(START), heading, F.lit("\n")).alias("head"),
        content.alias("content"), F.coalesce(F.col(role) == trained_role, F.lit(False)).alias("trained"),
        F.coalesce(attachments(F.col(parts)), attachments(F.array().cast(PARTS))).alias("attached"))
    written = F.concat("head", "content", F.lit(END + "\n"))
    before = Window.partitionBy("conv").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum(F.length(written)).over(before), F.lit(0)))
    grouped = placed.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(
        "start", written.alias("written"), "trained", F.length("head").alias("skip"),
        F.length("content").alias("length"), "attached"))).alias("t"))
    attached = F.flatten("t.attached")
    return grouped.select(
        F.col("conv").alias(conv), F.array_join("t.written", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["trained"]),
                    lambda t: F.struct((t["start"] + t["skip"]).alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block, place: place > 0)

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        text = block.substr(F.length(head) + 2, F.length(block) - F.length(head) - F.lit(len(END) + 2))
        return F.struct(unescape(F.replace(head, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, one per trained turn."""
    return F.transform(loss_spans, lambda s: unescape(formatted.substr(s["start"].cast("int") + 1, s["length"])))
