"""Chat formatting: conversations with typed content parts as training text.

All of it is column expressions. A visitor flattens each turn's parts into one
text: text parts are escaped, other parts become a placeholder, in order, and
are recorded as attachments with the tokens a model expands them to. A marker
stands between parts, so that two of them can't form a control string. Markers
in the formatted text can only come from the template, because control strings
inside texts and roles get an extra backslash, which ``read_turns`` takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTENT_TYPE = ("array<struct<type:string,text:string,uri:string,width:int,height:int,"
                "seconds:double,pages:int>>")
TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
#: What chat templates use as control strings: <|...|>, <s>, </s>, [INST], [/INST].
_TAILS = r"(\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = r"([<\[])(\\*)" + _TAILS, r"([<\[])\\(\\*)" + _TAILS
#: An image costs a token for each square patch of so many pixels a side,
#: audio so many a second, and documents so many a page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` in a text whose parts were joined by markers."""
    return F.regexp_replace(F.replace(text, F.lit(PART), F.lit("")), _ESCAPED, "$1$2$3")


def text_content(text: Column) -> Column:
    """A plain text as a content array of one part."""
    nothing = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in nothing.items())))


def _visit(part: Column) -> Column:
    """What a part contributes to the flat text."""
    known = part["type"].isin("image", "audio", "document")
    return F.when(known, F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _tokens(part: Column) -> Column:
    side = lambda name: F.ceil(F.coalesce(part[name], F.lit(1)) / PATCH)
    return (F.when(part["type"] == "image", side("width") * side("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_RATE))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS).cast("long"))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format each conversation of ``turns`` as one text with a loss mask.

    Takes ``conv_id, turn, role, content`` with ``content`` of ``CONTENT_TYPE``.
    Returns a row per ``conv_id``:

    - ``formatted``: the turns in order of ``turn``, each as marker, role,
      marker, text, marker;
    - ``mask``: for each turn, ``skip`` characters without loss and then
      ``take`` characters under it (0 unless the role is ``trained_role``);
    - ``attachments``: ``type, uri, tokens`` in order of their placeholders.

    Rows with equal ``turn`` are ordered by role and text, and repeated rows
    all count. Null roles, contents and texts are empty, null turns come first,
    a null ``conv_id`` is a conversation, and no rows give no conversations.
    Parts of an unknown type count as text.
    """
    role = F.coalesce("role", F.lit(""))
    content = F.coalesce("content", F.array().cast(CONTENT_TYPE))
    flat = turns.select(
        "conv_id", "turn", role.alias("role"), F.array_join(F.transform(content, _visit), PART).alias("body"),
        F.transform(F.filter(content, lambda p: p["type"].isin("image", "audio", "document")),
                    lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"),
                                       _tokens(p).alias("tokens"))).alias("attachments"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = F.struct(
        "turn", "role", F.concat(head, "body").alias("piece"),
        F.length(head).alias("skip"),
        F.when(F.col("role") == trained_role, F.length("body")).otherwise(0).alias("take"), "attachments")
    chats = flat.select("conv_id", rows.alias("row")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows"))
    return chats.select(
        "conv_id", F.concat(F.array_join(F.col("rows.piece"), END), F.lit(END)).alias("formatted"),
        F.transform("rows", lambda r: F.struct(r["skip"].alias("skip"), r["take"].alias("take"))).alias("mask"),
        F.flatten("rows.attachments").alias("attachments"))


def _pieces(formatted: Column) -> Column:
    """The turns of a formatted text, without their end markers."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.slice(parts, 1, F.size(parts) - 1)


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, as they were."""
    def turn(piece: Column) -> Column:
        fields = F.split(piece, r"<\|(?:turn|text)\|>")
        return F.struct(unescape(fields[1]).alias("role"), unescape(fields[2]).alias("text"))
    return F.transform(_pieces(formatted), turn)


def read_trained_texts(formatted: Column, mask: Column) -> Column:
    """The texts under the loss mask, as they were, in order."""
    return F.transform(F.filter(F.arrays_zip(_pieces(formatted).alias("piece"), mask.alias("mask")),
                                lambda x: x["mask"]["take"] > 0),
                       lambda x: unescape(F.substring(x["piece"], x["mask"]["skip"] + 1, x["mask"]["take"])))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted chats, all read back from the formatted text.

    Takes ``conv_id, turn, role, text``. ``turns_sha256`` covers role, line
    break, text, line break of every turn; ``loss_*`` all text under the mask.
    """
    chats = format_chats(turns.withColumn("content", text_content(F.col("text"))))
    read = chats.select(
        "conv_id", "formatted", "attachments", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_trained_texts(F.col("formatted"), F.col("mask")), "").alias("loss"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"))
