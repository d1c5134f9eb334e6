"""Chat training texts from conversations with text, image, audio and document parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END, JOIN, LINE = "<|im_start|>", "<|im_end|>", "<|part|>", "<|line|>"
PART = "type string, text string, uri string, width int, height int, seconds double, pages int"
PATCH = 28  # edge of the image square, in pixels, that becomes one token
AUDIO_RATE = 25  # tokens for a second of sound
PAGE_TOKENS = 600  # tokens for a page of an attached document


def escape(text: Column) -> Column:
    """Keep ``<|`` out of a text: each ``<``, backslashes, ``|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message's parts when it has text alone."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(
        empty.cast(kind).alias(name) for name, kind in
        (field.split() for field in PART.split(", ")[2:]))))


def _visit(part: Column) -> Column:
    """What a part adds: its text or placeholder, and its tokens once expanded (text: 0)."""
    kind = F.lower(part["type"])
    squares = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    tokens = F.when(kind == "image", squares).when(kind == "audio", F.ceil(part["seconds"] * AUDIO_RATE)) \
        .when(kind == "document", part["pages"] * PAGE_TOKENS)
    attached = kind.isin("image", "audio", "document")
    return F.struct(
        F.when(attached, F.concat(F.lit("<|"), kind, F.lit("|>")))
        .otherwise(escape(F.coalesce(part["text"], F.lit("")))).alias("shown"),
        F.when(attached, kind).alias("kind"), part["uri"].alias("uri"),
        F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (array of
    ``PART``).  Parts are visited in order: texts are escaped, attachments
    leave a placeholder.  Unknown kinds count as text; null texts, roles and
    part lists are empty; turns with equal numbers follow in order of role and
    content, repeated rows included.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and end, in code
    points, of what each assistant turn says), ``attachments`` (kind, uri and
    token count in order of their placeholders) and ``attachment_tokens``.
    """
    visited = F.transform(F.coalesce("parts", F.array().cast(f"array<struct<{_typed(PART)}>>")), _visit)
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", LINE)
    rows = turns.select("conv_id", "turn", role.alias("role"), visited.alias("seen")) \
        .select("conv_id", F.struct(
            "turn", "role", F.array_join("seen.shown", JOIN).alias("content"),
            F.filter("seen", lambda part: part["kind"].isNotNull()).alias("files")).alias("said"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    shown = F.transform("said", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["content"],
                                                   F.lit(f"{END}\n")))
    before = F.lit(len(START) + 1)
    spans = F.aggregate(
        "said", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + before + F.length(t["role"]) + F.length(t["content"]) + len(END) + 1).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(F.struct(
                (done["at"] + before + F.length(t["role"])).alias("start"),
                (done["at"] + before + F.length(t["role"]) + F.length(t["content"])).alias("end")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    files = F.transform(F.flatten("said.files"), lambda part: F.struct(
        part["kind"].alias("kind"), part["uri"].alias("uri"), part["tokens"].alias("tokens")))
    return grouped.select("conv_id", F.array_join(shown, "").alias("formatted"), spans.alias("loss_spans"),
                          files.alias("attachments")) \
        .withColumn("attachment_tokens", F.aggregate(
            "attachments", F.lit(0).cast("bigint"), lambda total, part: total + part["tokens"]))


def _typed(fields: str) -> str:
    return fields.replace(" string", ":string").replace(" int", ":int").replace(" double", ":double")


def read_turns(formatted: Column) -> Column:
    """Roles and texts, in order, of a formatted conversation (placeholders stay in the text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(turn, F.length(role) + len(START) + 2)
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(turns, parse)


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """What the model learns to say: the unescaped text under each loss span."""
    return F.transform(loss_spans, lambda span: unescape(
        F.substr(formatted, span["start"] + 1, span["end"] - span["start"])))


def summarise(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their text."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "")
                                .alias("loss")) \
        .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                F.length("formatted").cast("bigint").alias("formatted_chars"))
