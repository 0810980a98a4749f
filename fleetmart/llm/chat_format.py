"""Format conversations as training samples, in Spark expressions only.

A sample is a window of whole turns.  The running total of turn tokens decides which window a
turn is new in.  Every window starts with the conversation's system turn and repeats the last
turns of the window before it as history.  Only assistant turns that are new in a
window count for the loss, so no target is learned twice.

Control strings inside a text get a backslash after their first character, so that neither the
template nor a tokenizer mistakes them for markup; :func:`unescape` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
CHARS_PER_TOKEN = 4  # for the estimate of a turn's tokens
# What follows the first character of a control string: of this template, and of others that tokenizers know.
CONTROL_REST = r"\|(?:turn|text|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL_REST}))", "$1$2")


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``formatted``, ``repeated`` and ``loss``.

    ``repeated`` counts the turns at the start of a window that an earlier window already had, and ``loss``
    lists ``start`` and ``length`` of the text under the loss mask, in characters.  New turns of a window have
    about ``window_tokens - history_tokens`` tokens; a longer turn is never cut.

    Rows are ordered by ``turn`` (null last), then role and text; repeated rows are turns of their own.  Null roles and
    texts count as empty.  A null ``conv_id`` is one conversation.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(ordered)).withColumns(
        {"head": F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)), "body": escape(F.col("text"))}
    )
    rows = rows.withColumn("tokens", F.ceil((F.length("head") + F.length("body") + len(END)) / CHARS_PER_TOKEN))
    by_position = Window.partitionBy("conv_id").orderBy("position")
    rows = rows.withColumn("until", F.sum("tokens").over(by_position.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("span", F.floor((F.col("until") - 1) / (window_tokens - history_tokens)))
    rows = rows.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("span")))
    rows = rows.withColumns(
        {
            "windows": F.max("window").over(Window.partitionBy("conv_id")),
            "span_end": F.max("until").over(Window.partitionBy("conv_id", "window")),
        }
    )
    retained = (F.col("position") == 1) & (F.col("role") == "system")
    recent = F.col("span_end") - F.col("until") + F.col("tokens") <= history_tokens
    last = F.when(retained, F.col("windows")).when(recent, F.least(F.col("window") + 1, "windows")).otherwise(F.col("window"))
    placed = rows.withColumns({"new_in": F.col("window"), "window": F.explode(F.sequence("window", last))})
    size = F.length("head") + F.length("body") + len(END)
    earlier = Window.partitionBy("conv_id", "window").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    new = F.col("new_in") == F.col("window")
    turn = F.struct(
        "position",
        F.concat("head", "body", F.lit(END)).alias("markup"),
        (new & (F.col("role") == "assistant")).alias("target"),
        (F.col("offset") + F.length("head")).alias("start"),
        F.length("body").cast("long").alias("length"),
    )
    windows = placed.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.count_if(~new).alias("repeated")
    )
    targets = F.transform(F.filter("turns", lambda t: t["target"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return windows.select("conv_id", "window", F.array_join("turns.markup", "").alias("formatted"), "repeated", targets.alias("loss"))


def read_back(samples: DataFrame) -> DataFrame:
    """Per window the ``turns`` (``role``, ``text``) that are new in it, and the texts under its loss mask as ``targets``.

    Both are read from ``formatted`` alone, by its markup and the loss mask.
    """
    written = F.slice(F.split("formatted", r"<\|turn\|>"), F.col("repeated").cast("int") + 2, F.lit(1 << 30))

    def turn(markup: Column) -> Column:
        parts = F.split(markup, r"<\|(?:text|end)\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    masked = F.transform("loss", lambda m: unescape(F.substring(F.col("formatted"), m["start"].cast("int") + 1, m["length"].cast("int"))))
    return samples.select("conv_id", "window", F.transform(written, turn).alias("turns"), masked.alias("targets"), F.length("formatted").alias("chars"))


def conversation_digests(samples: DataFrame) -> DataFrame:
    """What each conversation's samples say when read back, as counts and SHA-256 digests.

    A digest needs the whole conversation in one row; everything before it works on single windows.
    """
    read = read_back(samples)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.select("conv_id", "window", F.size("turns").alias("n"), "chars", said.alias("said"), F.array_join("targets", "").alias("target"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.sum("chars").cast("long").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "said", "target"))).alias("parts"),
    )
    target = F.array_join("parts.target", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"),
        F.sha2(target.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
