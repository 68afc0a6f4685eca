"""Chat formatting of reply trees.

Messages name the message they answer. Root-to-leaf paths are enumerated by
iterative self-joins, branches are ranked by the sum of their messages' scores,
and each chosen path becomes one conversation with a loss mask over the
assistant's texts.

Runs of messages with a single reply are first joined to segments by pointer
doubling, so that a thread of n messages takes log2(n) joins; the path joins
then take one round per fork. Every round's table is written, so a lost executor
repeats one round.

Defined results: a null text is empty and a null role an empty role; a message
whose parent is missing starts a tree; messages that answer each other in a
circle belong to no conversation; an empty table gives no conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.text import written

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    """The text with one backslash more between every ``<`` and ``|``, so that it holds no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    """A role also keeps to one line."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: Column) -> Column:
    marked = F.replace(unescaped(role), F.lit("\\\\"), F.lit("\u0000"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\u0000"), F.lit("\\"))


def thread_rows(rows: DataFrame) -> DataFrame:
    """Messages for plain conversations of conv_id, turn, role and text: every row answers the one before.

    Rows go by turn, nulls last; equal turns go by role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return rows.select("conv_id", F.row_number().over(by_turn).alias("message"), "role", "text").withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1)
    )


def message_segments(messages: DataFrame) -> DataFrame:
    """Links conv_id, message, ``head``, ``place`` and ``above``.

    ``head`` is the first message of the run of single replies that holds the
    message, ``place`` its distance from there, ``above`` the message the head answers.
    """
    ids = messages.select("conv_id", "message", "parent").distinct()
    known = ids.select("conv_id", F.col("message").alias("parent"))
    replies = ids.groupBy("conv_id", "parent").agg(F.count(F.lit(1)).alias("replies")).join(known, ["conv_id", "parent"])
    links = ids.join(replies, ["conv_id", "parent"], "left").select(
        "conv_id", "message", F.when(F.col("replies").isNotNull(), F.col("parent")).alias("above"), F.coalesce(F.col("replies") == 1, F.lit(False)).alias("open")
    )
    links = links.select(
        "conv_id", "message", F.when(F.col("open"), F.col("above")).otherwise(F.col("message")).alias("head"), F.col("open").cast("int").alias("place"), "above", "open"
    )
    state = written(links, "reply-links")
    done, front = state.filter("NOT open"), state.filter("open")
    for _ in range(state.count().bit_length() + 1):
        if front.isEmpty():
            break
        further = done.union(front).select("conv_id", F.col("message").alias("head"), F.struct("head", "place", "above", "open").alias("next"))
        moved = front.join(further, ["conv_id", "head"]).select(
            "conv_id", "message", "next.head", (F.col("place") + F.col("next.place")).alias("place"), "next.above", "next.open"
        )
        moved = written(moved, "reply-links")
        done, front = done.union(moved.filter("NOT open")), moved.filter("open")
    return done.drop("open")


def reply_paths(segments: DataFrame) -> DataFrame:
    """Every root-to-leaf path as rows of conv_id, ``leaf`` (its last segment), ``head`` and ``up`` (segments above the leaf)."""
    heads = segments.filter(F.col("message") == F.col("head")).select("conv_id", "head", "above")
    over = segments.select("conv_id", F.col("message").alias("above"), F.col("head").alias("upper"))
    tree = written(heads.join(over, ["conv_id", "above"], "left").select("conv_id", "head", "upper"), "reply-segments")
    inner = tree.select("conv_id", F.col("upper").alias("head")).distinct()
    front = written(tree.join(inner, ["conv_id", "head"], "left_anti").select("conv_id", F.col("head").alias("leaf"), "head", "upper", F.lit(0).alias("up")), "reply-paths")
    paths = front
    while not front.filter("upper IS NOT NULL").isEmpty():
        step = front.filter("upper IS NOT NULL").select("conv_id", "leaf", F.col("upper").alias("head"), (F.col("up") + 1).alias("up"))
        front = written(step.join(tree, ["conv_id", "head"]).select("conv_id", "leaf", "head", "upper", "up"), "reply-paths")
        paths = paths.union(front)
    return paths.drop("upper")


def format_conversations(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row per chosen path: conv_id, ``branch``, ``n_turns``, ``formatted`` and ``loss_mask``.

    ``messages`` has conv_id, message, parent, role, text and may have score.
    The ``branches`` best paths of every conversation are kept, all with None.
    ``loss_mask`` holds (begin, stop) of every assistant text in ``formatted``, in code points.
    """
    score = F.col("score") if "score" in messages.columns else F.lit(0.0)
    segments = message_segments(messages)
    paths = reply_paths(segments)
    scored = messages.select("conv_id", "message", F.coalesce(score, F.lit(0.0)).alias("score")).join(segments, ["conv_id", "message"])
    worth = scored.groupBy("conv_id", "head").agg(F.sum("score").alias("score"))
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    ranked = paths.join(worth, ["conv_id", "head"]).groupBy("conv_id", "leaf").agg(F.sum("score").alias("score"))
    ranked = ranked.select("conv_id", "leaf", F.row_number().over(best).alias("branch"))
    chosen = ranked if branches is None else ranked.filter(F.col("branch") <= branches)

    turn = F.struct(
        (-F.col("up")).alias("up"), "place", escaped_role(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")
    )
    members = messages.select("conv_id", "message", "role", "text").join(segments.drop("above"), ["conv_id", "message"])
    turns = members.join(paths.join(chosen, ["conv_id", "leaf"]), ["conv_id", "head"]).groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    shown = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n"))
    nothing = F.array().cast("array<struct<begin:int,stop:int>>")

    def masked(s: Column, t: Column) -> Column:
        begin = s["at"] + len(START) + F.char_length(t["role"]) + 1
        stop = begin + F.char_length(t["text"])
        span = F.when(t["role"] == ASSISTANT, F.array(F.struct(begin.alias("begin"), stop.alias("stop")))).otherwise(nothing)
        return F.struct((stop + len(END) + 1).alias("at"), F.concat(s["spans"], span).alias("spans"))

    mask = F.aggregate("turns", F.struct(F.lit(0).alias("at"), nothing.alias("spans")), masked, lambda s: s["spans"])
    return turns.select("conv_id", "branch", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", shown), "").alias("formatted"), mask.alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: the arrays ``roles`` and ``texts``, and ``loss_text``, all under the mask."""
    pattern = r"(?s)<\|im_start\|>([^\n]*+)\n(.*?)<\|im_end\|>\n"
    group = lambda k: F.regexp_extract_all("formatted", F.lit(pattern), F.lit(k))
    under = F.transform("loss_mask", lambda s: unescaped(F.substring(F.col("formatted"), s["begin"] + 1, s["stop"] - s["begin"])))
    return formatted.select(
        "conv_id",
        "branch",
        "formatted",
        F.transform(group(1), unescaped_role).alias("roles"),
        F.transform(group(2), unescaped).alias("texts"),
        F.array_join(under, "").alias("loss_text"),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats plain conversations and describes what is read back from the output."""
    read = read_conversations(format_conversations(thread_rows(rows)))
    turns = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
