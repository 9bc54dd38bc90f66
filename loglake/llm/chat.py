"""Chat conversations as training windows of bounded size, by DataFrame operations alone.

Every turn is written as ``<s>role``, a line break, the text and ``</s>``. Control strings inside
roles and texts get a backslash after their first character (one more if they have some), which
``unescaped`` takes back, so no text can open or close a turn.

A conversation is cut into windows of whole turns: prefix sums of the turns' tokens are divided into
cells of the room that the budget leaves; turns inside a cell share a window, and a turn across a
cell's edge has its own. Each later window repeats the conversation's leading system turn and the
turns just before it, up to the history's budget and the room left. Only assistant texts that a
window has as new turns are under its loss mask, so each counts once. A turn is never cut: a window
is larger than the budget only if a single turn, or the system turn with one, is.

Budgets hold for the trainer's tokens. Without counts a turn is taken to have a token for each UTF-8
byte, and one for the space that some tokenizers put before a text: no tokenizer makes more of a text
that it does not lengthen first. Counts of the texts' tokens fill the windows better.

Null texts and roles are empty. Rows are ordered by turn (nulls first), then role and text; repeated
rows are repeated turns. Rows without a conv_id form one conversation. Only the turns of a window meet
in one row; those of a conversation are put in order by one task, which holds one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What follows the first character of the control strings <s>, </s>, [INST] and [/INST].
CONTROL_TAILS = r"\\*(?:/?s>|/?INST\])"
TURN = rf"(?s){OPEN}(.*?)\n(.*?){CLOSE}"
BUDGET = 1024
HISTORY = 256


def escaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, rf"([<\[])(?={CONTROL_TAILS})", r"$1\\")


def unescaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, rf"([<\[])\\(?={CONTROL_TAILS})", "$1")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                   counts: str | None = None) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text): conv_id, window (from 0), repeated
    (number of leading turns that are context only), text, and loss (spans of characters in it).
    Budgets are in tokens. ``counts`` names a column with the number of tokens of each turn's text; it
    is used where the text is written as it is, and bytes elsewhere and for what is written around it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    counted = (F.col(counts) if counts else F.lit(None)).cast("long").alias("counted")
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), counted).select(
        "conv_id", "turn", "role", "text", "counted",
        F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"))
    body_tokens = F.coalesce(F.when(F.col("body") == F.col("text"), F.col("counted")), F.octet_length("body"))
    written = turns.select(
        "*", F.concat("head", "body", F.lit(CLOSE)).alias("written"),
        (F.octet_length("head") + body_tokens + len(CLOSE) + 1).alias("tokens"),
        (F.length("head") + F.length("body") + len(CLOSE)).alias("chars"))
    summed = written.select(
        "conv_id", "role", "head", "body", "written", "tokens", "chars",
        F.row_number().over(order).alias("place"),
        F.sum("tokens").over(so_far).alias("tokens_to"),
        F.when(F.first("role").over(so_far) == "system", F.first("tokens").over(so_far)).otherwise(0).alias("system"))
    room = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(1))
    start = F.col("tokens_to") - F.col("tokens") - F.col("system")
    first_cell, last_cell = F.floor(start / room), F.floor((start + F.col("tokens") - 1) / room)
    is_system = (F.col("place") == 1) & (F.col("system") > 0)
    celled = summed.withColumn("start", start).withColumn(
        "cell", F.when(is_system, 0).otherwise(2 * last_cell - (first_cell < last_cell).cast("int")))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    opened = celled.withColumn("opens", ~F.col("cell").eqNullSafe(F.lag("cell").over(by_place))) \
        .withColumn("window", F.sum(F.col("opens").cast("int")).over(by_place) - 1)
    # A turn is in its own window, and repeated in the later ones whose first turn leaves room for it. These
    # begin within the history's budget behind it, so there are few. The leading system turn comes with them.
    opener = F.struct("place", "window", "start", (F.lit(budget) - F.col("system") - F.col("tokens")).alias("left"))
    later = F.collect_list(F.when(F.col("opens"), opener)).over(
        Window.partitionBy("conv_id").orderBy("start").rangeBetween(0, history))
    repeats = F.filter(later, lambda o: ~is_system & (o["place"] > F.col("place")) & (o["start"] - o["left"] <= F.col("start")))
    lead = F.when(F.col("opens") & (F.col("system") > 0) & (F.col("place") > 1), F.first("written").over(by_place))
    placed = opened.withColumn("lead", lead).withColumn("repeats", repeats).select(
        "*", F.explode(F.concat(F.array("window"), F.col("repeats.window"))).alias("in_window"))
    fresh = F.col("window") == F.col("in_window")
    turn = F.struct("place", fresh.alias("fresh"), (fresh & (F.col("role") == "assistant")).alias("target"), "written",
                    "chars", F.length("head").alias("head"), F.length("body").alias("body"), F.when(fresh, F.col("lead")).alias("lead"))
    # Without the repartition Spark would keep the turns where they were put in order, by conversation.
    by_window = placed.select("conv_id", F.col("in_window").cast("int").alias("window"), turn.alias("turn")) \
        .repartition("conv_id", "window")
    windows = by_window.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .withColumn("lead", F.filter("turns.lead", lambda text: text.isNotNull()))

    def with_span(so_far: F.Column, t: F.Column) -> F.Column:
        at = so_far["chars"] + t["head"]
        span = F.struct(at.cast("int").alias("start"), (at + t["body"]).cast("int").alias("end"))
        return F.struct((so_far["chars"] + t["chars"]).alias("chars"),
                        F.when(t["target"], F.concat(so_far["loss"], F.array(span))).otherwise(so_far["loss"]).alias("loss"))

    nothing = F.struct(F.length(F.array_join("lead", "")).alias("chars"),
                       F.array().cast("array<struct<start: int, end: int>>").alias("loss"))
    return windows.select(
        "conv_id", "window", (F.size("lead") + F.size(F.filter("turns", lambda t: ~t["fresh"]))).alias("repeated"),
        F.array_join(F.concat("lead", "turns.written"), "").alias("text"),
        F.aggregate("turns", nothing, with_span)["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """The turns and the text under the loss mask, read back from each window: conv_id, window,
    turns (role and text of its new turns), targets (the masked texts) and chars."""
    fresh_from = F.col("repeated") + 1

    def group(number: int) -> F.Column:
        found = F.regexp_extract_all("text", F.lit(TURN), F.lit(number))
        return F.transform(F.slice(found, fresh_from, F.size(found)), unescaped)

    turns = F.zip_with(group(1), group(2), lambda role, text: F.struct(role.alias("role"), text.alias("text")))
    targets = F.transform("loss", lambda s: unescaped(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"),
                          F.length("text").cast("long").alias("chars"))


def conversation_digests(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations and, from the windows alone, give each one's number of turns, the
    digests of its turns and of its training targets, and the characters written for it."""
    read = read_windows(format_windows(conversations, budget, history)).select(
        "conv_id", "window", F.size("turns").alias("n"), "chars", F.array_join("targets", "").alias("loss"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list(F.struct("window", "said", "loss"))).alias("w"))

    def digest(text: F.Column) -> F.Column:
        return F.sha2(F.encode(text, "UTF-8"), 256)

    said, loss = F.array_join(F.col("w.said"), ""), F.array_join(F.col("w.loss"), "")
    return whole.select("conv_id", "n_turns", digest(said).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), digest(loss).alias("loss_sha256"), "formatted_chars")
