r"""Conversations as training windows of a token budget, cut between turns.

Running sums of the turns' tokens lay each conversation over a grid of the window's
capacity: turns inside one cell share a window, and a turn that crosses cells has its
own, so a window is over budget only where a single turn is. Every window repeats the
system turn and as many of the turns just before it as the history budget holds. Loss
falls on assistant texts, each in one window only; repeated ones are masked.

Template: ``[ROLE]role[/ROLE]text</s>`` for each turn. Control strings inside roles and
texts get a backslash after their bracket (``<\/s>``), and those that already have
some get one more, so the text can be read back exactly.

Everything is DataFrame functions: no Python runs on the workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256
#: Tokens that a turn's marks take.
TURN_MARKS = 4
_CONTROL = r"(/?(?:s>|INST\]|ROLE\]))"


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their bracket."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, r"$1$2$3")


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taking a word's every six characters as one."""
    return F.regexp_count(text, F.lit(r"\S{1,6}")).cast("long")


def _piece(turn: Column) -> Column:
    return F.concat(F.lit("[ROLE]"), escape(turn["role"]), F.lit("[/ROLE]"), escape(turn["text"]), F.lit("</s>"))


def format_windows(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window, text, loss_spans (0-based start and length in characters
    of ``text``), repeated_turns (leading turns seen before), n_turns and n_tokens.
    Null roles and texts are empty; turns with equal numbers go by role and text, those
    without a number come last, and rows without a conversation form one of their own.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    each = Window.partitionBy("conv_id")
    order = each.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = (turns.withColumn("place", F.row_number().over(order))
              .withColumn("lead", (F.col("place") == 1) & (F.col("role") == "system"))
              .withColumn("size", token_estimate(F.col("text")) + TURN_MARKS)
              .withColumn("cost", F.when(F.col("lead"), 0).otherwise(F.col("size"))))
    running = each.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (placed.withColumn("before", F.coalesce(F.sum("cost").over(running), F.lit(0)))
              .withColumn("system_size", F.max(F.when(F.col("lead"), F.col("size"))).over(each))
              .withColumn("room", F.greatest(F.lit(budget - history) - F.coalesce("system_size", F.lit(0)),
                                             F.lit(budget // 4)))
              .withColumn("window", F.expr("before div room + (before + greatest(cost, 1) - 1) div room")))
    turn = F.struct("place", "role", "text")
    recent = each.orderBy("before").rangeBetween(-history, -1)
    opens = F.coalesce(F.lag("window").over(each.orderBy("place")) != F.col("window"), F.lit(False))
    placed = (placed.withColumn("opens", opens)
              .withColumn("recent", F.collect_list(F.when(~F.col("lead"), turn)).over(recent))
              .withColumn("system", F.max(F.when(F.col("lead"), turn)).over(each))
              .withColumn("again", F.when(F.col("opens"), F.concat(
                  F.filter(F.array("system"), lambda t: t.isNotNull()), F.array_sort("recent")))))
    windows = (placed.groupBy("conv_id", "window")
               .agg(F.array_sort(F.collect_list(turn)).alias("own"), F.max("again").alias("again"))
               .withColumn("again", F.coalesce("again", F.slice("own", 1, 0)))
               .withColumn("turns", F.concat("again", "own"))
               .withColumn("pieces", F.transform("turns", _piece)))
    start = lambda i: F.aggregate(F.slice("pieces", 1, i), F.lit(0), lambda n, p: n + F.length(p))
    spans = F.filter(
        F.transform("turns", lambda t, i: F.when(
            (i >= F.size("again")) & (t["role"] == "assistant"),
            F.struct((start(i) + F.length(F.lit("[ROLE]assistant[/ROLE]"))).alias("start"),
                     F.length(escape(t["text"])).alias("length")))),
        lambda s: s.isNotNull())
    return windows.select(
        "conv_id", "window", F.concat_ws("", "pieces").alias("text"), spans.alias("loss_spans"),
        F.size("again").alias("repeated_turns"), F.size("turns").alias("n_turns"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + token_estimate(t["text"]) + TURN_MARKS)
        .alias("n_tokens"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Add ``turns``, the new (role, text) turns of each window, and ``targets``, the texts under loss."""
    parts = F.split("text", "</s>", -1)
    parts = F.slice(parts, F.col("repeated_turns") + 1, F.size(parts) - 1 - F.col("repeated_turns"))
    mark = "[/ROLE]"
    turn = lambda p: F.struct(
        unescape(F.substr(p, F.lit(len("[ROLE]") + 1), F.instr(p, mark) - len("[ROLE]") - 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, mark) + len(mark))).alias("text"))
    return (windows.withColumn("turns", F.transform(parts, turn))
            .withColumn("targets", F.transform("loss_spans", lambda s: unescape(
                F.substr(F.col("text"), s["start"] + 1, s["length"])))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation with digests of its turns and targets."""
    whole = (read_turns(windows).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"),
                  F.sum(F.length("text")).alias("formatted_chars"), F.count("*").alias("n_windows")))
    turns, targets = F.flatten("w.turns"), F.concat_ws("", F.flatten("w.targets"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"), "n_windows")
