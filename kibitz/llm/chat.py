"""Chat formatting that provably reads back as the conversation it came from.

A conversation becomes one text of marked turns, with the assistant's texts under a loss
mask. The format has a small grammar: a turn is its start mark, a role, a line feed, a
text without control strings, and its end mark. Every turn is written plainly, parsed
again and compared with its source; where they differ, the turn's control strings are
escaped, and the result is parsed and compared once more. Everything is built from SQL
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.[]{}()*+-?^$|/<>" and c not in "/<>" else c for c in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, and the strings that a tokenizer would take for control tokens."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _patterns(self, escapes: str) -> list[str]:
        """One pattern for each first character, matching the escapes that follow it."""
        rest: dict[str, list[str]] = {}
        for control in self.controls:
            rest.setdefault(control[0], []).append(_quote(control[1:]))
        return [f"(?<={_quote(first)}){escapes}(?={'|'.join(ends)})" for first, ends in rest.items()]

    def escape(self, text: Column) -> Column:
        """Puts a backslash after the first character of every control string; one that
        already has some gets one more, so that ``unescape`` always gives the text back."""
        for pattern in self._patterns(r"(\\*)"):
            text = F.regexp_replace(text, pattern, r"\\$1")
        return text

    def unescape(self, text: Column) -> Column:
        for pattern in self._patterns(r"\\(\\*)"):
            text = F.regexp_replace(text, pattern, "$1")
        return text

    def has_control(self, text: Column) -> Column:
        return text.rlike("|".join(_quote(c) for c in self.controls))

    def write_turn(self, role: Column, text: Column) -> Column:
        return F.concat(F.lit(self.start), role, F.lit("\n"), text, F.lit(self.end))

    def read_turn(self, piece: Column) -> Column:
        """(role, text) of a written turn without its end mark; null where the grammar
        doesn't allow it."""
        body = F.substr(piece, F.lit(len(self.start) + 1))
        cut = F.instr(body, "\n")
        role, text = F.substr(body, F.lit(1), cut - 1), F.substr(body, cut + 1)
        valid = (F.startswith(piece, F.lit(self.start)) & (cut > 0)
                 & ~self.has_control(role) & ~self.has_control(text))
        return F.when(valid, F.struct(_plain_role(role).alias("role"), self.unescape(text).alias("text")))


#: Characters that a role can't hold as they are, with what stands for them.
ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B"))


def _safe_role(role: Column) -> Column:
    for plain, code in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _plain_role(role: Column) -> Column:
    for plain, code in reversed(ROLE_ESCAPES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, formatted (the whole text) and loss_spans, an array of
    (turn, start, length): characters of a turn, counted from the turn's own start mark,
    on which a model is trained. Turns stand in the order of ``turn``, then role and text, so
    repeated rows and repeated turn numbers all stay. A null role or text counts as empty;
    a null conv_id is a conversation of its own; other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    role = _safe_role(F.col("role"))

    def differs(text: Column) -> Column:
        piece = F.concat(F.lit(template.start), role, F.lit("\n"), text)
        return ~template.read_turn(piece).eqNullSafe(F.struct("role", "text"))

    written = rows.withColumn("body", F.when(differs(F.col("text")), template.escape(F.col("text")))
                              .otherwise(F.col("text")))
    checked = written.withColumn("body", F.when(differs(F.col("body")), F.raise_error(
        F.lit("a chat turn doesn't read back as written"))).otherwise(F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = checked.select(
        "conv_id", F.row_number().over(order).alias("at"),
        template.write_turn(role, F.col("body")).alias("piece"),
        F.when(F.col("role") == trained_role,
               F.struct((F.char_length(role) + len(template.start) + 2).alias("start"),
                        F.char_length("body").alias("length"))).alias("loss"))
    joined = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "loss"))).alias("turns"))
    trained = F.filter("turns", lambda t: t.loss.isNotNull())
    return joined.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t.piece), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(
            t["at"].alias("turn"), t.loss.start.alias("start"), t.loss.length.alias("length"))).alias("loss_spans"))


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parses formatted conversations: conv_id, turns (role, text) and trained_text, all
    text under the loss mask, unescaped, in order."""
    pieces = F.split("formatted", _quote(template.end))
    found = formatted.withColumn("pieces", F.slice(pieces, F.lit(1), F.size(pieces) - 1))
    masked = F.transform("loss_spans", lambda s: template.unescape(
        F.substr(F.element_at("pieces", s.turn), s.start, s.length)))
    return found.select(
        "conv_id", F.transform("pieces", template.read_turn).alias("turns"),
        F.array_join(masked, "").alias("trained_text"), F.char_length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and returns fingerprints of what reads back from the output:
    conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars."""
    read = read_conversations(format_conversations(turns, template), template)
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"), "formatted_chars")
