"""Chat conversations as training text, with the part to learn from marked.

A template states the control strings around a turn, the roles whose text is learned, and a
finite-state machine over roles: which role may follow which. Every turn becomes segments (control
string or text, each with its loss flag). Control strings start with ``<|``; a text that holds
``<|`` gets a backslash in between, one more than it had, so that it can't be taken for a control
string and comes back unchanged.

Null roles and texts count as empty. Turns are ordered by number, then role and text; rows without
a number come first, and repeated rows are turns of their own. A conversation that breaks the
turn order is still formatted whole, with ``valid_order`` false.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<start>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, learned roles and the roles that may follow each role (or the start)."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(x.startswith("<|") for x in (self.turn, self.text, self.end)):
            raise ValueError("control strings start with <|")


TEMPLATE = ChatTemplate()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def valid_order(roles: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Runs the state machine over an array of roles; a forbidden step leads to no state (null)."""

    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == before) & role.isin(*after))
        return F.when(allowed, role)

    return F.coalesce(F.aggregate(roles, F.lit(START), step).isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Per ``conv_id``: ``segments`` (array of text and loss flag, in order) and ``valid_order``."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    whole = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), escaped(t["role"]), F.lit(template.text))
        parts = ((head, F.lit(False)), (escaped(t["text"]), t["role"].isin(*template.learned)), (F.lit(template.end), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), valid_order(F.col("turns.role"), template).alias("valid_order"))


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Reads a formatted conversation back as an array of role and text."""

    def turn(part: Column) -> Column:
        head = F.instr(part, template.text)
        text = F.substring(part, head + len(template.text), F.length(part) - head - len(template.text) - len(template.end) + 1)
        return F.struct(unescaped(F.substring(part, F.lit(1), head - 1)).alias("role"), unescaped(text).alias("text"))

    mark = template.turn.replace("|", r"\|")
    return F.transform(F.slice(F.split(formatted, mark), F.lit(2), F.size(F.split(formatted, mark))), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turn count and digests of each conversation as read back from its formatted text."""
    out = format_conversations(turns)
    out = out.withColumn("formatted", F.array_join("segments.text", ""))
    out = out.withColumn("back", read_turns(F.col("formatted")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    out = out.withColumn("learned", F.array_join(learned, ""))
    lines = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
