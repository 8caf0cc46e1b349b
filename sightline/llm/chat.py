"""Turn conversations into marked training text with a loss flag per segment.

A template states the control strings around each turn, which roles may
follow which, and whose text is learnt.  Control strings inside a text are
escaped by a backslash after their first character, so a text can never open
or close a turn, and reading back gives the text unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written; all control strings start with ``opening``."""

    opening: str = "<|"
    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    learnt: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escaped(self, text: Column) -> Column:
        first, rest = re.escape(self.opening[0]), re.escape(self.opening[1:])
        return F.regexp_replace(text, f"{first}(\\\\*){rest}", f"{self.opening[0]}$1\\\\{self.opening[1:]}")

    def unescaped(self, text: Column) -> Column:
        first, rest = re.escape(self.opening[0]), re.escape(self.opening[1:])
        return F.regexp_replace(text, f"{first}(\\\\*)\\\\{rest}", f"{self.opening[0]}$1{self.opening[1:]}")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and first_bad_turn.

    A finite-state machine walks over the roles; ``first_bad_turn`` is the
    position of the first turn that its role may not take, or null.  Such
    conversations are formatted all the same, for the caller to judge.  Turns
    are ordered by turn (null first), then role and text; repeated rows are
    turns of their own; a null role or text is empty.  Rows with a null
    conv_id form one conversation.  Other columns are ignored.
    """
    empty = F.lit("")
    said = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    allowed = F.create_map(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after for _ in (0, 1)])
    before = lambda i: F.when(i == 0, empty).otherwise(F.get("turns", i - 1)["role"])
    bad = F.filter(F.transform("turns", lambda t, i: F.when(
        F.element_at(allowed, F.concat(before(i), F.lit("\n"), t["role"])).isNull(), i)), lambda i: i.isNotNull())
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.turn), template.escaped(t["role"]), F.lit(template.says)), no),
        part(template.escaped(t["text"]), t["role"].isin(*template.learnt)),
        part(F.lit(template.end), no))))
    return talks.select("conv_id", segments.alias("segments"), F.get(bad, F.lit(0)).alias("first_bad_turn"))


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted text back: conv_id, turns (role, text), learnt (text under the loss flags) and formatted."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = F.split("formatted", re.escape(template.end))
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        template.unescaped(F.substring_index(F.substr(t, F.lit(len(template.turn) + 1)), template.says, 1)).alias("role"),
        template.unescaped(F.substring_index(t, template.says, -1)).alias("text")))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), "")
    return formatted.withColumn("formatted", whole).select("conv_id", turns.alias("turns"), learnt.alias("learnt"), "formatted", "first_bad_turn")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give sizes and digests of what was read."""
    read = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "first_bad_turn")
