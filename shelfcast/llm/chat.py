"""Format conversations for fine-tuning: text segments with a loss flag each.

A template declares the markers around roles and texts, which role may follow which, and whose texts
are trained on.  Control strings inside roles and texts get a backslash after their first character,
one more than stands there already, so that every text can be read back exactly.

A null role or text is an empty one.  Turns are put in order by turn number, equal numbers by role
and text; repeated rows stay.  Conversations in a wrong order are formatted too and marked as such.
An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, role order and trained roles.  ``follows`` maps a role to those allowed after it;
    the empty role stands for the start of a conversation."""

    before_role: str = "<s>"
    before_text: str = "[INST]"
    after_text: str = "[/INST]</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    @property
    def _control_start(self) -> tuple[str, str]:
        firsts = "|".join(sorted({re.escape(c[0]) for c in self.controls}))
        rests = "|".join(re.escape(c[1:]) for c in self.controls)
        return f"({firsts})", rf"(\\*)(?={rests})"

    def escape(self, text: Column) -> Column:
        first, rest = self._control_start
        return F.regexp_replace(text, first + rest, r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        first, rest = self._control_start
        return F.regexp_replace(text, first + r"\\" + rest, "$1$2")


def _allowed(template: ChatTemplate, before: Column, role: Column) -> Column:
    """One step of the role machine: may ``role`` come after ``before``?"""
    steps = [f"{a}\n{b}" for a, roles in template.follows.items() for b in roles]
    return F.concat(before, F.lit("\n"), role).isin(steps)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``segments``, an array of (text, loss), and ``valid_order``.

    The segments' texts, joined, are the formatted conversation.  Markup is built turn by turn
    before the turns of a conversation are brought together.
    """
    template = template or ChatTemplate()
    role = F.coalesce("role", F.lit(""))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    marked = turns.select(
        "conv_id", F.struct(
            "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.array(
                segment(F.concat(F.lit(template.before_role), template.escape(role),
                                 F.lit(template.before_text)), F.lit(False)),
                segment(template.escape(F.coalesce("text", F.lit(""))),
                        role.isin(*template.trained_roles)),
                segment(F.lit(template.after_text), F.lit(False))).alias("segments")).alias("turn"))
    grouped = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    roles = F.col("turns.role")
    return (grouped
            .withColumn("steps", F.arrays_zip(
                F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size("turns") - 1)).alias("before"),
                roles.alias("role")))
            .select("conv_id", F.flatten("turns.segments").alias("segments"),
                    F.forall("steps", lambda s: _allowed(template, s["before"], s["role"]))
                    .alias("valid_order")))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The (role, text) pairs of a formatted conversation, parsed from its markers."""
    template = template or ChatTemplate()
    turns = F.split(formatted, re.escape(template.after_text))

    def turn(marked: Column) -> Column:
        parts = F.split(marked, re.escape(template.before_text), 2)
        role = F.substr(parts[0], F.lit(len(template.before_role) + 1))
        return F.struct(template.unescape(role).alias("role"),
                        template.unescape(parts[1]).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations, read them back and report sizes and digests of what was read."""
    template = template or ChatTemplate()
    read = (format_conversations(turns, template)
            .withColumn("formatted", F.array_join("segments.text", ""))
            .withColumn("turns", read_turns(F.col("formatted"), template))
            .withColumn("trained", F.array_join(F.transform(
                F.filter("segments", lambda s: s["loss"]),
                lambda s: template.unescape(s["text"])), "")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid_order")
