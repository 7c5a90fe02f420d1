"""Conversations as training text with a loss mask, from a declarative template, and back.

The template names the strings that mark turns.  Inside texts and roles they are escaped, so a
text that imitates a turn stays text, and the formatted output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned, and which role may follow which ("" is the start).

    Texts and roles are escaped so that the marks cannot occur in them.  A template whose marks could still
    be taken for one another raises ValueError.
    """

    before: str = "### "
    after_role: str = ": "
    end: str = " </turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self):
        marks = (self.before, self.after_role, self.end)
        if not self.after_role or not self.end or "\\" in "".join(marks):
            raise ValueError("a template needs marks after the role and at the end, without backslashes")
        # The first mark after a role ends it; ends are looked for in the whole output.
        for own, others in ((self.after_role, (self.after_role,)), (self.end, marks)):
            core = _core(own)
            joins = any(m.endswith(core[:k]) or m.startswith(core[k:]) for k in range(1, len(core)) for m in others)
            if joins or sum(m.count(core) for m in others) > 1:
                raise ValueError(f"the mark {own!r} could begin or end within a mark")

    def escapes(self, role: bool) -> dict[str, str]:
        """What to write for strings that a text, or a role, must not hold.

        Each escape is a backslash and a letter that no mark has.  All backslashes of the text are
        escaped, so every backslash in the output begins an escape.
        """
        letters = [x for x in ascii_letters + digits if x not in self.before + self.after_role + self.end]
        marks = [self.end, self.before, *([self.after_role] if role else [])]
        plain = dict.fromkeys(["\\", *(_core(m) for m in marks if m)])
        if len(letters) < len(plain):
            raise ValueError("the marks leave no letters for escapes")
        return {p: "\\" + x for p, x in zip(plain, letters)}


def _core(mark: str) -> str:
    """A mark without the white space around it, unless it is nothing else."""
    return mark.strip(" \t\r\n") or mark


def _escape(text: Column, template: Template, role: bool = False) -> Column:
    for plain, escaped in template.escapes(role).items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, template: Template, role: bool = False) -> Column:
    for plain, escaped in reversed(template.escapes(role).items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _order_is_valid(roles: Column, template: Template) -> Column:
    """Runs the roles through the template's state machine; a conversation may end in any state."""
    moves = F.array(*(F.lit(f"{a}>{b}") for a, following in template.follows.items() for b in following))

    def step(state: Column, role: Column) -> Column:
        return F.when(F.array_contains(moves, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("!"))

    return F.aggregate(roles, F.lit(""), step) != "!"


def format_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id; valid_order (the roles follow each other as the template allows); segments
    (text and whether it counts for the loss); formatted (all segments joined).  Turns with the
    same number are ordered by role and text, those without a number come first.  A NULL role or
    text is empty.  Rows without a conv_id form one conversation.
    """
    template = template or Template()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role, text)
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.before), _escape(t["role"], template, role=True), F.lit(template.after_role))
        parts = ((head, F.lit(False)), (_escape(t["text"], template), t["role"].isin(*template.learned)), (F.lit(template.end), F.lit(False)))
        return F.array(*(F.struct(a.alias("text"), b.alias("loss")) for a, b in parts))

    chats = chats.select("conv_id", _order_is_valid(F.col("turns.role"), template).alias("valid_order"), F.flatten(F.transform("turns", segments)).alias("segments"))
    return chats.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    template = template or Template()
    pieces = F.split(formatted, f"\\Q{template.end}\\E", -1)

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.before) + 1), F.length(piece))
        at = F.instr(body, template.after_role)
        role, text = F.substring(body, F.lit(1), at - 1), F.substring(body, at + len(template.after_role), F.length(body))
        return F.struct(_unescape(role, template, role=True).alias("role"), _unescape(text, template).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """What the formatted conversations say, read back from the output.

    Returns conv_id; n_turns; turns_sha256 (of role, line break, text, line break for each turn);
    loss_chars and loss_sha256 (of the text that counts for the loss, unescaped); formatted_chars;
    valid_order.
    """
    template = template or Template()
    chats = format_chats(turns, template).withColumn("turns", read_turns(F.col("formatted"), template))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"], template)), "")
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
