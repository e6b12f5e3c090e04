"""Format conversations for training: turn markers, reversible escaping and loss flags.

A declarative template names the marker strings, the roles whose text is learnt, and the
allowed successions of roles. A finite-state machine walks each conversation's roles and
reports the first turn that breaks the order; such conversations are formatted all the
same, so that the caller decides. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """One turn reads ``before_role role before_text text after_text``.

    ``markers`` are the control strings that a text must not contain as they are; each
    starts with a character that occurs nowhere else in a marker, and none has a backslash.
    """

    before_role: str = "<s>"
    before_text: str = "[INST]"
    after_text: str = "[/INST]</s>"
    markers: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash and put one behind the first character of every marker."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for marker in template.markers:
        text = F.replace(text, F.lit(marker), F.lit(marker[0] + "\\" + marker[1:]))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a doubled backslash stands for one, a single one for nothing."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _order_state(roles: Column, template: ChatTemplate) -> Column:
    """State of the role machine after all turns: the last role, or ``broken``."""
    allowed = F.create_map(*(F.lit(x) for a, nexts in template.follows.items() for b in nexts for x in (f"{a}>{b}", b)))
    step = lambda state, role: F.coalesce(F.try_element_at(allowed, F.concat(state, F.lit(">"), role)), F.lit(BROKEN))
    return F.aggregate(roles, F.lit(START), step)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), ``formatted`` text and ``valid_order``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` only. Rows are taken by ``turn``;
    equal turns by role and text. A null text or role is empty; an empty or unknown role
    breaks the order. Repeated rows are turns of their own. No rows give no conversation.
    """
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda t: F.array(
        segment(F.concat(F.lit(template.before_role), escape(t["role"], template), F.lit(template.before_text)), F.lit(False)),
        segment(escape(t["text"], template), t["role"].isin(*sorted(template.learnt))),
        segment(F.lit(template.after_text), F.lit(False)))
    out = rows.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"),
                      (_order_state(F.transform("turns", lambda t: t["role"]), template) != BROKEN).alias("valid_order"))
    return out.withColumn("formatted", F.concat_ws("", F.transform("segments", lambda s: s["text"])))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> tuple[Column, Column]:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    quote = lambda s: "\\Q" + s + "\\E"
    pattern = f"(?s){quote(template.before_role)}(.*?){quote(template.before_text)}(.*?){quote(template.after_text)}"
    group = lambda n: F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(n)), unescape)
    return group(1), group(2)


def formatting_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: turns, text under the loss mask, and their SHA-256 digests."""
    roles, texts = read_turns(F.col("formatted"), template)
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", "valid_order", roles.alias("roles"), texts.alias("texts"),
                            F.concat_ws("", learnt).alias("learnt"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    line = lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n"))
    return read.select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.zip_with("roles", "texts", line)), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars", "valid_order")
