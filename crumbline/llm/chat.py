"""Training text from chat logs: events are folded into final messages, then rendered.

A log holds what happened, not what was said in the end: replies arrive in pieces, users edit
their messages and ask for another reply. An event belongs to a message of a conversation and
has a ``kind``:

- ``delta``: its text is appended to the message
- ``message`` or ``edit``: its text replaces the message's text
- ``regenerate``: the message starts anew, with the event's text if it has one
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tables import saved

START, END = "<|im_start|>", "<|im_end|>"


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, position, role, text`` from events ``conv_id, seq, message, kind,
    role, text``.

    Events count in order of ``seq``; equal ones in order of kind, role and text. A message
    stands where its first event stood and has the role named last. A null text is empty, a null
    kind a ``message``. A message's events meet in one task, never a whole log.
    """
    entry = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    grouped = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(entry)).alias("events"))
    anew = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i)))
    standing = F.slice("events", F.coalesce(anew, F.lit(0)) + 1, F.size("events"))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return grouped.select(
        "conv_id",
        F.struct(F.get("events", F.lit(0))["seq"].alias("seq"), "message").alias("position"),
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(standing, lambda e: e["text"]), "").alias("text"),
    )


def escape_text(text: Column) -> Column:
    """Puts a backslash between ``<`` and ``|``, one more where some stand already, so that no
    text holds a control string. :func:`unescape_text` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


# A role ends at the line's end, so newlines are escaped too. The order matters.
_ROLE_SIGNS = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def _escape_role(role: Column) -> Column:
    for sign, code in _ROLE_SIGNS:
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for sign, code in reversed(_ROLE_SIGNS):
        role = F.replace(role, F.lit(code), F.lit(sign))
    return role


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id, text, loss``.

    ``loss`` says what the model learns from: per message of ``learn_role``, its ``turn`` (from
    0) and the ``start`` and ``length`` of its text within the turn, in code points. A
    conversation is one row, however long.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        head = F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
        body = escape_text(t["text"])
        return F.struct(
            F.concat(head, body, F.lit(END + "\n")).alias("text"),
            (t["role"] == learn_role).alias("learn"),
            F.struct(i.alias("turn"), F.length(head).alias("start"), F.length(body).alias("length")).alias("loss"),
        )

    pieces = turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: p["loss"]).alias("loss"),
    )


def format_chats(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Fold a log and render its conversations. An empty log gives no rows, other columns are
    ignored."""
    return render(fold_messages(events), learn_role)


def saved_chats(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """:func:`format_chats`, written as a table and read from it."""
    return saved(format_chats(events, learn_role), "formatted-chats")


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns (role, text), learned, formatted_chars``: the messages as they were, the texts under
    the loss mask and the rendered text's length, from the rendered text alone."""
    body = lambda piece: F.substring_index(piece, "\n", 1)
    cut = formatted.withColumn("pieces", F.split("text", r"(?=<\|im_start\|>)"))
    turn = lambda p: F.struct(
        _unescape_role(F.replace(body(p), F.lit(START), F.lit(""))).alias("role"),
        unescape_text(F.substr(p, F.length(body(p)) + 2, F.length(p) - F.length(body(p)) - len("\n" + END + "\n"))).alias("text"),
    )
    learned = lambda s: unescape_text(F.substr(F.get("pieces", s["turn"]), s["start"] + 1, s["length"]))
    return cut.select("conv_id", F.transform("pieces", turn).alias("turns"), F.transform("loss", learned).alias("learned"), F.length("text").cast("long").alias("formatted_chars"))


def digests(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what :func:`read_back` finds, to compare with the source."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    back = read_back(formatted).withColumn("learned", F.array_join("learned", ""))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
