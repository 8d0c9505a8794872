"""Conversations of any known layout as one training text each, with the parts to learn from marked.

Data sets store dialogues as rows by turn, as lists of messages or as prompt and answer fields. The hash of a
record's nested field names selects a declarative mapping to canonical turns (role and text); the turns then go
through one template. Only DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role, which otherwise ends at the first one.
ROLE_BREAK = "<|br|>"

#: For each layout: its field names (``list[].field`` inside lists) and where the turns are: a list of
#: messages with its role and text fields, or (role, field) pairs in order.
LAYOUTS: list[tuple[tuple[str, ...], str | None, tuple[tuple[str, str], ...]]] = [
    (("messages", "messages[].content", "messages[].role"), "messages", (("role", "content"),)),
    (("conversations", "conversations[].from", "conversations[].value"), "conversations", (("from", "value"),)),
    (("instruction", "output"), None, (("user", "instruction"), ("assistant", "output"))),
    (("input", "instruction", "output"), None,
     (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    (("completion", "prompt"), None, (("user", "prompt"), ("assistant", "completion"))),
    (("prompt", "response"), None, (("user", "prompt"), ("assistant", "response"))),
    (("prompt", "response", "system"), None, (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    (("answer", "question"), None, (("user", "question"), ("assistant", "answer"))),
]
#: The layout with a row for each turn.
ROWS = (("role", "text", "turn"), None, ())
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURNS = "array<struct<role: string, text: string>>"


def schema_fingerprint(record: Column) -> Column:
    """Hash of the sorted field paths of a JSON record, of those that some layout uses; others are ignored."""
    known = sorted({path for paths, _, _ in LAYOUTS for path in paths})

    def below(name: str) -> Column:
        keys = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
        return F.transform(F.coalesce(keys, F.array()), lambda key: F.concat(F.lit(f"{name}[]."), key))

    nested = [below(name) for name in sorted({name for _, name, _ in LAYOUTS if name})]
    paths = F.concat(F.coalesce(F.json_object_keys(record), F.array()), *nested)
    return F.xxhash64(F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, known)))))


def turns_of_records(record: Column) -> Column:
    """Canonical turns of a JSON record; null if no layout fits. Absent and null fields give no turn."""
    def listed(name: str, role: str, text: str) -> Column:
        items = F.from_json(F.get_json_object(record, f"$.{name}"), f"array<struct<`{role}`: string, `{text}`: string>>")
        return F.transform(items, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))

    out = F.lit(None).cast(TURNS)
    for paths, name, fields in LAYOUTS:
        if name:
            turns = listed(name, *fields[0])
        else:
            turns = F.filter(F.array(*[F.struct(F.lit(role).alias("role"), F.get_json_object(record, f"$.{field}").alias("text"))
                                       for role, field in fields]), lambda m: m["text"].isNotNull())
        mark = F.xxhash64(F.array(*map(F.lit, sorted(paths))))
        out = F.when(schema_fingerprint(record) == mark, turns).otherwise(out)
    return canonical_roles(out)


def canonical_roles(turns: Column) -> Column:
    """Turns with other names of the known roles replaced."""
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(turns, lambda m: F.struct(F.coalesce(names[m["role"]], m["role"]).alias("role"), m["text"].alias("text")))


def turns_of_rows(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Canonical turns from one row per turn: the conversation's key and ``turns`` in the order of ``turn``.

    Rows without a turn number come first; rows that share one are ordered by role and text, and repeated rows
    stay. Rows without a conversation key form one conversation. A conversation is one value of the result,
    so it must fit into a task.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(conversation).agg(ordered.alias("turns")).withColumn(
        "turns", F.transform("turns", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))))


def field_paths(schema: T.StructType) -> set[str]:
    """Names of a table's columns, with ``list[].field`` for the fields of structs in lists."""
    out = set(schema.names)
    for field in schema:
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            out |= {f"{field.name}[].{name}" for name in field.dataType.elementType.names}
    return out


def fingerprint(paths: Iterable[str], layouts: list) -> str:
    """Digest of those field paths that some of the layouts use; others are ignored."""
    known = {path for layout in layouts for path in layout[0]}
    return hashlib.sha256("\n".join(sorted(known.intersection(paths))).encode()).hexdigest()


def turns_of_table(table: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``turns`` of every conversation of a table in any known layout, found by the fingerprint of its columns.

    Tables with a row for each turn give the conversation's key and its turns (see :func:`turns_of_rows`). Others keep
    their columns; null fields give no turn, and null lists give null. A table that fits no layout is refused.
    """
    paths = field_paths(table.schema)
    found = [layout for layouts in ([ROWS], LAYOUTS) for layout in layouts
             if fingerprint(layout[0], layouts) == fingerprint(paths, layouts)]
    if not found:
        raise ValueError("no known layout of conversations has these columns: " + ", ".join(table.columns))
    _, name, fields = found[0]
    if found[0] is ROWS:
        return turns_of_rows(table, conversation)
    if name:
        role, text = fields[0]
        turns = F.transform(name, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    else:
        turns = F.filter(F.array(*[F.struct(F.lit(role).alias("role"), F.col(field).alias("text")) for role, field in fields]),
                         lambda m: m["text"].isNotNull())
    return table.withColumn("turns", canonical_roles(turns))


def escape(text: Column) -> Column:
    """Break up control strings: ``<|`` gets a backslash inside, and what looks like it gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(turns: Column, learn_from: str = "assistant") -> Column:
    """The formatted conversation as consecutive segments: ``text``, and ``learn`` for what the model learns.

    Null roles and texts count as empty.
    """
    def segments(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
        text = escape(F.coalesce(turn["text"], F.lit("")))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("learn")),
                       F.struct(text.alias("text"), (role == learn_from).alias("learn")),
                       F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("learn")))

    return F.flatten(F.transform(turns, segments))


def read_turns(formatted: Column) -> Column:
    """Canonical turns of a formatted conversation."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|im_start\|>")) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and its ``segments`` to rows with canonical ``turns``; other columns stay."""
    return conversations.withColumn("segments", format_turns(F.col("turns"))) \
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: turns and learned text as counts and digests."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("back"), learned.alias("learned")) \
        .select("conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
