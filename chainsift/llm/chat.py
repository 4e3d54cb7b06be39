"""Chat formatting of records in many layouts.

A record's nested field names are hashed into a fingerprint, which selects a
declarative mapping from that layout to canonical turns (role, text).  Turns
are then written in one template with control markers.  A marker string inside
a role or text is escaped, so that the output can always be read back exactly.

Edge cases: a null role or text is empty; fields that no layout uses are
ignored; an unknown layout gives null turns, never a guess; repeated turns are
kept, ordered by role and text; an empty table gives an empty result.  Text
columns never enter a VARIANT; a record of nested messages must fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
START, BODY, END = "<|start|>", "<|body|>", "<|end|>"
# Control strings of common chat templates: an opening character and the rest.
# An escaped one has a backslash more between the two.
REST = r"(\||/?s>|/?INST\]|/?SYS>)"
CONTROL, ESCAPED = r"([<\[])(\\*)" + REST, r"([<\[])\\(\\*)" + REST


def turn(role: str, text: str) -> str:
    """SQL for one turn: a literal role or a field of the record, and a field."""
    role = f"'{role}'" if role in ("user", "assistant") else field(role)
    return f"struct({role} AS role, {field(text)} AS text)"


def field(name: str) -> str:
    return f"coalesce(flat.{name}, try_variant_get(record, '$.{name}', 'string'))"


def message_list(name: str, role: str, text: str) -> str:
    """SQL for the turns of an array of message objects."""
    kind = f"array<struct<{role}:string,{text}:string>>"
    return (f"transform(try_variant_get(record, '$.{name}', '{kind}'), m -> struct("
            f"CASE m.{role} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.{role} END"
            f" AS role, m.{text} AS text))")


# Nested field names of a layout, in order -> its turns, as SQL over the VARIANT
# column "record" and the text columns of the row, "flat".
LAYOUTS = {
    "role text": f"array({turn('role', 'text')})",
    "content role": f"array({turn('role', 'content')})",
    "completion prompt": f"array({turn('user', 'prompt')}, {turn('assistant', 'completion')})",
    "prompt response": f"array({turn('user', 'prompt')}, {turn('assistant', 'response')})",
    "instruction output":
        f"array({turn('user', 'instruction')}, {turn('assistant', 'output')})",
    "input instruction output":
        f"array(struct('user' AS role, concat_ws('\\n\\n', {field('instruction')},"
        f" nullif({field('input')}, '')) AS text), {turn('assistant', 'output')})",
    "messages ARRAY<OBJECT<content role>>": message_list("messages", "role", "content"),
    "conversations ARRAY<OBJECT<from value>>": message_list("conversations", "from", "value"),
    "messages": "array()",
    "conversations": "array()",
}
FIELDS = sorted({word for layout in LAYOUTS for word in layout.replace("<", " ").replace(">", " ").split()
                 if word.islower()})


def field_paths(record: Column) -> Column:
    """The layout of a VARIANT record: its field names, nested as they are,
    without types and without fields that no layout uses."""
    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit(
        rf"(ARRAY<|OBJECT<|>|\b(?:{'|'.join(FIELDS)})(?=:))"), F.lit(1))
    paths = F.regexp_replace(F.array_join(tokens, " "), r"(?<=<) | (?=>)", "")
    for _ in range(4):  # what is left of unused nested fields
        paths = F.regexp_replace(paths, r" ?(ARRAY|OBJECT)<>", "")
    return F.regexp_replace(F.regexp_replace(paths, r"(?<=<) ", ""), r"^OBJECT<(.*)>$", "$1")


def flat_texts(columns: list[str]) -> Column:
    """The column ``flat``: these text columns, and null for every other field."""
    return F.struct(*[F.col(c) if c in columns else F.lit(None).cast("string").alias(c)
                      for c in FIELDS]).alias("flat")


def record_turns() -> Column:
    """The canonical turns of the columns ``record`` and ``flat``; null for an
    unknown layout."""
    fingerprint = F.xxhash64(field_paths(F.col("record")))
    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        turns = F.when(fingerprint == F.xxhash64(F.lit(layout)), F.expr(mapping).cast(TURNS)).otherwise(turns)
    return F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                 F.coalesce(t["text"], F.lit("")).alias("text")))


def read_records(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Rows as (key, _order, flat, record).

    Text columns are read as they are; the VARIANT, whose size is limited, only
    says that they have a value.
    """
    fields = {f.name: f.dataType.simpleString() for f in rows.schema if f.name in FIELDS}
    texts = [c for c, kind in fields.items() if kind == "string"]
    return rows.select(
        F.col(key), F.col(order).alias("_order"), flat_texts(texts),
        F.to_variant_object(F.struct(*[F.when(F.col(c).isNotNull(), F.lit("")).alias(c) if c in texts else c
                                       for c in fields])).alias("record"))


def conversations(rows: DataFrame, key: str, order: str) -> DataFrame:
    """(key, turns): the records of one conversation, each in any layout, as
    one list of turns."""
    turns = read_records(rows, key, order).select(key, "_order", record_turns().alias("turns"))
    return turns.groupBy(key).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("_order", "turns"))), lambda t: t["turns"])).alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def formatted(turns: Column) -> Column:
    """All turns as one training text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), escaped(t["role"]), F.lit(BODY), escaped(t["text"]), F.lit(END))), "")


def read_turns(text: Column) -> Column:
    """The turns written by :func:`formatted`."""
    parts = F.filter(F.split(text, r"<\|end\|>", -1), lambda p: p != "")

    def read(part: Column) -> Column:
        sides = F.split(F.substring(part, len(START) + 1, 2 ** 31 - 1), r"<\|body\|>", -1)
        return F.struct(unescaped(sides[0]).alias("role"), unescaped(sides[1]).alias("text"))

    return F.transform(parts, read)


def loss_texts(turns: Column, role: str = "assistant") -> Column:
    """The texts that the training loss covers: those of one role."""
    return F.transform(F.filter(turns, lambda t: t["role"] == role), lambda t: t["text"])


def format_conversations(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """(key, formatted, turns, loss): the training text of each conversation,
    its turns as read back from that text, and the text under the loss mask."""
    return (conversations(rows, key, order)
            .select(key, formatted(F.col("turns")).alias("formatted"))
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", F.array_join(loss_texts(F.col("turns")), "")))


def conversation_digests(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One line per formatted conversation for comparing exports: turn count,
    SHA-256 of the turns and of the loss text, and sizes in characters."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_conversations(rows, key, order).select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
