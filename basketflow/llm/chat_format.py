r"""Conversations of any layout to one chat template, and back.

Records arrive as VARIANT values of mixed layouts. The nested field paths of a
record, as far as any layout knows them, are hashed to a fingerprint, and the
fingerprint selects a declarative mapping to canonical turns (role, text). Turns are then written into one
template; control strings inside texts are escaped, so that no text can end
its own turn or forge another, and the original reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.once import with_columns_once
from basketflow.sources.tables import read_table

TURN_START, TURN_END = "<|turn|>", "<|end|>"

#: Strings that steer a model or a tokenizer and must not come from a text; their order is part of the format.
CONTROL_STRINGS = (TURN_START, TURN_END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
ESCAPE = "␛"

TURNS = "array<struct<role:string,text:string>>"

#: Turns of a conversation formatted together before its parts are joined.
TURNS_PER_PART = 256


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths it needs and may have, and SQL for its turns over ``record``.

    A path is a field, or a field that holds a list of objects and one of
    their fields, as in ``messages.role``.
    """

    name: str
    fields: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout(
        "turn",
        ("role", "text"),
        "array(named_struct('role', record:role::string, 'text', record:text::string))",
    ),
    Layout(
        "messages",
        ("messages",),
        "transform(try_variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'),"
        " m -> named_struct('role', m.role, 'text', m.content))",
        ("messages.role", "messages.content"),
    ),
    Layout(
        "from_value",
        ("conversations",),
        "transform(try_variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'),"
        " m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END,"
        " 'text', m.value))",
        ("conversations.from", "conversations.value"),
    ),
    Layout(
        "prompt_response",
        ("prompt", "response"),
        "array(named_struct('role', 'user', 'text', record:prompt::string),"
        " named_struct('role', 'assistant', 'text', record:response::string))",
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        "array(named_struct('role', 'user', 'text',"
        " concat_ws('\\n\\n', record:instruction::string, nullif(record:input::string, ''))),"
        " named_struct('role', 'assistant', 'text', record:output::string))",
        ("input",),
    ),
)


def field_paths(record: Column, known: Sequence[str]) -> Column:
    """Which of the ``known`` field paths a VARIANT has, in order. A value that is no object has none."""
    names = F.map_keys(F.try_variant_get(record, "$", "map<string,variant>"))
    paths = [names]
    for holder in sorted({p.split(".")[0] for p in known if "." in p}):
        items = F.try_variant_get(record, f"$.{holder}", "array<map<string,variant>>")
        inner = F.array_distinct(F.flatten(F.transform(items, lambda item: F.coalesce(F.map_keys(item), F.array().cast("array<string>")))))
        paths.append(F.transform(inner, lambda name: F.concat(F.lit(f"{holder}."), name)))
    none = F.array().cast("array<string>")
    return F.array_sort(F.array_intersect(F.concat(*[F.coalesce(p, none) for p in paths]), F.array(*map(F.lit, known))))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def with_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` (a VARIANT column ``record`` and others) plus ``layout`` and ``turns``, which replace any columns so named.

    Fields that no layout knows are ignored, and optional ones may be absent.
    A record that still fits no layout stays, with a null layout and no turns.
    """
    known = sorted({p for x in layouts for p in x.fields + x.optional})
    choices = []
    for x in layouts:
        for n in range(len(x.optional) + 1):
            for some in combinations(x.optional, n):
                choices.append((fingerprint(F.array(*map(F.lit, sorted(x.fields + some)))), x))
    kept = [c for c in records.columns if c not in ("layout", "turns")]
    seen = with_columns_once(records.select(*kept), {"__print": fingerprint(field_paths(F.col("record"), known))})

    def chosen(value, default: Column) -> Column:
        return F.coalesce(reduce(lambda c, k: c.when(F.col("__print") == k[0], value(k[1])), choices, F), default)

    return seen.select(
        *kept,
        chosen(lambda x: F.lit(x.name), F.lit(None).cast("string")).alias("layout"),
        chosen(lambda x: F.expr(x.turns).cast(TURNS), F.array().cast(TURNS)).alias("turns"),
    )


def escaped(text: Column) -> Column:
    """``text`` without control strings: each becomes the escape sign and its number; null becomes empty."""
    out = F.replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(ESCAPE + "e"))
    for i, control in enumerate(CONTROL_STRINGS):
        out = F.replace(out, F.lit(control), F.lit(f"{ESCAPE}{i}"))
    return out


def unescaped(text: Column) -> Column:
    """The exact inverse of ``escaped``."""
    out = text
    for i, control in enumerate(CONTROL_STRINGS):
        out = F.replace(out, F.lit(f"{ESCAPE}{i}"), F.lit(control))
    return F.replace(out, F.lit(ESCAPE + "e"), F.lit(ESCAPE))


def _line(role: Column) -> Column:
    """A role on one line: its line breaks are escaped too."""
    return F.replace(escaped(role), F.lit("\n"), F.lit(ESCAPE + "n"))


def record_turns(records: DataFrame, key: str, order: str) -> DataFrame:
    """Rows of (``key``, ``order``, ``place``, ``role``, ``text``) from ``with_turns``; ``place`` numbers the turns of one record."""
    return records.select(key, order, F.posexplode("turns").alias("place", "__turn")).select(key, order, "place", "__turn.*")


def format_conversations(turns: DataFrame, key: str, order: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (``key``, ``order``, ``role``, ``text``), and ``place`` if one ``order`` has several turns.

    Columns: ``key``; ``formatted``, the whole templated text; ``loss_mask``,
    for each turn how many code points after the turn's start to ``skip`` and
    then to ``take`` as training targets (the trained role's texts only).
    Turns stand by ``order`` and ``place``, ties by role and text; repeated rows stay. A
    long conversation is formatted in parts, which are then joined.
    """
    role, text = _line(F.col("role")), escaped(F.col("text"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    trained = F.col("role").eqNullSafe(trained_role)
    skip = F.when(trained, F.length(head)).otherwise(F.length(head) + F.length(text) + len(TURN_END))
    piece = F.struct(
        F.col(order).alias("at"),
        (F.col("place") if "place" in turns.columns else F.lit(0)).alias("place"),
        F.concat(head, text, F.lit(TURN_END)).alias("piece"),
        F.struct(skip.alias("skip"), F.when(trained, F.length(text)).otherwise(0).alias("take")).alias("mask"),
    )
    parts = (
        turns.select(key, F.floor(F.col(order) / TURNS_PER_PART).alias("part"), piece.alias("turn"))
        .groupBy(key, "part")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            key,
            F.struct(
                "part",
                F.array_join(F.col("turns.piece"), "").alias("formatted"),
                F.col("turns.mask").alias("mask"),
            ).alias("part"),
        )
    )
    return (
        parts.groupBy(key)
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select(
            key,
            F.array_join(F.col("parts.formatted"), "").alias("formatted"),
            F.flatten(F.col("parts.mask")).alias("loss_mask"),
        )
    )


def read_turns(formatted: Column, loss_mask: Column) -> Column:
    """The turns in a templated text: role, text, and ``trained``, its text under the loss mask (unescaped)."""
    pieces = F.split(formatted, "\\Q" + TURN_END + "\\E")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(pair: Column) -> Column:
        piece, mask = pair["0"], pair["1"]
        role = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescaped(F.replace(F.substring(role, len(TURN_START) + 1, 2**31 - 1), F.lit(ESCAPE + "n"), F.lit("\n"))).alias("role"),
            unescaped(piece.substr(F.length(role) + 2, F.length(piece))).alias("text"),
            unescaped(piece.substr(mask["skip"] + 1, mask["take"])).alias("trained"),
        )

    return F.transform(F.arrays_zip(turns.alias("0"), loss_mask.alias("1")), turn)


def conversation_digests(formatted: DataFrame, key: str) -> DataFrame:
    """What the templated texts hold, read back from them: turn and loss counts with their SHA-256 digests."""
    turns = F.col("turns")
    trained = F.array_join(F.col("turns.trained"), "")
    each = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        key, F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted"), F.col("loss_mask")).alias("turns")
    )
    return read.select(
        key,
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_turn_rows(rows: DataFrame) -> DataFrame:
    """Format a table of one row per turn (conv_id, turn, role, text) and report what the output holds."""
    fields = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    records = rows.select("conv_id", "turn", F.to_variant_object(fields).alias("record"))
    turns = record_turns(with_turns(records), "conv_id", "turn")
    return conversation_digests(format_conversations(turns, "conv_id", "turn"), "conv_id")


def conversation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
