"""Chat records of any common layout as one training text with a loss mask.

Data sets store conversations as prompt and response, as an instruction with an
input and an output, or as lists of messages whose fields have other names. The
nested field paths that a record fills are hashed to a fingerprint; the
fingerprint selects a declarative mapping to canonical turns (role, text). One
table may mix layouts row by row, as a reader of JSON lines returns them.

In the text, ``<turn role>`` and ``</turn>`` mark the turns. A backslash splits
these marks wherever they occur inside a role or a text, and backslashes are
doubled, so the turns can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.native import let

CLOSE = "</turn>\n"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Either a list of messages (``messages`` names the array, ``role`` and ``text``
    its fields, ``roles`` renames role values) or single ``fields``: for each turn,
    its role and the columns that make its text, joined by a blank line."""

    messages: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> tuple[str, list[str]]:
        """The path a record of this layout always fills, and those it may fill."""
        if self.messages:
            return f"{self.messages}[]", [f"{self.messages}[].{f}" for f in (self.role, self.text)]
        names = [name for _, columns in self.fields for name in columns]
        user = next(columns[0] for role, columns in self.fields if role == "user")
        return user, [name for name in names if name != user]


LAYOUTS = [
    Layout(messages="turns", role="role", text="text"),
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
]


def _field(df: DataFrame, path: str) -> Column | None:
    """The value at a path, or the list of values in an array; None if the table
    has no such column."""
    top, _, inner = path.partition("[].")
    top = top.removesuffix("[]")
    if top not in df.columns:
        return None
    kind = df.schema[top].dataType
    if path == top:
        return F.col(top).cast("string") if kind.typeName() != "array" else None
    if kind.typeName() != "array" or kind.elementType.typeName() != "struct":
        return None
    if not inner:
        return F.col(top)
    return F.transform(top, lambda m: m[inner].cast("string")) if inner in kind.elementType.names else None


def _known_paths() -> list[str]:
    return sorted({p for layout in LAYOUTS for p in (layout.paths()[0], *layout.paths()[1])})


def fingerprint(df: DataFrame) -> Column:
    """Hash of the known field paths that a row fills. Other columns do not count."""
    filled = []
    for path in _known_paths():
        value = _field(df, path)
        if value is not None:
            present = F.exists(value, lambda v: v.isNotNull()) if "[]." in path else value.isNotNull()
            filled.append(F.when(present, F.lit(path)))
    return F.xxhash64(F.concat_ws(" ", *filled))


def _fingerprints(layout: Layout) -> list[Column]:
    needed, optional = layout.paths()
    return [F.xxhash64(F.lit(" ".join(sorted({needed, *some}))))
            for n in range(len(optional) + 1) for some in combinations(optional, n)]


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(df: DataFrame, layout: Layout) -> Column | None:
    nothing = F.lit(None).cast("string")
    if layout.messages:
        if _field(df, f"{layout.messages}[]") is None:
            return None
        names = df.schema[layout.messages].dataType.elementType.names

        def message(m: Column) -> Column:
            role = m[layout.role].cast("string") if layout.role in names else nothing
            renamed = reduce(lambda rest, r: F.when(role == r[0], r[1]).otherwise(rest), layout.roles.items(), role)
            return _turn(renamed, m[layout.text].cast("string") if layout.text in names else nothing)

        return F.transform(layout.messages, message)

    turns = []
    for role, columns in layout.fields:
        values = [v for v in (_field(df, c) for c in columns) if v is not None]
        if values:
            present = reduce(lambda a, b: a | b, [v.isNotNull() for v in values])
            turns.append(F.when(present, _turn(F.lit(role), F.concat_ws("\n\n", *values))))
    return F.filter(F.array(*turns), lambda t: t.isNotNull()) if turns else None


def canonical_turns(df: DataFrame) -> Column:
    """array<struct<role, text>> for each row of ``df``; NULL when the row fills a set
    of fields that no layout has. A NULL role or text counts as empty."""
    key = fingerprint(df)
    choices = [(key.isin(*_fingerprints(layout)), _mapped(df, layout)) for layout in LAYOUTS]
    unknown = F.lit(None).cast("array<struct<role:string,text:string>>")
    return reduce(lambda rest, c: F.when(c[0], c[1]).otherwise(rest),
                  [c for c in reversed(choices) if c[1] is not None], unknown)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def segments(turns: Column) -> Column:
    """The formatted conversation in pieces (text, loss); loss is true for the text of
    the assistant's turns, which a model is trained to write."""
    def pieces(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit(">"), F.lit("\\>"))
        rows = [(F.concat(F.lit("<turn "), role, F.lit(">\n")), F.lit(False)),
                (escape(turn["text"]), turn["role"] == LEARNED_ROLE), (F.lit(CLOSE), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in rows])

    return F.flatten(F.transform(turns, pieces))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    header = r"(?s)^<turn ([^\\>]*+(?:\\.[^\\>]*+)*+)>\n(.*)$"
    parts = F.split(formatted, CLOSE, -1)
    return let(parts, lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), lambda part: F.struct(
        unescape(F.regexp_extract(part, header, 1)).alias("role"),
        unescape(F.regexp_extract(part, header, 2)).alias("text"))))


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns): rows (conv_id, turn, role, text) as one record for each
    conversation, by turn; equal turn numbers by role, then text. Repeated rows stay."""
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))


def format_chats(records: DataFrame) -> DataFrame:
    """``records`` of any known layout plus ``segments`` and ``formatted``, their
    joined text. Both are NULL for an unknown layout and empty without turns."""
    return (records.withColumn("segments", let(canonical_turns(records), segments))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as one row for each turn, and describe what a reader
    of the output gets back: the turns, and the text under the loss mask."""
    chats = format_chats(gather_turns(rows))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    digests = chats.select(
        "conv_id", let(turns, lambda t: F.struct(F.size(t).cast("long").alias("n_turns"),
                                                 F.sha2(F.array_join(t, ""), 256).alias("turns_sha256"))).alias("t"),
        let(learned, lambda x: F.struct(F.length(x).cast("long").alias("loss_chars"),
                                        F.sha2(x, 256).alias("loss_sha256"))).alias("x"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return digests.select("conv_id", "t.*", "x.*", "formatted_chars")
