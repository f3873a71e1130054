"""Bring chat records of different layouts into one turn format and write it as marked text.

A record's layout is recognised by its fingerprint, the hash of the nested field paths that it
fills.  Each known fingerprint selects a declarative mapping to turns.  The written form
marks every turn; control strings inside texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are: single fields by role, or a list of messages.

    ``fields`` holds (role, field path) in turn order.  ``optional`` names those that a record may
    leave out.  ``messages`` is (list, role field, text field); ``roles`` renames roles found there.
    """
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()

    def path_sets(self) -> list[tuple[str, ...]]:
        """Every set of field paths that a record of this layout can fill."""
        if self.messages:
            name, role, text = self.messages
            return [tuple(sorted((f"{name}.{role}", f"{name}.{text}")))]
        needed = [p for _, p in self.fields if p not in self.optional]
        return [tuple(sorted((*needed, *some))) for n in range(len(self.optional) + 1)
                for some in combinations(self.optional, n)]


#: Common public layouts of instruction and chat data.
LAYOUTS = (
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value"),
           roles=(("human", "user"), ("gpt", "assistant"))),
)


def _leaves(kind: DataType, path: str) -> list[str]:
    if isinstance(kind, ArrayType):
        return _leaves(kind.elementType, path)
    if isinstance(kind, StructType):
        return [x for f in kind for x in _leaves(f.dataType, f"{path}.{f.name}")]
    return [path]


def _quoted(path: str) -> Column:
    return F.col(".".join(f"`{x}`" for x in path.split(".")))


def schema_fingerprint(records: DataFrame, ignore: tuple[str, ...] = ()) -> Column:
    """Hash of the sorted nested paths of the fields that are not null in a row."""
    filled = []
    for field in records.schema:
        if field.name in ignore:
            continue
        if isinstance(field.dataType, StructType):
            filled += [F.when(_quoted(p).isNotNull(), F.lit(p)) for p in _leaves(field.dataType, field.name)]
        else:
            filled += [F.when(F.col(f"`{field.name}`").isNotNull(), F.lit(p))
                       for p in _leaves(field.dataType, field.name)]
    return F.xxhash64(F.array_sort(F.array_compact(F.array(*filled))) if filled else F.array().cast("array<string>"))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout, names: set[str]) -> Column | None:
    """The mapping of a layout as an expression; None if the table lacks its fields."""
    if layout.messages:
        name, role, text = layout.messages
        if name not in names:
            return None
        renamed = dict(layout.roles)

        def canonical(m):
            said = m[role]
            for old, new in renamed.items():
                said = F.when(m[role] == old, F.lit(new)).otherwise(said)
            return _turn(said, m[text])
        return F.transform(F.col(f"`{name}`"), canonical)
    if any(p.split(".")[0] not in names for _, p in layout.fields if p not in layout.optional):
        return None
    return F.array_compact(F.array(*[
        F.when(_quoted(p).isNotNull(), _turn(F.lit(role), _quoted(p)))
        for role, p in layout.fields if p.split(".")[0] in names]))


def canonical_turns(records: DataFrame, id_cols: tuple[str, ...] = ("conv_id",),
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``id_cols, layout, turns`` for each record; ``turns`` is an array of (role, text).

    ``layout`` is the position of the matching layout, or null with null ``turns`` where a record
    fills an unknown set of fields.  Null roles and texts inside turns become ''.
    All columns but ``id_cols`` count as fields of the record.  Repeated records are kept.
    """
    names = set(records.columns) - set(id_cols)
    seen = records.select(*[F.col(f"`{c}`") for c in records.columns],
                          schema_fingerprint(records, id_cols).alias("__print"))
    layout, turns = F.lit(None).cast("int"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for n, known in reversed(list(enumerate(layouts))):
        mapped = _turns(known, names)
        if mapped is not None:
            fits = F.lit(False)
            for paths in known.path_sets():
                fits = fits | (F.col("__print") == F.xxhash64(F.array(*[F.lit(p) for p in paths])))
            layout, turns = F.when(fits, F.lit(n)).otherwise(layout), F.when(fits, mapped).otherwise(turns)
    return seen.select(*id_cols, layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Text without control strings: doubled backslashes, and one inside every ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_turns(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Write ``turns`` as one marked text; adds ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points of the texts of the roles in ``learn``: the
    places where a model is trained.  No turns give an empty text; null turns give null.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        t["role"].isin(*learn).alias("learned")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state, p):
        body = state["at"] + F.length(p["head"])
        span = F.struct(body.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct((body + F.length(p["body"]) + len(END)).alias("at"), F.when(
            p["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))
    return (turns.withColumn("__parts", parts)
            .withColumn("formatted", F.array_join(F.transform("__parts", lambda p: F.concat(
                p["head"], p["body"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("__parts", start, add)["spans"]).drop("__parts"))


def read_turns(formatted: Column) -> Column:
    """The turns written in a marked text, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def turns_digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its marked text.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the
    text that is trained on; ``loss_chars`` and ``formatted_chars`` are code points.
    """
    read = formatted.withColumn("__turns", read_turns(F.col("formatted"))).withColumn(
        "__learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    whole = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("__turns").cast("long").alias("n_turns"),
                       F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("__learned").cast("long").alias("loss_chars"),
                       F.sha2("__learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
