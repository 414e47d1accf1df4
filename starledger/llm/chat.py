"""Format chat turns for training, and read formatted turns back.

A turn's content is a list of typed parts.  A visitor goes through them in order
and returns plain text with a placeholder for each image, sound and document,
together with what the placeholders stand for and the tokens they will take.
Control strings inside texts are escaped, so no text can end its turn or begin
another, and reading back restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<type:string,text:string,ref:string,size:double>>"
_ATTACHMENTS = "array<struct<type:string,ref:string,tokens:long,position:int>>"
_SPANS = "array<struct<start:int,end:int>>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up every ``<|`` by a backslash, and lengthen what already looks like that."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line), flags=re.DOTALL)


class Turn(NamedTuple):
    text: str
    attachments: list[dict]
    loss: list[dict]


class PartVisitor:
    """Flattens the parts of one turn; one method for each type of part.

    ``size`` is an image's number of pixels, a sound's seconds or a document's pages.
    """

    pixels_per_token = 28 * 28
    tokens_per_second = 25
    tokens_per_page = 1_000

    def __init__(self, role: str):
        self.pieces = [START, _role_line(role), "\n"]
        self.length = sum(map(len, self.pieces))
        self.attachments: list[dict] = []
        self.texts: list[dict] = []

    def visit(self, parts: list[dict]) -> None:
        waiting = []  # neighbouring texts are escaped as one: a control string may begin in one and end in the next
        for part in parts:
            if part["type"] == "text":
                waiting.append(part["text"] or "")
                continue
            self.visit_text("".join(waiting))
            waiting = []
            method = getattr(self, f"visit_{part['type']}", None)
            if method is None:
                raise ValueError(f"unknown type of content part: {part['type']!r}")
            method(part)
        self.visit_text("".join(waiting))

    def visit_text(self, text: str) -> None:
        if text:
            start = self.length
            self._add(escape(text))
            self.texts.append({"start": start, "end": self.length})

    def visit_image(self, part: dict) -> None:
        self._attach(part, (part["size"] or 0) / self.pixels_per_token)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, (part["size"] or 0) * self.tokens_per_second)

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["size"] or 0) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: float) -> None:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": max(1, -int(-tokens // 1)),
                                 "position": self.length})
        self._add(f"<|{part['type']}|>")

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts: list[dict] | None) -> Turn:
    """One turn in the template; the loss covers the texts of an assistant."""
    visitor = PartVisitor(role or "")
    visitor.visit(parts or [])
    return Turn("".join([*visitor.pieces, END, "\n"]), visitor.attachments,
                visitor.texts if role == "assistant" else [])


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the content of a formatted turn, placeholders included."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    return _role_of(found[1]), unescape(found[2])


def format_chat(turns: DataFrame, role: str, parts: str) -> DataFrame:
    """Add ``formatted``, ``attachments`` and ``loss`` to every turn.

    ``parts`` names a column of type ``PARTS``.  ``attachments`` has type,
    reference, token count and character position of each placeholder, and
    ``loss`` the character spans that a model is trained to produce.  A null
    role, null parts and null texts are empty.  Columns with the added names
    are replaced.  A conversation is the concatenation of its turns, so its
    length is not limited by one row.
    """
    turns = turns.drop("formatted", "attachments", "loss")
    added = turns.select(F.lit("").alias("formatted"), F.array().cast(_ATTACHMENTS).alias("attachments"),
                         F.array().cast(_SPANS).alias("loss"))
    schema = T.StructType([*turns.schema, *added.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attachment = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64()),
                                         ("position", pa.int32())]))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            done = [format_turn(r, p) for r, p in zip(batch.column(role).to_pylist(), batch.column(parts).to_pylist())]
            for name, values, kind in (("formatted", [t.text for t in done], pa.string()),
                                       ("attachments", [t.attachments for t in done], attachment),
                                       ("loss", [t.loss for t in done], span)):
                batch = batch.append_column(name, pa.array(values, kind))
            yield batch

    return turns.mapInArrow(run, schema)


def digest_chats(formatted: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Read formatted conversations back and sum them up, one row each.

    Returns the conversation, ``n_turns``, ``turns_sha256`` over role, newline,
    content and newline of each turn, ``loss_chars`` and ``loss_sha256`` of the
    unescaped text under the loss mask, and ``formatted_chars``.  Turns pass by in
    order and only the running digests are held, however long a conversation is.
    """
    rows = (formatted.select(F.col(conversation).alias("id"), "formatted", "loss", *(c for c in order if c != "formatted"))
            .repartition("id").sortWithinPartitions("id", *order).select("id", "formatted", "loss"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts, kind = None, None, None, [0, 0, 0], None

        def row() -> list:
            return [current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]

        for batch in batches:
            kind, done = batch.schema.field("id").type, []
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "formatted", "loss"))):
                if turns is None or key != current:
                    if turns is not None:
                        done.append(row())
                    current, turns, loss, counts = key, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, content = read_turn(text)
                turns.update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss.update(learned.encode("utf-8", "surrogatepass"))
                    counts[1] += len(learned)
                counts[0] += 1
                counts[2] += len(text)
            if done:
                yield _batch(done, names, kind)
        if turns is not None:
            yield _batch([row()], names, kind)

    return rows.mapInArrow(run, f"id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long").withColumnRenamed("id", conversation)


def _batch(rows: list[list], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def summarise_chats(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text) and sum up what is read back."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("double").alias("size"))
    parts = turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))
    return digest_chats(format_chat(parts, "role", "parts"), "conv_id", ["turn", "role", "formatted"])
