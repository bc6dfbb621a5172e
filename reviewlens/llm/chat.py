"""Chat formatting: a turn-order automaton and a declarative template with loss flags."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table

# Allowed next roles by role; None is the start. Anything else breaks the order.
TURN_ORDER = {
    None: {"system", "user"},
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user"},
}


@dataclass(frozen=True)
class Template:
    """Where a turn begins and ends, and which roles are trained on.

    ``head``, ``name_end`` and ``tail`` are the control strings. Inside names
    and texts they, and the escape character, get the escape character in
    front, so that reading back is exact for every text.
    """

    head: str = "### "
    name_end: str = ": "
    tail: str = "</turn>\n"
    escape: str = "\\"
    trained: frozenset[str] = field(default_factory=lambda: frozenset({"assistant"}))

    def protect(self, text: str) -> str:
        marks = (self.escape, *(m.strip() for m in (self.head, self.name_end, self.tail)))
        return re.sub("|".join(map(re.escape, marks)), lambda m: self.escape + m[0], text)

    def restore(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The pieces of one turn, each with its loss flag: only trained texts count."""
        return [(self.head + self.protect(role) + self.name_end, False),
                (self.protect(text), role in self.trained), (self.tail, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        part = f"((?:[^{re.escape(self.escape)}]|{re.escape(self.escape)}.)*?)"
        found = re.fullmatch(re.escape(self.head) + part + re.escape(self.name_end) + part + re.escape(self.tail),
                             formatted, flags=re.DOTALL)
        if not found:
            raise ValueError("not a formatted turn")
        return self.restore(found[1]), self.restore(found[2])


SEGMENTS = "conv_id long, turn_no long, in_order boolean, pieces array<struct<text:string,loss:boolean>>"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, turn_no (from 0), in_order and its text segments.

    Rows of a conversation are sorted by turn (nulls first), then role and
    text, and streamed, so that a conversation of any length takes little
    memory. ``in_order`` says whether the turns up to here follow TURN_ORDER;
    turns out of order are formatted all the same. A null role or text counts
    as empty; repeated rows are turns of their own; rows with a null conv_id
    form one conversation. The output keeps each conversation's rows together
    and in order.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, turn_no, last, in_order = object(), 0, None, True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2)), strict=True):
                if conv_id != conv:
                    conv, turn_no, last, in_order = conv_id, 0, None, True
                in_order = in_order and role in TURN_ORDER.get(last, ())
                pieces = template.segments(role or "", text or "")
                rows.append((conv_id, turn_no, in_order, [{"text": t, "loss": f} for t, f in pieces]))
                last, turn_no = role, turn_no + 1
            piece = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                names=["conv_id", "turn_no", "in_order", "pieces"])

    return (turns.select(F.col("conv_id").cast("long"), "role", "text", "turn")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, SEGMENTS))


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what its formatted turns say when read back.

    turns_sha256 covers role, line feed, text, line feed of every turn;
    loss_sha256 the text under the loss flags. Takes the rows as
    ``format_conversations`` gives them and keeps only running digests.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, in_order boolean")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

        def flush(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i].hexdigest() if i in (2, 4) else r[i] for r in rows], t)
                 for i, t in enumerate(types)], names=names)

        now: list | None = None
        for batch in batches:
            done = []
            for conv_id, in_order, pieces in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if now is None or now[0] != conv_id:
                    if now is not None:
                        done.append(now)
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                turn = "".join(p["text"] for p in pieces)
                role, text = template.read_turn(turn)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                trained = template.restore("".join(p["text"] for p in pieces if p["loss"]))
                now[3] += len(trained)
                now[4].update(trained.encode())
                now[5] += len(turn)
                now[6] = in_order
            yield flush(done)
        if now is not None:
            yield flush([now])

    return formatted.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back from the formatted turns."""
    return read_conversations(format_conversations(turns))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every stored conversation after formatting and reading back."""
    return conversation_digests(read_table(spark, folder, "conversations"))
