"""Training sequences of conversations, packed as prefix trees.

Conversations that begin with the same turns share them: a pack lists each distinct turn prefix
once, depth first. Every segment (one turn after one prefix) knows where it lies, at which position
it continues and which earlier intervals of the pack it may attend to: its ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.token_ids import text_codec

PACK_TOKENS = 1 << 15
PACK_CONVERSATIONS = 4096
#: First characters of control strings, of this template and of other common ones, with the
#: backslashes that earlier escaping put behind them.
_CONTROL = re.compile(r"<\\*(?=\||/?s>|</?SYS>>)|\|\\*(?=>)|\[\\*(?=/?INST\])")
_ESCAPED = re.compile(r"<\\+(?=\||/?s>|</?SYS>>)|\|\\+(?=>)|\[\\+(?=/?INST\])")
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.S)

_PACK = (
    "token_ids array<int>, position_ids array<int>, "
    "segments array<struct<start:int,end:int,parent:int,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:bigint,segment:int>>"
)


def escape(text: str) -> str:
    """Break up control strings in a text by a backslash after their first character."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


class Pack:
    """One growing pack; conversations come in the order of their turns, so shared ones are adjacent."""

    def __init__(self, codec):
        self.codec = codec
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self._grow(turn)
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def _grow(self, turn: tuple[str, str]) -> None:
        role, text = turn
        parent = self.path[-1][1] if self.path else -1
        head, body, tail = (self.codec.encode_ordinary(p) for p in (f"<|{escape(role)}|>", escape(text), "<|end|>"))
        start = len(self.tokens)
        before = self.segments[parent] if parent >= 0 else None
        position = self.positions[before["end"] - 1] + 1 if before else 0
        attends = [dict(i) for i in before["attends"]] if before else []
        if before and attends and attends[-1]["end"] == before["start"]:
            attends[-1]["end"] = before["end"]
        elif before:
            attends.append({"start": before["start"], "end": before["end"]})
        self.tokens += head + body + tail
        end = len(self.tokens)
        self.positions += range(position, position + end - start)
        loss = (start + len(head), end - len(tail)) if role == "assistant" else (start, start)
        self.segments.append({"start": start, "end": end, "parent": parent, "loss_start": loss[0], "loss_end": loss[1], "attends": attends})
        self.path.append((turn, len(self.segments) - 1))

    def row(self) -> dict:
        return {"token_ids": self.tokens, "position_ids": self.positions, "segments": self.segments, "conversations": self.conversations}


def packed(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Pack ``conversations`` (conv_id, turn, role, text: a row for each turn) into prefix trees.

    Returns a row for each pack: its tokens with their position ids, its segments with the tokens
    that carry loss (the texts of assistant turns) and the intervals they attend to besides
    themselves, and the last segment of each conversation. ``ranks`` is the content of a rank file.

    Turns are ordered by turn, then role and text, null first; null roles and texts are empty.
    Repeated rows are turns of their own. Rows without conv_id form one conversation. A pack ends
    at about ``PACK_TOKENS`` tokens or ``PACK_CONVERSATIONS`` conversations, so a first turn or a
    whole conversation that a third of all rows share is spread over many packs, each with its own
    copy of the prefix. A longer conversation has a pack to itself.
    """
    sent = conversations.sparkSession.sparkContext.broadcast(ranks)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ordered = (
        whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select(F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(sent.value)
        pack = Pack(codec)
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
                if len(pack.tokens) >= PACK_TOKENS or len(pack.conversations) >= PACK_CONVERSATIONS:
                    yield _rows([pack.row()], schema)
                    pack = Pack(codec)
                pack.add(conv_id.as_py(), [tuple(t.values()) for t in turns.as_py()])
        if pack.conversations:
            yield _rows([pack.row()], schema)

    schema = _arrow_schema()
    return ordered.mapInArrow(run, _PACK)


def _arrow_schema() -> pa.Schema:
    ints = pa.list_(pa.int32())
    interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    numbers = [(n, pa.int32()) for n in ("start", "end", "parent", "loss_start", "loss_end")]
    return pa.schema(
        [
            ("token_ids", ints),
            ("position_ids", ints),
            ("segments", pa.list_(pa.struct([*numbers, ("attends", pa.list_(interval))]))),
            ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())]))),
        ]
    )


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def unpacked(packs: DataFrame, ranks: bytes) -> DataFrame:
    """Read every conversation back from its pack, by nothing but tokens, segments and intervals.

    Returns conv_id, formatted (the conversation as the model sees it), turns and loss_text (all
    text under the loss mask).
    """
    sent = packs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(sent.value)
        for batch in batches:
            for start in range(batch.num_rows):
                pack = batch.slice(start, 1).to_pylist()[0]
                tokens, segments = pack["token_ids"], pack["segments"]
                rows = []
                for conversation in pack["conversations"]:
                    own = segments[conversation["segment"]]
                    seen = [*own["attends"], {"start": own["start"], "end": own["end"]}]
                    text = codec.decode([t for i in seen for t in tokens[i["start"] : i["end"]]])
                    loss, at = [], conversation["segment"]
                    while at >= 0:
                        loss.append(codec.decode(tokens[segments[at]["loss_start"] : segments[at]["loss_end"]]))
                        at = segments[at]["parent"]
                    turns = [{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)]
                    rows.append(
                        {"conv_id": conversation["conv_id"], "formatted": text, "turns": turns, "loss_text": "".join(map(unescape, reversed(loss)))}
                    )
                yield _rows(rows, schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(turn)), ("loss_text", pa.string())])
    return packs.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_text string")


def conversation_digests(conversations: DataFrame, rank_file: str) -> DataFrame:
    """Pack all conversations, read them back and summarise each: its turns, its loss text, its length."""
    with open(rank_file, "rb") as f:
        ranks = f.read()
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return unpacked(packed(conversations, ranks), ranks).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
