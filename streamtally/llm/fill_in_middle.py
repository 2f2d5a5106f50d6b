"""Fill-in-the-middle training texts: a text is cut twice between lines and its parts are rearranged.

The cuts are found in an indexable skip list over the lines. Its express lanes carry, for every
link, how many lines, code points and bytes it passes, so a descent reaches any line in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.words import chunks
from streamtally.plans.tables import table_path

#: Links of a lane that one link of the lane above passes.
FAN = 4
ADDED = ("n_lines", "form", "prefix_chars", "middle_chars", "output")


@dataclass(frozen=True)
class Marks:
    """Strings set before the prefix, the suffix and the middle.

    No mark may hold another one or end as another one begins, so that the parts can be told apart again.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = self.all()
        if not all(marks) or len(set(marks)) < 3:
            raise ValueError("marks must differ and not be empty")
        for one in marks:
            for other in marks:
                if any(one.endswith(other[:k]) for k in range(1, len(other))) or (one != other and other in one):
                    raise ValueError(f"{one!r} and {other!r} cannot be told apart")

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class LineSkipList:
    """The lines of a text, each with its line break, under lanes of ever longer links."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(raw == ord("\n")) + 1
        if len(raw) and raw[-1] != ord("\n"):
            ends = np.append(ends, len(raw))
        starts = np.concatenate(([0], ends))[:-1]
        code_points = np.add.reduceat((raw & 0xC0) != 0x80, starts, dtype=np.int64) if len(ends) else ends
        self.lanes = [np.column_stack((np.ones_like(ends), code_points, ends - starts))]
        while len(self.lanes[-1]) > FAN:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), FAN), axis=0))

    def __len__(self) -> int:
        return len(self.lanes[0])

    def before(self, line: int) -> tuple[int, int]:
        """Code points and bytes that stand before line number ``line``."""
        at, lines, code_points, size = 0, 0, 0, 0
        for lane in reversed(self.lanes):
            at *= FAN
            for wide, points, length in lane[at : at + FAN].tolist():
                if lines + wide > line:
                    break
                at, lines, code_points, size = at + 1, lines + wide, code_points + points, size + length
        return code_points, size


def with_fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7,
    percent: int = 100, spm_percent: int = 50, marks: Marks = Marks(),
) -> DataFrame:
    """Add each text rearranged for training a model to fill in its middle.

    ``n_lines``; ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (left as
    it is); ``prefix_chars`` and ``middle_chars`` in code points, null for plain texts; ``output``. About
    ``percent`` of all texts are rearranged, ``spm_percent`` of these with the suffix first. Cuts and form
    depend on ``seed`` and the key only, so a rerun gives the same. An empty or null text and one that
    holds a mark are plain. Rows with the same key are cut by the same numbers; a null key counts as an
    empty one. Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop(*ADDED)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    number = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = (whole == "") | (number[2] % 100 >= percent)
    for mark in marks.all():
        plain = plain | F.contains(whole, F.lit(mark))
    form = F.when(plain, "plain").when(number[3] % 100 < spm_percent, "spm").otherwise("psm")
    work = docs.withColumns({"__form": form, "__cut": F.array(number[0], number[1]), "__text": whole.cast("binary")})
    kept = [f for f in docs.schema.fields]
    prefix, suffix, middle = (m.encode() for m in marks.all())

    def arranged(data: bytes, form: str, cut: list[int]) -> tuple:
        lines = LineSkipList(data)
        if form == "plain":
            return len(lines), form, None, None, data
        first, second = sorted(h % (len(lines) + 1) for h in cut)
        (chars, a), (chars_to, b) = lines.before(first), lines.before(second)
        parts = [prefix, data[:a], suffix, data[b:], middle, data[a:b]]
        if form == "spm":
            parts = parts[2:4] + parts[:2] + parts[4:]
        return len(lines), form, chars, chars_to - chars, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                columns = (part.column(part.schema.get_field_index(c)) for c in ("__text", "__form", "__cut"))
                rows = [arranged(*(v.as_py() for v in row)) for row in zip(*columns, strict=True)]
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                added = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                own = [part.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*own, *added], names=[*(f.name for f in kept), *ADDED])

    kinds = (T.LongType(), T.StringType(), T.LongType(), T.LongType(), T.BinaryType())
    schema = T.StructType([*kept, *(T.StructField(n, k) for n, k in zip(ADDED, kinds, strict=True))])
    return work.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks.all()))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the rearranged and of the restored text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return with_fill_in_middle(docs).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
