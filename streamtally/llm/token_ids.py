"""Byte-level BPE token ids of whole texts and back, by a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.plans.tables import table_path

#: How a text is split before its pieces are encoded; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
#: Between an ASCII letter and a space a match always ends, and none looks back across it.
_BOUNDARY = re.compile(r"(?<=[A-Za-z])(?= )")


#: White space, as the split pattern's matcher understands it, in runs too long for its look-ahead.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}")


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


class TextCodec:
    """Token ids of texts of any length and content, the same as the split pattern gives for the whole text."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.codec = encoding(ranks)

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """Takes a run of white space as one match; few texts need it."""
        return encoding(self.ranks, r"\s+")

    def encode_ordinary(self, text: str) -> list[int]:
        """Ids without special tokens.

        The pattern matches a run of white space up to its last character, or all of it at the end of a
        text. Long runs are cut out by this rule, as matching them would exhaust the matcher's stack.
        """
        ids: list[int] = []
        at = 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            for piece in pieces(text[at : run.start()]):
                ids += self.codec.encode_ordinary(piece)
            ids += self.spaces.encode_ordinary(text[run.start() : end])
            at = end
        for piece in pieces(text[at:]):
            ids += self.codec.encode_ordinary(piece)
        return ids

    def decode_bytes(self, ids: list[int]) -> bytes:
        return self.codec.decode_bytes(ids)

    def decode(self, ids: list[int]) -> str:
        return self.codec.decode(ids)


@lru_cache(maxsize=2)
def text_codec(ranks: bytes) -> TextCodec:
    return TextCodec(ranks)


def pieces(text: str) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of about ``PIECE_CHARS`` characters."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = _BOUNDARY.search(text, at + PIECE_CHARS)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def with_token_ids(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (binary, the bytes those ids stand for).

    The ids are those of the whole text, without special tokens; strings that look like special
    tokens are ordinary text, and white space of any length is kept. A null or empty text has no ids and
    decodes to no bytes; an empty table gives no rows. The rank
    file, under a megabyte for 50,000 tokens, is read once by the driver and travels with the
    tasks, so executors need no copy of it. Columns of these names in ``docs`` are replaced.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("token_ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, decoded = [], []
                for value in part.column(part.schema.get_field_index(text)):
                    own = codec.encode_ordinary(value.as_py() or "")
                    ids.append(own)
                    decoded.append(codec.decode_bytes(own))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                    names=[*part.schema.names, "token_ids", "decoded"],
                )

    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def document_token_ids(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return with_token_ids(docs, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
