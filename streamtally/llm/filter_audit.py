"""How document filters act on each other: what each removes at every place of every order.

Removal is a cooperative game: a coalition of filters is worth the documents that any of them
removes. The differences between coalitions give the steps of every order, and the game's potential
(Hart and Mas-Colell), computed from smaller coalitions to larger ones, gives each filter's Shapley
value. So documents are counted once, by the filters they fail, however many orders there are.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import chunks
from streamtally.plans.tables import table_path
from streamtally.workarea import stored

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = re.compile(rb"[#$%&*|]")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of a character's UTF-8 bytes, all but the first


def text_failures(data: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text has too few words, too few distinct ones, too many capitals, or a symbol.

    ``bytes.split`` cuts at space and tab to carriage return, as words are defined here.
    """
    words = data.split()
    code_points = len(data.translate(None, _LATER_BYTES))
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * code_points,
        SYMBOLS.search(data) is not None,
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, source, A, B, C, D, E): which of five filters each document fails.

    A: few words; B: few distinct words; C: many capitals; D: symbols; E: the same text as a document
    with a smaller id. A null text is empty. Rows with the same id are no copies of each other; a row
    with a null id is no copy, nor is any other row a copy of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = [v.as_py() or b"" for v in part.column(2).cast(pa.large_binary())]
                failures = zip(*map(text_failures, texts), strict=True)
                digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(f, pa.bool_()) for f in failures), digests],
                    names=["doc_id", "source", "A", "B", "C", "D", "digest"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, source string, A boolean, B boolean, C boolean, D boolean, digest binary"
    judged = stored(docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(run, schema), "failures")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "digest"], "left").withColumn("E", copy).drop("digest", "first")


def filter_interactions(rows: DataFrame, part: str, filters: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of each order, within each value of the column ``part``.

    ``filters`` names boolean columns, one letter each, true where a row fails the filter; ``lost`` names
    boolean columns of rows whose loss is counted. Null is false. Returns (part, filter_order, step, kept,
    removed, redundant, unique_fails, <name>_lost ..., shapley), where shapley is the number of rows that
    the step's filter removes, summed over all orders. Rows of ``part`` null form a part of their own.
    """
    k = len(filters)
    every = (1 << k) - 1

    def bits(holds) -> Column:
        return sum((F.when(holds(f), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(filters)), F.lit(0))

    def total(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    counts = rows.groupBy(part, bits(F.col).alias("failed")).agg(
        F.count("*").alias("rows"), *[total(F.col(c)).alias(c) for c in lost]
    )
    # At most one entry for each coalition, whatever the number of rows.
    groups = counts.groupBy(part).agg(F.collect_list(F.struct("failed", "rows", *lost)).alias("groups"))

    def worth(measure: str) -> Column:
        """For every coalition, by its bits, the rows that it removes."""
        nothing = F.lit(0).cast("long")
        return F.transform(
            F.sequence(F.lit(0), F.lit(every)),
            lambda c: F.aggregate(
                "groups", nothing, lambda n, g: n + F.when(g["failed"].bitwiseAND(c) != 0, g[measure]).otherwise(nothing)
            ),
        )

    def potential(worth: Column) -> Column:
        """For every coalition its potential times the factorial of its size, a whole number.

        The potential is the worth plus the potentials without each member, divided by the size.
        """
        factorials = F.lit([math.factorial(i) for i in range(k)]).cast("array<long>")

        def next_one(known: Column, c: Column) -> Column:
            own = factorials[F.bit_count(c) - 1] * worth[c]
            for i in range(k):
                bit = F.lit(1 << i)
                own = own + F.when(c.bitwiseAND(bit) != 0, known[c.bitwiseXOR(bit)]).otherwise(F.lit(0).cast("long"))
            return F.concat(known, F.array(own))

        return F.aggregate(F.sequence(F.lit(1), F.lit(every)), F.array(F.lit(0).cast("long")), next_one)

    games = groups.select(
        part,
        F.aggregate("groups", F.lit(0).cast("long"), lambda n, g: n + g["rows"]).alias("all_rows"),
        worth("rows").alias("removes"),
        *[worth(c).alias(f"removes_{c}") for c in lost],
    ).withColumn("potential", potential(F.col("removes")))
    orders = F.lit(["".join(p) for p in permutations(filters)])
    steps = (
        games.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("before", bits(lambda f: F.instr("filter_order", f) < F.col("step")))
        .withColumn("own", bits(lambda f: F.instr("filter_order", f) == F.col("step")))
    )
    after, others = F.col("before") + F.col("own"), every - F.col("own")

    def more(worths: str) -> Column:
        return F.col(worths)[after] - F.col(worths)[F.col("before")]

    return steps.select(
        part,
        "filter_order",
        "step",
        (F.col("all_rows") - F.col("removes")[after]).alias("kept"),
        more("removes").alias("removed"),
        (F.col("removes")[F.col("own")] - more("removes")).alias("redundant"),
        (F.col("removes")[every] - F.col("removes")[others]).alias("unique_fails"),
        *[more(f"removes_{c}").alias(f"{c}_lost") for c in lost],
        (F.col("potential")[every] - k * F.col("potential")[others]).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five document filters, for each source, with good and toxic documents lost."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).groupBy("doc_id")
    known = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(spark.read.parquet(table_path(data_dir, "documents")))
    rows = failed.withColumn("part", F.coalesce("source", F.lit(""))).join(known, "doc_id", "left")
    return filter_interactions(rows, "part", "ABCDE", ["good", "toxic"])
