"""Join of documents whose sets of word shingles are alike, by partition signatures.

A set is cut into parts by the hash of its elements. Two sets that differ in at most k elements
and are cut into k + 1 + s parts agree in at least s + 1 whole parts. The hashes of the parts with
content are the signatures. They miss a pair only if all these s + 1 parts are empty in both sets,
so a set with more than s empty parts is cut once more by another hash. k follows from the similarity and the largest size in a band of sizes; a set enters
each band in which it can have a partner. Documents that share a signature are gathered into
clusters. A passage that many documents share can chain them into a large one, so clusters are
parted by small bitmaps of the sets first. Only inside what remains are sets compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.llm.id_filter import possibly_among
from streamtally.llm.words import U64, chunks, mix, owners, shingle_sets
from streamtally.operators.components import connected_components
from streamtally.plans.tables import table_path
from streamtally.workarea import stored

BAND_RATIO = 1.5
BLOCK_DOCS = 1500
BLOCK_SHINGLES = 1_000_000
BLOCK_BITMAPS = 8000
LEAST_BITS = 128


def size_bands() -> np.ndarray:
    """Smallest set size of each band; sizes in a band differ by less than ``BAND_RATIO``."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return np.array(edges)


def most_differences(size: np.ndarray, percent: int) -> np.ndarray:
    """Most elements in which two sets of at most ``size`` can differ at this similarity."""
    return 2 * size * (100 - percent) // (100 + percent)


def spare_parts(differences: int, least: int) -> int:
    """Fewest parts beyond k + 1 of which sets of ``least`` elements or more seldom have more empty ones."""
    if least <= differences:
        raise ValueError("sets may differ in all elements; ask for a higher similarity")
    spare = 1
    while (differences + 1 + spare) * (1 - 1 / (differences + 1 + spare)) ** least > spare + 1e-9:
        spare += 1 + spare // 16
    return spare


def signatures(values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the set each belongs to.

    ``values`` holds the sets' elements as hashes, ``offsets`` where each set begins. Of two sets that
    reach the similarity, one may have few enough empty parts after a cut; then they share a part with
    content there. Or else both are cut again. So every such pair shares a signature, at any size.
    """
    edges = size_bands()
    sizes = np.diff(offsets)
    own = np.searchsorted(edges, sizes, side="right") - 1
    top = np.searchsorted(edges, sizes * 100 // percent, side="right") - 1
    row_of = owners(offsets)
    found, whose = [np.empty(0, U64)], [np.empty(0, np.int64)]
    for band in np.unique(np.concatenate((own[sizes > 0], top[sizes > 0]))):
        rows = np.flatnonzero((own <= band) & (band <= top) & (sizes > 0))
        differences = int(most_differences(edges[band + 1] - 1, percent))
        spare = spare_parts(differences, -(-int(edges[band]) * percent // 100))
        parts = differences + 1 + spare
        cut = 0
        while len(rows):
            place = np.full(len(sizes), -1)
            place[rows] = np.arange(len(rows)) * parts
            mine = place[row_of]
            elements, mine = values[mine >= 0], mine[mine >= 0]
            dealt = mix(elements + U64(cut)) if cut else elements
            cell = mine + ((dealt >> U64(32)) % U64(parts)).astype(np.int64)
            content = np.zeros(len(rows) * parts, dtype=U64)
            np.add.at(content, cell, mix(elements))
            full = np.zeros(len(content), dtype=bool)
            full[cell] = True
            salt = mix(np.arange(parts, dtype=U64) + U64((int(band) << 40) + (cut << 50)))
            at = np.flatnonzero(full)
            found.append(mix(content[at] + salt[at % parts]))
            whose.append(rows[at // parts])
            rows = rows[(~full).reshape(len(rows), parts).sum(axis=1) > spare]
            cut += 1
    return np.concatenate(found), np.concatenate(whose)


def linked_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document with its shingle count, links and component.

    ``docs`` has doc_id (bigint) and text; other columns are ignored. Two documents link when the
    Jaccard similarity of their sets of lower-cased ``words``-word shingles is at least ``percent``
    hundredths. Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links,
    itself included) and n_links (documents it links with). A text with fewer words counts as one
    shingle; null or blank texts have none and link with nothing. Rows that repeat a doc_id are
    taken as documents of their own with one id; rows without doc_id keep a null component.
    An empty table gives an empty result. Equal sets are compared once, so copies cost no pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(docs.mapInArrow(_describe(words), _SET), "shingle-sets")
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "low", "high")
    classes = classes.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("bitmap").alias("bitmap"))
    classes = stored(classes, "equal-sets")
    member = sets.drop("bitmap").join(classes.drop("bitmap"), ["n_shingles", "low", "high"], "left")

    shared = docs.mapInArrow(_sign(words, percent), "signature long, doc_id long, first long")
    group = Window.partitionBy("signature")
    near = shared.select("doc_id", F.least("first", F.min("doc_id").over(group)).alias("first")).where("doc_id > first")
    copies = member.where("doc_id > first").select("doc_id", "first")
    clusters = connected_components(near.union(copies).toDF("a", "b"))
    clusters = connected_components(_near_by_bitmap(clusters, classes, percent))

    found = stored(_compare(docs, clusters, classes.drop("bitmap"), words, percent), "links")
    links = found.where("doc_id > first").select("doc_id", "first").union(copies)
    roots = connected_components(links.toDF("a", "b")).withColumnsRenamed({"node": "doc_id", "component": "root"})
    partners = found.groupBy(F.col("doc_id").alias("first")).agg(F.sum("partners").alias("partners"))
    return (
        member.join(partners, "first", "left")
        .join(roots, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
    )


_SET = "doc_id long, n_shingles long, low long, high long, bitmap binary"


def bitmap_bits(sizes: np.ndarray) -> np.ndarray:
    """Bits in the bitmap of a set: a power of two, one for each element or more."""
    return np.maximum(LEAST_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))


def bitmaps(values: np.ndarray, offsets: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Bitmaps of the sets one after another, as bytes; every element flips one bit of its set's.

    Two bitmaps differ in at most as many bits as the sets have different elements. The halves of a
    bitmap, combined by exclusive or, are the bitmap of half as many bits.
    """
    row = owners(offsets)
    begin = np.cumsum(bits) - bits
    at = begin[row] + (values >> U64(24)).astype(np.int64) % bits[row]
    return np.packbits((np.bincount(at, minlength=int(bits.sum())) % 2).astype(bool))


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                values, offsets = shingle_sets(part.column(1), words)
                sums = [np.concatenate(([U64(0)], np.cumsum(mix(values ^ U64(k))))) for k in (1, 2)]
                low, high = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
                bits = bitmap_bits(np.diff(offsets))
                ends = np.concatenate(([0], np.cumsum(bits // 8))).astype(np.int32)
                bitmap = [None, pa.py_buffer(ends), pa.py_buffer(bitmaps(values, offsets, bits))]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(offsets)),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.Array.from_buffers(pa.binary(), part.num_rows, bitmap),
                    ],
                    names=["doc_id", "n_shingles", "low", "high", "bitmap"],
                )

    return run


def _sign(words: int, percent: int):
    """Signatures of a table's documents, combined before the shuffle.

    Of the documents in one chunk that share a signature only the smallest keeps it; the others
    come out linked to that one, under a key of their own. A signature that a third of all
    documents share thus meets in one task with one row a chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(batch.column(0).is_valid())):
                ids = part.column(0).to_numpy(zero_copy_only=False)
                found, row = signatures(*shingle_sets(part.column(1), words), percent)
                doc = ids[row]
                order = np.lexsort((doc, found))
                found, doc = found[order], doc[order]
                head = np.ones(len(found), dtype=bool)
                head[1:] = found[1:] != found[:-1]
                first = doc[head][np.cumsum(head) - 1]
                link = np.unique(np.stack((doc[~head], first[~head])), axis=1)
                own = mix(link[0].astype(U64) + mix(link[1].astype(U64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((found[head], own)).view(np.int64)),
                        pa.array(np.concatenate((doc[head], link[0]))),
                        pa.array(np.concatenate((first[head], link[1]))),
                    ],
                    names=["signature", "doc_id", "first"],
                )

    return run


def _blocks(clusters: DataFrame, classes: DataFrame, percent: int, most: dict[str, int]) -> DataFrame:
    """Deal the distinct sets of each cluster into blocks, every two of which are compared in a task of their own.

    Sets that link are so near in size that their steps on a log scale are equal or adjacent, so a
    set is compared at its own step and at the next one. ``most`` bounds the sums of columns in a block.
    """
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    step = F.floor(F.log("n_shingles") / math.log(100.01 / percent)).cast("int")
    members = members.join(classes.withColumnRenamed("first", "doc_id"), "doc_id").withColumn("step", step)
    members = stored(members.withColumn("at", F.explode(F.array("step", F.col("step") + 1))), "cluster-members")
    total = members.withColumn("docs", F.lit(1)).groupBy("cluster", "at").agg(
        F.count("*").alias("n"), F.max("step").alias("top"), F.greatest(F.lit(0.0), *(F.sum(c) / m for c, m in most.items())).alias("blocks")
    )
    total = total.where("n > 1 and top = at").select("cluster", "at", F.ceil("blocks").cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return members.join(total, ["cluster", "at"]).withColumn("own", own)


def _each_two_blocks(dealt: DataFrame) -> GroupedData:
    """Groups of the rows of every two blocks, and of every block alone."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    both = F.least("own", "other").alias("block"), F.greatest("own", "other").alias("against")
    return dealt.withColumn("other", other).groupBy("cluster", "at", *both)


def _near_by_bitmap(clusters: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all sets of a cluster that may link by their bitmaps."""
    dealt = _blocks(clusters, classes, percent, {"docs": BLOCK_BITMAPS})
    dealt = dealt.select("doc_id", "n_shingles", "bitmap", "cluster", "step", "at", "blocks", "own")
    return _each_two_blocks(dealt).applyInPandas(_near_within(percent), "a long, b long")


def _near_within(percent: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_shingles", "doc_id"], ignore_index=True)
        own = rows["own"].to_numpy()
        lower = (rows["step"] < key[1]).to_numpy()
        label = near_groups(rows["n_shingles"].to_numpy(), list(rows["bitmap"]), lower, own == key[2], own == key[3], percent)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(ids))]

    return run


def near_groups(sizes: np.ndarray, maps: list[bytes], lower: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Number of the first set in each set's group; groups are connected by bitmaps that are near.

    Sets are sorted by size. Those of ``left`` are compared with those of ``right``, which are the
    same or others, but two of ``lower`` never are.
    """
    width = min(map(len, maps))
    folded = [np.bitwise_xor.reduce(np.frombuffer(m, np.uint8).reshape(-1, width), axis=0) for m in maps]
    words = np.ascontiguousarray(np.stack(folded).view(U64).T)
    label = np.arange(len(sizes))
    others = np.flatnonzero(right)
    other_words, other_sizes = np.ascontiguousarray(words[:, others]), sizes[others]
    upper = int(lower[others].sum())
    same = bool((left == right).all())
    first = np.searchsorted(other_sizes, -(-sizes * percent // 100))
    last = np.searchsorted(other_sizes, sizes * 100 // percent, side="right")
    for place, i in enumerate(np.flatnonzero(left)):
        low = max(place + 1 if same else first[i], upper if lower[i] else 0)
        if low >= last[i]:
            continue
        apart = np.bitwise_count(words[:, i, None] ^ other_words[:, low : last[i]]).sum(axis=0, dtype=np.int32)
        near = np.flatnonzero(apart * (100 + percent) <= (sizes[i] + other_sizes[low : last[i]]) * (100 - percent))
        if len(near):
            joined = np.unique(np.append(label[others[low + near]], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def _compare(docs: DataFrame, clusters: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the distinct sets of each cluster: (doc_id, first, partners)."""
    dealt = _blocks(clusters, classes, percent, {"docs": BLOCK_DOCS, "n_shingles": BLOCK_SHINGLES})
    dealt = dealt.select("doc_id", "copies", "cluster", "step", "at", "blocks", "own")
    texts = possibly_among(docs, dealt)[0].dropDuplicates(["doc_id"])
    return _each_two_blocks(texts.join(dealt, "doc_id")).applyInPandas(
        _links_within(words, percent), "doc_id long, first long, partners long"
    )


def _links_within(words: int, percent: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        values, offsets = shingle_sets(pa.array(rows["text"], pa.large_string()), words)
        linked = alike(values, offsets, percent)
        lower = (rows["step"] < key[1]).to_numpy()
        linked &= ~(lower[:, None] & lower[None, :])  # compared at their own step
        if key[2] != key[3]:  # pairs inside one block are compared where it meets itself
            block = rows["own"].to_numpy()
            linked &= block[:, None] != block[None, :]
        label = np.arange(len(rows))
        while True:
            least = np.minimum(label, np.where(linked, label[None, :], len(rows)).min(axis=1))
            if (least == label).all():
                break
            label = least
        ids = rows["doc_id"].to_numpy()
        out = pd.DataFrame({"doc_id": ids, "first": ids[label], "partners": linked @ rows["copies"].to_numpy()})
        return out[out["partners"] > 0]

    return run


def alike(values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the sets that reach the similarity, without the diagonal; bitmaps rule out most pairs."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    sketch = bitmaps(values, offsets, np.full(n, 1024)).view(U64).reshape(n, -1)
    out = np.zeros((n, n), dtype=bool)
    for i in range(n - 1):
        total = sizes[i] + sizes[i + 1 :]
        apart = np.bitwise_count(sketch[i] ^ sketch[i + 1 :]).sum(axis=1, dtype=np.int64)
        near = i + 1 + np.flatnonzero(apart * (100 + percent) <= total * (100 - percent))
        if not len(near):
            continue
        own = values[offsets[i] : offsets[i + 1]]
        others = np.concatenate([values[offsets[j] : offsets[j + 1]] for j in near])
        found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        out[i, near] = 100 * common >= percent * (sizes[i] + sizes[near] - common)
    return out | out.T


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word shingles, with their components."""
    return linked_documents(spark.read.parquet(table_path(data_dir, "documents")), words=3, percent=90)


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document kept of each group of near copies, the one with the smallest id."""
    groups = linked_documents(docs, words, percent)
    others = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-copies")
    perhaps, kept = possibly_among(docs, others)
    return kept.union(perhaps.join(others, "doc_id", "left_anti").select(docs.columns))
