"""Groups texts that are near copies of each other.

Texts are multisets of five-word shingles; two are near copies if their weighted Jaccard similarity
is 0.8 or more, and a group is a connected component of such links.

1. Every text gets a BagMinHash signature. Texts with equal multisets are exact copies and stand
   behind one representative from then on, however many they are.
2. Signatures are cut into bands. In each bucket of texts that agree on a band, all are compared
   with one leader, the text that meets most others, instead of with each other.
3. Pairs of a bucket that this leaves in different components are compared too, unless the distances
   to the leader rule a link out (distances obey the triangle inequality) or the sketches show them
   far apart.
4. Each comparison counts the shared shingles of both whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.llm.bag_minhash import REGISTERS, WordHashes, band_keys, shingles, signatures, sketches
from coinweave.llm.batches import load, small_batches, stored
from coinweave.operators.traversal import connected_components

SIMILARITY = 0.8
# Sketches estimate a similarity of 0.8 with a standard error of 0.03; pairs four of these below it
# are not compared.
SKETCH_MARGIN = 0.12
WORDS_AT_ONCE = 100_000
# Members and shingles on one side of a comparison in one task.
BLOCK = 2000
BLOCK_SHINGLES = 5_000_000


def _bag_key(found: np.ndarray, counts: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes() + counts.tobytes())


def text_signatures(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """(id, text_hash, bag, n, bands, sketch) of each row; ``bag`` names the multiset, ``n`` is its size."""
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def made(rows: pa.RecordBatch, bags: list) -> pa.RecordBatch:
            registers = signatures(bags)
            return pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(1), pa.array([_bag_key(*b) for b in bags], type=pa.binary()),
                pa.array([int(b[1].sum()) for b in bags], type=pa.int64()),
                pa.array(list(band_keys(registers)), type=pa.list_(pa.int64())),
                pa.array(list(sketches(registers)), type=pa.list_(pa.int64()))], names=["id", "text_hash", "bag", "n", "bands", "sketch"])

        for part in parts:
            first, bags, held = 0, [], 0
            for text in part.column(2):
                bags.append(np.unique(shingles(text.as_py(), hashes), return_counts=True))
                held += len(bags[-1][0])
                if held > WORDS_AT_ONCE:
                    yield made(part.slice(first, len(bags)), bags)
                    first, bags, held = first + len(bags), [], 0
            if bags:
                yield made(part.slice(first), bags)

    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, text_hash long, bag binary, n long, bands array<long>, sketch array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """(node, shingles) of (node, text): multisets as sets, the k-th repeat of a shingle being an
    element of its own, in 32-bit fingerprints (which err by less than n / 4e9 of the overlap)."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in parts:
            sets = []
            for text in part.column(1):
                found = np.sort(shingles(text.as_py(), hashes))
                first = np.searchsorted(found, found)
                repeat = (np.arange(len(found)) - first).astype(np.uint64)
                sets.append(np.sort(((found + repeat * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype("<u4")).tobytes())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, type=pa.binary())], names=["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles binary")


def _similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    merged = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return shared / max(1, len(merged) - shared)


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, similarity) of pairs of nodes, from their whole multisets."""
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").select("a", "b", "x", "y"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = [_similarity(np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4"))
                      for x, y in zip(part.column(2), part.column(3))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(values, type=pa.float64())], names=["a", "b", "similarity"])

    return both.mapInArrow(run, "a long, b long, similarity double")


def _most_differing(least: float) -> int:
    """The most registers in whose two bits near copies differ; others agree in a quarter of the cases."""
    return int((1 - least + SKETCH_MARGIN) * 0.75 * REGISTERS)


def _near(x: str, y: str, least: float) -> Column:
    """Whether sizes and sketches of two sides allow a similarity near ``least``."""
    planes = [F.get(f"{x}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{y}.sketch", F.lit(i))) for i in range(8)]
    differ = sum((F.bit_count(planes[i].bitwiseOR(planes[i + 4])) for i in range(4)), F.lit(0))
    a, b = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (F.least(a, b) >= least * F.greatest(a, b)) & (differ <= _most_differing(least))


def near_duplicate_links(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str, least: float = SIMILARITY) -> DataFrame:
    """(a, b, similarity) links that connect the same nodes as all links of at least ``least`` do.

    ``nodes`` has node, n, bands and sketch of distinct multisets, and in ``first`` the id and the text
    hash of a row of ``docs`` that holds it.
    """
    entries = nodes.select("node", "n", "sketch", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stored(entries.join(shared, "key"), "buckets")
    crowd = met.groupBy("node").agg(F.sum("size").alias("crowd"))
    leaders = (met.select("key", "node", "n", "sketch").join(crowd, "node")
               .groupBy("key").agg(F.max_by(F.struct("node", "n", "sketch"), F.struct("crowd", "node")).alias("leader")))
    led = met.join(leaders, "key").select("key", "size", F.struct("node", "n", "sketch").alias("m"), "leader")
    wanted = nodes.join(crowd, "node", "left_semi").select("node", "first")
    held = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("first"), F.col(text_col).alias("text"))
    # Rows that repeat both id and text come several times; one is as good as another.
    with small_batches(docs.sparkSession):
        sets = stored(_shingle_sets(held.join(wanted, "first").select("node", "text")).dropDuplicates(["node"]), "shingles")
    pairs = (led.where((F.col("m.node") != F.col("leader.node")) & _near("m", "leader", least))
             .select(F.col("leader.node").alias("a"), F.col("m.node").alias("b")).distinct())
    with small_batches(docs.sparkSession):
        star = stored(_similarities(pairs, sets), "leader-links")

    # Members of a bucket that are not linked to its leader meet its other members.
    linked = star.where(F.col("similarity") >= least)
    components = connected_components(linked.select("a", "b"))
    known = star.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "similarity")
    members = stored(led.where(F.col("m.node") != F.col("leader.node"))
                     .join(known, (F.col("leader.node") == F.col("_a")) & (F.col("m.node") == F.col("_b")), "left")
                     .join(components, F.col("m.node") == components["node"], "left")
                     .select("key", "size", "m.*", F.coalesce("component", "m.node").alias("component"),
                             F.coalesce("similarity", F.lit(0.0)).alias("near")), "bucket-members")
    return linked.unionByName(_links_in_buckets(members, sets.join(nodes.select("node", "bands"), "node"), least))


def _links_in_buckets(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """(a, b, similarity) links between components, from comparing each bucket's open members with all.

    A bucket is dealt into rectangles of about BLOCK open members by BLOCK members, fewer if they are
    long, so no task holds more than that of it. Members are copied once for each block of open ones.
    Only links that connect something leave the task.
    """
    is_open = F.col("near") < least

    def blocks(chosen: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(chosen) / BLOCK, F.sum(F.when(chosen, F.col("n"))) / BLOCK_SHINGLES)).cast("int")

    mixed = members.groupBy("key").agg(blocks(is_open).alias("rows"), blocks(F.lit(True)).alias("columns")).where("rows > 0")

    def own(of: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    sides = members.join(mixed, "key")
    dealt = (sides.where(is_open).select("*", F.lit(True).alias("open"), own("rows").alias("i"), every("columns").alias("j"))
             .unionByName(sides.select("*", F.lit(False).alias("open"), every("rows").alias("i"), own("columns").alias("j"))))
    bound = _most_differing(least)

    def run(group: pa.Table) -> pa.Table:
        node, n, near, component, is_open = (group.column(c).to_numpy() for c in ("node", "n", "near", "component", "open"))
        sketch, bands = (np.array(group.column(c).to_pylist(), dtype=np.int64) for c in ("sketch", "bands"))
        held = [np.frombuffer(x.as_buffer(), "<u4") for x in group.column("shingles")]
        key = group.column("key")[0].as_py()
        root = {c: c for c in component.tolist()}

        def find(c: int) -> int:
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        rest, links = np.flatnonzero(~is_open), []
        for o in np.flatnonzero(is_open):
            fits = rest[(component[rest] != component[o]) & (np.abs(near[rest] - near[o]) <= np.where(near[rest] * near[o] > 0, 1 - least, 1))
                        & (np.minimum(n[rest], n[o]) >= least * np.maximum(n[rest], n[o])) & ((near[rest] >= least) | (node[o] < node[rest]))]
            planes = (sketch[fits] ^ sketch[o]).view(np.uint64)
            fits = fits[np.bitwise_count(planes[:, :4] | planes[:, 4:]).sum(axis=1) <= bound]
            # Two texts may meet in several buckets and are compared in the first.
            fits = fits[bands[fits, (bands[fits] == bands[o]).argmax(axis=1)] == key]
            for m in fits.tolist():
                a, b = find(int(component[o])), find(int(component[m]))
                if a != b and (value := _similarity(held[o], held[m])) >= least:
                    links.append((int(node[o]), int(node[m]), value))
                    root[a] = b
        columns = list(zip(*links)) or [(), (), ()]
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["a", "b", "similarity"])

    return dealt.join(texts, "node").groupBy("key", "i", "j").applyInArrow(run, "a long, b long, similarity double")


def _classes(docs: DataFrame, id_col: str, text_col: str, least: float) -> tuple[DataFrame, DataFrame]:
    """The signed rows, and of each distinct multiset: bag, first (row), exact_id and its component."""
    with small_batches(docs.sparkSession):
        signed = stored(text_signatures(docs, text_col, id_col), "signatures")
    row = F.struct("id", "text_hash")
    bags = signed.groupBy("bag").agg(F.min(row).alias("first"), F.min("id").alias("exact_id"),
                                     F.min_by(F.struct("n", "bands", "sketch"), row).alias("s"))
    nodes = stored(bags.select(F.monotonically_increasing_id().alias("node"), "bag", "first", "exact_id", "s.*"), "texts")
    links = stored(near_duplicate_links(docs, nodes.where("n > 0"), id_col, text_col, least), "links")
    groups = connected_components(links.select("a", "b"))
    return signed, nodes.select("node", "bag", "first", "exact_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """(id, class_id, exact_id, n_shingles), one row per row of ``docs``.

    ``class_id`` is the smallest id of the near copies, ``exact_id`` of the exact ones; a text without
    near copies has its own id in both. Texts of fewer than five words are near copies only of equal
    ones. Null and blank texts have no words and are copies of each other. Rows that repeat an id are
    returned as often. Null ids are never smallest; a class without any other has a null id. Other
    columns are ignored, and an empty table has no classes.
    """
    signed, texts = _classes(docs, id_col, text_col, least)
    smallest = texts.groupBy("component").agg(F.min("exact_id").alias("class_id"))
    classes = texts.join(smallest, "component").select("bag", "class_id", "exact_id")
    return signed.select("id", "bag", "n").join(classes, "bag").select(F.col("id").alias(id_col), "class_id", "exact_id", F.col("n").alias("n_shingles"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near copies: the one with the smallest id."""
    _, texts = _classes(docs, id_col, text_col, least)
    stay = texts.groupBy("component").agg(F.min("first").alias("_first")).select("_first")
    rows = docs.withColumn("_first", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")))
    # Rows that repeat both id and text are copies that the join can't tell apart.
    return rows.join(stay, "_first", "left_semi").dropDuplicates(["_first"]).select(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every row of ``documents``."""
    return near_duplicate_classes(load(spark, root, "documents", "doc_id", "text"))
