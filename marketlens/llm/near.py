"""Near-duplicate documents by the overlap of their word shingles.

A document's set of shingles is cut into bins by hash; the least hash of each bin
gives a signature in one pass (one-permutation MinHash), and an empty bin borrows
from a filled one that its own number picks (optimal densification). Bands of the
signature are bucket keys. In a bucket only the edges of a star are candidates: from
its most connected member, which stands closest to the text that the others vary, to
each of the rest. The full sets decide on every candidate, and the components of
what remains are the groups. Where a bucket still holds several groups, their members
are compared in full, so that texts filled from one template find each other, too.
Equal sets are one node throughout, so exact copies cost nothing beyond their own row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import Words, follow, mix, slices, windows
from marketlens.sources.warehouse import new_location

#: Members of one star that are compared in one task; larger stars are shared out.
STAR_PART = 2000
#: Shingles in one part of a cluster that is compared in full.
CLUSTER_PART = 500_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the distinct hashes of its `size`-word shingles, ascending.

    Words are compared with A-Z in lower case. A shorter text has its whole sequence as
    the one shingle, and none without words.
    """
    for start, stop in slices(texts):
        words = Words(texts.slice(start, stop - start), lower=True)
        hashes = words.hashes()
        shingles = windows(hashes, size)
        for first, last in zip(words.first[:-1], words.first[1:]):
            if last - first >= size:
                yield np.unique(shingles[first : last - size + 1])
            else:
                whole = np.uint64(last - first)
                for word in hashes[first:last]:
                    whole = follow(whole[None], word[None])[0]
                yield np.array([whole] if last > first else [], np.uint64)


class Sketcher:
    """Signatures of `bands` times `rows` bins, as one key for each band."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        place = np.arange(1, self.bins + 1, dtype=np.uint64)
        self.order = follow(*np.broadcast_arrays(place[:, None], place))  # row i: the order in which bin i asks others

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = ((shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        heads = np.flatnonzero(np.diff(at, prepend=-1))
        filled = at[heads]
        least = np.zeros(self.bins, np.uint64)
        least[filled] = shingles[heads]
        if len(filled) < self.bins:
            empty = np.setdiff1d(np.arange(self.bins), filled, assume_unique=True)
            least[empty] = least[filled[self.order[np.ix_(empty, filled)].argmin(axis=1)]]
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in least.reshape(self.bands, self.rows).T:
            keys = follow(keys, column)
        return mix(keys)


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared scratch folder and read back: later steps don't repeat what made it."""
    path = new_location(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def sketched(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document its set size, a digest of the set as `node`, the band keys and the packed text."""

    def sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher, packer = Sketcher(bands, rows), zstandard.ZstdCompressor(level=1)
        for whole in parts:
            for start, stop in slices(whole["text"], 8 << 20):
                part, out = whole.slice(start, stop - start), []
                for shingles in shingle_sets(part["text"], words):
                    some = len(shingles) > 0
                    node = blake2b(shingles.tobytes(), digest_size=16).digest() if some else None
                    out.append((len(shingles), node, sketcher(shingles).view(np.int64) if some else None))
                sizes, nodes, keys = zip(*out)
                texts = [packer.compress(text or b"") for text in part["text"].cast(pa.binary()).to_pylist()]
                columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_tag"], *columns, pa.array(texts, pa.binary())], schema.names
                )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_tag", T.LongType())])
    schema = schema.add("n_shingles", "long").add("node", "binary").add("bands", T.ArrayType(T.LongType())).add("packed", "binary")
    return docs.select("doc_id", F.xxhash64("text").alias("text_tag"), "text").mapInArrow(sketch, schema)


def bucket_members(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Rows (key, node, size) of all buckets with two or more members, from rows (node, bands)."""
    keys = nodes.select(F.explode("bands").alias("key"), "node")
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return _stored(spark, keys.join(shared.hint("merge"), "key"), "near-members")


def star_edges(members: DataFrame) -> DataFrame:
    """Candidate pairs (node, center): each bucket's members with its center."""
    ties = members.groupBy("node").agg(F.sum("size").alias("ties"))
    centers = members.join(ties, "node").groupBy("key").agg(F.max(F.struct("ties", "node")).alias("top"))
    edges = members.join(centers.select("key", F.col("top.node").alias("center")), "key").where("node != center")
    return edges.select("node", "center").distinct()


def confirmed(spark: SparkSession, edges: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The edges whose full sets share at least `percent` of their union."""
    edges = _stored(spark, edges, "near-edges")
    wanted = edges.select("node").union(edges.select("center")).distinct()
    texts = sets.select("node", "packed").join(wanted.hint("merge"), "node", "left_semi").groupBy("node").agg(F.any_value("packed").alias("packed"))
    texts = _stored(spark, texts, "near-texts")
    # A star is a run of rows, its center first; a large one becomes several with the same center.
    stars = edges.groupBy("center").agg(F.ceil(F.count("*") / STAR_PART).cast("int").alias("parts"))
    heads = stars.join(texts.withColumnRenamed("node", "center"), "center").select(
        "center", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("binary").alias("node"), "packed"
    )
    spread = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    rest = edges.join(stars, "center").join(texts, "node").select("center", spread.alias("part"), "node", "packed")

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, center = zstandard.ZstdDecompressor(), np.zeros(0, np.uint64)
        for whole in parts:
            for start in range(0, whole.num_rows, 500):
                part = whole.slice(start, 500)
                texts = pa.array([unpacker.decompress(t) for t in part["packed"].to_pylist()], pa.binary()).cast(pa.string())
                linked = []
                for member, shingles in zip(part["node"].is_valid().to_pylist(), shingle_sets(texts, words)):
                    if not member:
                        center = shingles
                    both = len(np.intersect1d(center, shingles, assume_unique=True))
                    linked.append(member and 100 * both >= percent * (len(center) + len(shingles) - both))
                yield part.select(["node", "center"]).filter(pa.array(linked, pa.bool_()))

    rows = heads.union(rest).repartition("center", "part").sortWithinPartitions("center", "part", F.col("node").asc_nulls_first())
    return rows.mapInArrow(compare, "node binary, center binary")


def cross_links(spark: SparkSession, members: DataFrame, placed: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between groups that share a bucket, found by comparing all their members there.

    `placed` has for each node its group so far (`root`) and its set size. A star misses a
    link if neither end is close enough to the center. Buckets whose members are in one
    group need no more work. The groups that meet in the others form clusters, and in each
    cluster every set outside its largest group is compared with all sets of other groups.
    Clusters are cut into parts of limited size, and each pair of parts is one task's work.
    """
    known = members.join(placed, "node")
    met = known.where("size > 2").groupBy("key").agg(F.min("root").alias("b"), F.max("root").alias("top")).where("b != top").select("key", "b")
    met = _stored(spark, known.join(met, "key").select("node", "root", "n_shingles", "b").distinct(), "near-meetings")
    clusters = components(spark, met.select(F.col("root").alias("a"), "b")).toDF("root", "cluster")
    inside = met.select("node", "root", "n_shingles").distinct().join(clusters, "root", "left").withColumn("cluster", F.coalesce("cluster", "root"))
    inside = _stored(spark, inside, "near-clusters")
    groups = inside.groupBy("cluster", "root").agg(F.sum("n_shingles").alias("size"))
    plans = groups.groupBy("cluster").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size")).select(
        "cluster",
        F.col("main.root").alias("main"),
        F.ceil((F.col("size") - F.col("main.size")) / CLUSTER_PART).cast("int").alias("few"),
        F.ceil(F.col("main.size") / CLUSTER_PART).cast("int").alias("many"),
    )
    # Parts 0 to few - 1 hold the smaller groups, the following ones the largest. A task (row, column) compares two parts.
    of_main, place = F.col("root") == F.col("main"), F.xxhash64("node")
    part = F.when(of_main, F.col("few") + F.pmod(place, F.col("many"))).otherwise(F.pmod(place, F.col("few"))).cast("int")
    as_row = F.transform(F.sequence(part, F.col("few") + F.col("many") - 1), lambda j: F.struct(part.alias("row"), j.alias("column")))
    as_column = F.transform(F.sequence(F.lit(0), F.least(part, F.col("few")) - 1), lambda i: F.struct(i.alias("row"), part.alias("column")))
    none = F.array().cast("array<struct<row: int, column: int>>")
    tasks = F.concat(F.when(of_main, none).otherwise(as_row), F.when(part == 0, none).otherwise(as_column))
    texts = sets.select("node", "packed").join(inside.select("node").hint("merge"), "node", "left_semi").groupBy("node").agg(F.any_value("packed").alias("packed"))
    spread = inside.join(plans, "cluster").select("cluster", "node", "root", part.alias("part"), F.explode(tasks).alias("task"))
    rows = spread.join(texts, "node").select("cluster", "task.row", "task.column", (F.col("part") != F.col("task.row")).alias("across"), "root", "packed")
    order = ["cluster", "row", "column"]

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, task, held = zstandard.ZstdDecompressor(), None, []
        for whole in parts:
            for start in range(0, whole.num_rows, 500):
                part = whole.slice(start, 500)
                texts = pa.array([unpacker.decompress(t) for t in part["packed"].to_pylist()], pa.binary()).cast(pa.string())
                names = zip(*(part[name].to_pylist() for name in order))
                for name, across, root, shingles in zip(names, part["across"].to_pylist(), part["root"].to_pylist(), shingle_sets(texts, words)):
                    if name != task:
                        yield from _linked_groups(held, percent)
                        task, held = name, []
                    held.append((across, root, shingles))
        yield from _linked_groups(held, percent)

    kind = placed.schema["root"].dataType
    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, T.StructType().add("a", kind).add("b", kind))


def _linked_groups(sets: list[tuple[bool, object, np.ndarray]], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of groups with linked sets, of which one is from the task's row part (not `across`)."""
    names = sorted({root for _, root, _ in sets})
    if len(names) < 2:
        return
    number = {root: i for i, root in enumerate(names)}
    roots = np.array([number[root] for _, root, _ in sets])
    sizes = np.array([len(shingles) for _, _, shingles in sets])
    shingles = np.concatenate([shingles for _, _, shingles in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    found = set()
    for root, (across, _, own) in zip(roots.tolist(), sets):
        if across:
            continue
        first, last = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        counts = last - first
        at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        both = np.bincount(owner[at], minlength=len(sets))
        linked = np.unique(roots[100 * both >= percent * (len(own) + sizes - both)])
        found |= {(max(root, other), min(root, other)) for other in linked.tolist() if other != root}
    if found:
        a, b = zip(*sorted(found))
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in side]) for side in (a, b)], ["a", "b"])


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows (id, root) that give every end of the edges (a, b) the least id it is connected with.

    Edges are turned towards smaller ids until only stars are left: first each id
    hands its larger neighbours, then its smaller ones, to the least it knows.
    """

    def turn(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        turned = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return turned.union(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = _stored(spark, pairs, "near-links")
    before = None
    while (now := state(pairs)) != before:
        before = now
        larger = turn(pairs.union(pairs.select("b", "a"))).where("a > b")
        pairs = _stored(spark, turn(larger), "near-links")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 40, rows: int = 5) -> DataFrame:
    """Group documents whose sets of `words`-word shingles overlap by `percent` or more of their union.

    Returns per row `doc_id`, `text_tag` (a hash of the text), `n_shingles`,
    `component_id` (the least id of the group) and `kept` (whether the row has that id).
    A text without words is linked with nothing. A row without an id joins the group of
    its text; it is kept only if the group has no id at all. With the default bands a pair
    at the limit misses all buckets once in ten million cases.
    """
    spark = docs.sparkSession
    sets = _stored(spark, sketched(docs, words, bands, rows), "near-sets")
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n_shingles")
    )
    nodes = _stored(spark, nodes, "near-nodes")
    members = bucket_members(spark, nodes.where("first_id is not null"))
    links = confirmed(spark, star_edges(members), sets, words, percent)
    ids = nodes.select("node", "first_id", "n_shingles")
    names = ids.select("node", "first_id")
    edges = links.join(names.toDF("node", "a"), "node").join(names.toDF("center", "b"), "center").select("a", "b")

    def grouped(roots: DataFrame) -> DataFrame:
        return ids.join(roots, ids["first_id"] == roots["id"], "left").select("node", F.coalesce("root", "first_id").alias("root"), "n_shingles")

    roots = components(spark, edges)
    missed = _stored(spark, cross_links(spark, members, grouped(roots), sets, words, percent), "near-missed")
    if not missed.isEmpty():
        roots = components(spark, roots.toDF("a", "b").union(missed))
    known = grouped(roots).drop("n_shingles")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("root"))
    out = sets.select("doc_id", "text_tag", "n_shingles", "node").join(known.hint("merge"), "node", "left")
    return out.select("doc_id", "text_tag", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with all its columns.

    Rows that repeat both id and text leave one row.
    """
    kept = near_duplicates(docs, **options).where("kept").select("doc_id", "text_tag").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_tag"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_tag"] == kept["text_tag"])
    single = rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_tag"])
    return single.select("row.*")
