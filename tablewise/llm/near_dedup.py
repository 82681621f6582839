"""Near-duplicate groups from bottom-k sketches of word shingles.

One hash function orders all shingles, and each distinct shingle set keeps its k
smallest hashes.  Inverted lists over runs of three neighbouring retained values
bring similar sets together: similar sets agree on such a run almost surely, while
a passage that many texts share rarely fills one.  Every set is first compared with
the most central set of all its lists, which joins most of a large group at one pair a
set, then with the most central ones of each list that are in other components still.
Where this leaves the members of a list in several components, texts
from one template say, they are compared again through their rarest shingles, of
which similar sets always share one.  The sketch of the union filters candidates, the
Jaccard similarity of the full sets decides, and links are joined into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.shingles import WordHashes, shingle_hashes
from tablewise.llm.tables import free_name, map_batches, read_table, written

SKETCH = 32
RUN = 3
CENTERS = 8
#: Sets of one shingle's list that a task compares with as many others.
BLOCK = 1000

#: ASCII upper case to lower case.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; a shorter text is one run, an empty one none."""
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    return np.unique(shingle_hashes(hashes.of(found), min(words, len(found))))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, content (a fingerprint of the whole set, null if empty) and sketch of each row."""

    def sketch(batches):
        import xxhash

        for batch in batches:
            hashes = WordHashes()
            sets = [shingle_set(text, words, hashes) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:SKETCH].view(np.int64) ^ np.int64(-1 << 63) for s in sets], pa.list_(pa.int64())),
            ], ["id", "n_shingles", "content", "sketch"])

    return map_batches(docs, sketch, "id long, n_shingles long, content binary, sketch array<long>")


def _runs(sets: DataFrame) -> DataFrame:
    """(key, id, n_shingles) for each run of neighbouring retained values.

    A set that is retained whole also has the runs that go round from its last
    value to its first, so small sets with one difference still share a run.
    """
    whole = F.col("n_shingles") <= SKETCH
    ring = F.when(whole, F.concat("sketch", F.slice("sketch", 1, RUN - 1))).otherwise(F.col("sketch"))
    keys = F.transform(F.sequence(F.lit(1), F.size("ring") - (RUN - 1)), lambda i: F.xxhash64(F.slice("ring", i, RUN)))
    return (sets.where(F.size("sketch") >= RUN).withColumn("ring", ring)
            .select("id", "n_shingles", F.explode(F.array_distinct(keys)).alias("key")))


def _lists(sets: DataFrame) -> DataFrame:
    """(key, id, n_shingles, size) for each run that several sets have."""
    runs = _runs(sets)
    sizes = runs.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return written(runs.join(sizes, "key"), "near-duplicate-lists")


def _central_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, first) worth comparing: each set with the most central sets of its lists.

    ``first`` marks the pairs of a set with the most central one of all.
    """
    # A set whose runs many others have is close to what its group has in common.
    central = shared.groupBy("id").agg(F.sum("size").alias("central"))
    # Spark applies this limit within each task before it deals the rows out by key.
    foremost = Window.partitionBy("key").orderBy(F.desc("central"), "id")
    centers = (shared.join(central, "id").withColumn("rank", F.row_number().over(foremost)).where(F.col("rank") <= CENTERS)
               .groupBy("key").agg(F.collect_list(F.struct("central", "id", "n_shingles")).alias("centers")))
    alike = lambda c: ((c.id != F.col("id")) & (100 * c.n_shingles >= percent * F.col("n_shingles"))
                       & (100 * F.col("n_shingles") >= percent * c.n_shingles))
    return (shared.join(centers, "key")
            .select("id", F.filter("centers", alike).alias("others")).where(F.size("others") > 0)
            .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))  # at most SKETCH lists of CENTERS
            .select("id", F.array_max("others").id.alias("most"), F.explode("others.id").alias("other"))
            .groupBy(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).agg(F.max(F.col("other") == F.col("most")).alias("first")))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are in different components."""
    of = lambda name: roots.select(F.col("id").alias(name), F.col("root").alias(f"root_{name}"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))


def _unsettled(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, root) of the sets in lists with more than the central sets and with several components."""
    long = (shared.where(F.col("size") > CENTERS).join(roots, "id", "left")
            .select("key", "id", F.coalesce("root", "id").alias("root")))
    several = long.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return written(long.join(several, "key", "left_semi").select("id", "root").distinct(), "unsettled")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(id, root, n, key, at, smaller) for the first shingles of each set, the rarest ones first.

    Shingles that only one component has come before all others.  They can't be common
    to two sets that are still apart, so they take up places but are left out.
    ``smaller`` marks the shingles that are enough if the set is the smaller one of a pair.
    """
    shingles = sets.select("id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    common = (shingles.groupBy("key").agg(F.count("*").alias("sets"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low < high").select("key", "sets"))
    own = Window.partitionBy("id")
    place = F.row_number().over(own.orderBy("sets", "key")) - 1 + F.col("n") - F.count("*").over(own)
    # Shingles that may be missing from the other set, and one more: at least percent of
    # the larger set are common, and more of the smaller one.
    return (shingles.join(common, "key").withColumn("at", place)
            .where(f"at <= n - ceil({percent} * n / 100)")
            .select("id", "root", "n", "key", "at", F.expr(f"at <= n - ceil({2 * percent} * n / {100 + percent})").alias("smaller")))


def _rare_pairs(unsettled: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share one of their rarest shingles.

    Of two sets that are similar enough, with their shingles in one common order, the
    first ones of the smaller set and the first ones of the larger set have one in
    common.  This holds for every order; with the rarest first, lists are short.
    """

    def shingles(batches):
        for batch in batches:
            hashes = WordHashes()
            sets = [shingle_set(text, words, hashes).view(np.int64) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("root"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "root", "shingles"])

    sets = written(map_batches(texts.join(unsettled, "id"), shingles, "id long, root long, shingles array<long>"), "unsettled-sets")
    rows = written(_rarest_shingles(sets, percent), "rarest-shingles")
    lists = (rows.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"), F.max("smaller").alias("any"))
             .where("low < high and any").select("key", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    # Long lists are dealt out in blocks, and each block meets every other one.
    dealt = rows.join(lists, "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ("id", "root", "n", "at")
    left = dealt.where("smaller").select("key", F.col("own").alias("i"), every.alias("j"), *[F.col(c).alias(f"{c}_a") for c in columns])
    right = dealt.select("key", every.alias("i"), F.col("own").alias("j"), *[F.col(c).alias(f"{c}_b") for c in columns])
    # The first common shingle has all other common ones behind it in both sets.
    common = "least(n_a - at_a, n_b - at_b)"
    return (left.join(right, ["key", "i", "j"])
            .where(f"root_a <> root_b and (n_a < n_b or n_a = n_b and id_a < id_b) and 100 * n_a >= {percent} * n_b "
                   f"and {100 + percent} * {common} >= {percent} * (n_a + n_b)")
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _similar_sketches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose similarity, estimated from the sketch of their union, isn't far below the threshold.

    The estimate's standard error is at most 0.09; four of them are allowed for.
    """
    of = lambda name: sets.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(union, "sketch_a"), F.col("sketch_b")))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(100 * common >= (percent - 35) * F.size(union)).select("a", "b"))


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def verify(batches):
        for batch in batches:
            hashes, last, last_set, links = WordHashes(), None, None, []
            for left, right in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if right != last:
                    last, last_set = right, shingle_set(right, words, hashes)
                own = shingle_set(left, words, hashes)
                common = len(np.intersect1d(own, last_set, assume_unique=True))
                links.append(100 * common >= percent * (len(own) + len(last_set) - common))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    of = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return map_batches(pairs.join(of("a"), "a").join(of("b"), "b"), verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each linked id reaches.

    Alternately links every node's larger and smaller neighbours to its smallest
    one, until each component is a star.  A node with very many links is reduced to
    its minimum before rows are dealt out.
    """
    def state(edges):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = written(small, "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``percent`` of their united shingles are common to
    both; a component is named by its smallest id, which is the one kept.  Words
    are separated by ASCII white space and A-Z compared in lower case.  A text with
    fewer words than a shingle is one shingle.  Null and empty texts are linked
    with nothing.  Rows that repeat an id should be removed before.  Other columns
    are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = written(shingle_sets(texts, words), "shingle-sets")
    sets = written(rows.where(F.col("content").isNotNull()).groupBy("content")
                   .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "distinct-sets")
    shared = _lists(sets)
    linked = lambda pairs: _linked(_similar_sketches(pairs, sets, percent), texts, words, percent)
    extended = lambda roots, links: components(links.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))
    pairs = written(_central_pairs(shared, percent), "central-pairs")
    roots = components(linked(pairs.where("first")))
    roots = extended(roots, linked(_apart(pairs.where("not first"), roots)))
    unsettled = _unsettled(shared, roots)
    if not unsettled.isEmpty():
        roots = extended(roots, linked(_rare_pairs(unsettled, texts, words, percent)))
    named = sets.join(roots, "id", "left").select("content", F.coalesce("root", "id").alias("component_id"))
    return (rows.join(named, "content", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`near_duplicates` keeps: one document of each component."""
    name = free_name(docs, "kept")
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col).where("kept").select(F.col("doc_id").alias(name))
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col(name)), "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
