"""Near-duplicate texts: a Jaccard join over runs of five words, with candidates from chosen paths.

Every text is the set of its five-word runs. In each pass a set follows a few of its own runs, picked by a shared
hash with a chance that depends only on the set's size, so that similar sets tend to pick the same ones. Sets that
meet on a path form a bucket. Buckets up to ``SMALL_BUCKET`` sets are compared by brute force; larger ones are split
again by further picks, down to ``DEPTH``. Passes repeat until a pair at the threshold is found with
probability ``RECALL``.

Texts with equal sets are joined by hash and take part as one set. Whatever bucket is left large at the last level
is compared exactly, in blocks spread over tasks: nothing is capped. Tasks return link counts and one link per set
towards the smallest set of its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.components import connected_components
from blockscope.llm.text_arrays import hash_pieces, mix, split_pieces, text_slices, window_hashes
from blockscope.session import fresh_dir

RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
DEPTH = 2
SMALL_BUCKET = 200

#: Sets and five-word runs in one block of a large bucket; a task compares two blocks.
BLOCK_SETS = 400
BLOCK_RUNS = 500_000


def passes_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Passes after which two equally large sets of the given similarity have met with probability ``recall``.

    Each level yields on average ``2 * s / (1 + s) / s`` common picks; they must not die out before ``depth``.
    """
    meet = 1.0
    for _ in range(depth):
        meet = 1 - exp(-meet * 2 / (1 + similarity))
    return ceil(log(1 - recall) / log(1 - meet))


def word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct five-word runs as sorted hashes, and the n + 1 bounds of the texts.

    A text with one to four words has one run with all of them; a text without words has none.
    """
    words = split_pieces(column)
    hashes, counts = hash_pieces(words.vocabulary)[words.codes], np.diff(words.bounds)
    runs, bounds = window_hashes(hashes, words.bounds, RUN_WORDS)
    rows = np.repeat(np.arange(len(counts)), np.diff(bounds))
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    if len(short):
        whole = [np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)))
                 for a, b in zip(words.bounds[short], words.bounds[short + 1])]
        runs, rows = np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([rows, short])
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def chosen_paths(runs: np.ndarray, bounds: np.ndarray, passes: int, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Paths (path, level) that the sets follow, 0 where a path ended early, and the set of each path."""
    sizes = np.diff(bounds)
    chance = np.minimum(1.0, 1 / (SIMILARITY * np.maximum(sizes, 1)))
    limit = (chance * (2.0 ** 64 - 2048)).astype(np.uint64)
    paths, owners = [np.zeros((0, depth), np.uint64)], [np.zeros(0, np.int64)]
    for number in range(passes):
        owner = np.flatnonzero(sizes)
        path = np.zeros((len(owner), depth), np.uint64)
        last = mix(np.full(len(owner), number + 1, np.uint64))
        for level in range(depth):
            # Every open path looks at all runs of its set.
            count = sizes[owner]
            line = np.repeat(np.arange(len(owner)), count)
            at = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count) + bounds[owner][line]
            value = mix(runs[at] ^ last[line])
            taken = np.flatnonzero(value <= limit[owner][line])
            line, value = line[taken], mix(value[taken] + np.uint64(level + 1)) | np.uint64(1)
            ended = np.setdiff1d(np.arange(len(owner)), line)
            if level:
                paths.append(path[ended])
                owners.append(owner[ended])
            path, owner, last = path[line], owner[line], value
            path[:, level] = value
        paths.append(path)
        owners.append(owner)
    return np.concatenate(paths), np.concatenate(owners)


def _sets(documents: DataFrame, passes: int) -> DataFrame:
    """``doc_id, doc, set, size, paths`` per row; texts without words have a null set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=2 << 20):
            runs, bounds = word_runs(part.column("text"))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs), dtype=np.uint64)])
            sizes = np.diff(bounds)
            name = mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            paths, owners = chosen_paths(runs, bounds, passes)
            order = np.argsort(owners, kind="stable")
            flat = pa.FixedSizeListArray.from_arrays(pa.array(paths[order].view(np.int64).ravel()), DEPTH)
            ends = np.searchsorted(owners[order], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("doc"), pa.array(name, mask=sizes == 0), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends), flat.cast(pa.list_(pa.int64())))],
                ["doc_id", "doc", "set", "size", "paths"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), "text")
            .mapInArrow(describe, "doc_id long, doc long, set long, size long, paths array<array<long>>"))


def _buckets(sets: DataFrame) -> DataFrame:
    """``bucket, set, blocks``: which sets to compare, and in how many blocks a bucket is dealt out."""
    open_paths, found = sets.select("set", "size", F.explode("paths").alias("path")), None
    for level in range(DEPTH):
        here = open_paths.withColumn("bucket", F.col("path")[level]).where("bucket != 0")
        members = here.select("bucket", "set", "size").distinct()
        sizes = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("runs"),
                                               F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("content"))
                 .where("n > 1"))
        ready = sizes if level == DEPTH - 1 else sizes.where(F.col("n") <= SMALL_BUCKET)
        # Of buckets with the same members, one is enough.
        ready = ready.groupBy("n", "runs", "content").agg(F.min("bucket").alias("bucket"))
        blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("runs") / BLOCK_RUNS)).cast("int")
        now = members.join(ready.select("bucket", blocks.alias("blocks")), "bucket").select("bucket", "set", "blocks")
        found = now if found is None else found.unionByName(now)
        large = sizes.where(F.col("n") > SMALL_BUCKET).select("bucket")
        open_paths = here.join(large, "bucket", "left_semi").drop("bucket")
    return found


def common_runs(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many runs each pair of sets has in common (set, set)."""
    n = len(bounds) - 1
    out = np.zeros((n, n), np.float32)
    rows = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(runs, kind="stable")
    run, rows = runs[order], rows[order]
    number = np.concatenate([[0], np.cumsum(run[1:] != run[:-1])]) if len(run) else np.zeros(0, np.int64)
    shared = np.bincount(number)[number] > 1 if len(run) else np.zeros(0, bool)
    rows, number = rows[shared], np.unique(number[shared], return_inverse=True)[1]
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(number, [start, start + 4096])
        held = np.zeros((n, 4096), np.float32)
        held[rows[a:b], number[a:b] - start] = 1
        out += held @ held.T
    return out


def compare_block(key: tuple, table: pa.Table) -> pa.Table:
    """Links of one pair of blocks: per set its number of linked documents here, and the smallest set of its group.

    A pair that meets in several buckets counts only in the first of them.
    """
    bucket, first, second = (k.as_py() for k in key)
    table = table.combine_chunks()
    names = table["set"].to_numpy()
    _, keep = np.unique(names, return_index=True)  # a repeated row brings its set again
    table, names = table.take(pa.array(keep)), names[keep]
    runs, bounds = word_runs(table["text"].combine_chunks())
    size, common = np.diff(bounds), common_runs(runs, bounds)
    linked = common >= SIMILARITY * (size[:, None] + size - common) - 1e-4
    np.fill_diagonal(linked, False)
    block = table["block"].to_numpy()
    linked &= ((block[:, None] == first) & (block == second)) | ((block[:, None] == second) & (block == first))
    lists = table["buckets"].combine_chunks()
    owner = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy()))
    flat = lists.flatten().to_numpy()
    earlier, column = np.unique(flat[flat < bucket], return_inverse=True)
    met = np.zeros((len(names), len(earlier)), np.float32)
    met[owner[flat < bucket], column] = 1
    counted = linked & (met @ met.T == 0)
    links = counted @ table["documents"].to_numpy().astype(np.int64)
    root = np.arange(len(names))  # names are sorted, so the smallest place is the smallest set
    while True:
        lower = np.minimum(root, np.where(linked, root, len(names)).min(1, initial=len(names)))
        if (lower == root).all():
            break
        root = lower
    used = linked.any(1)
    return pa.table({"set": names[used], "root": names[root][used], "links": links[used]})


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, doc, class_id, links, class_key`` for every row of ``documents``.

    Rows belong to one class if a chain of texts with a similarity of ``SIMILARITY`` or more connects them.
    ``class_id`` is the smallest id in the class, and ``links`` the number of other rows that are themselves that
    similar. A null text, or one without words, resembles nothing: its class is its own id. Rows without an id
    take part like others; a class of such rows alone has a null ``class_id``. ``doc`` is a hash of id and text, and ``class_key``
    tells classes apart whatever their ids.
    """
    folder = fresh_dir(spark, "sets")
    _sets(documents, passes_needed()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sets = rows.where("set is not null").groupBy("set", "size").agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("lowest"), F.min("doc").alias("doc"),
        F.first("paths").alias("paths"))
    buckets = fresh_dir(spark, "buckets")
    _buckets(sets).write.parquet(buckets)
    members = (spark.read.parquet(buckets).groupBy("set")
               .agg(F.collect_set(F.struct("bucket", "blocks")).alias("meets"))
               .join(sets.select("set", "doc", "documents"), "set"))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("doc"), "text")
    meets = (texts.join(members, "doc")
             .select("set", "documents", "text", F.col("meets.bucket").alias("buckets"), F.explode("meets").alias("meet"))
             .select("*", "meet.*").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "set", "documents", "block", "buckets", "text"))
    compared = fresh_dir(spark, "links")
    (meets.groupBy("bucket", "first", "second").applyInArrow(compare_block, "set long, root long, links long")
     .groupBy("set", "root").agg(F.sum("links").alias("links")).write.parquet(compared))
    links = spark.read.parquet(compared)
    roots = connected_components(spark, links.select(F.col("set").alias("a"), F.col("root").alias("b")))
    of_set = (sets.select("set", "documents", "lowest")
              .join(links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
              .join(roots.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("root", F.coalesce("root", "set")))
    classes = of_set.groupBy("root").agg(F.min("lowest").alias("class_id"))
    result = of_set.join(classes, "root").select(
        "set", "class_id", F.col("root").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("documents") - 1).alias("links"))
    return rows.select("doc_id", "doc", "set").join(result, "set", "left").select(
        "doc_id", "doc", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class_key", "doc").alias("class_key"))


def keep_one_per_class(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row of ``documents`` per class of near duplicates, with all its columns: that with the smallest id.

    Texts without words resemble nothing and stay. Rows that agree in id and text are one document and leave
    one row.
    """
    found = near_duplicates(spark, documents).where("links > 0")
    kept = found.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc")).alias("first"))
    extra = found.select("doc").distinct().join(kept.select("first.doc"), "doc", "left_anti")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.xxhash64("doc_id", "text").alias("doc"))
    return rows.join(extra, "doc", "left_anti").dropDuplicates(["doc"]).select("row.*")
