"""Near-duplicate clustering: Order MinHash generates candidates and banded alignment verifies them.

1. Exact duplicates are reduced to one representative each.
2. Texts that share a signature form an LSH bucket. Each task verifies a tile of bounded size (a
   small bucket or a hash partition of a large one) and returns only the edges needed to connect it.
3. This connects even a very large group of near duplicates in linear time. If a large bucket still
   contains several classes, texts with too many unshared shingles are pruned, and a second round of
   tiles covers every remaining pair that is not entirely within the bucket's largest class.

The resulting classes are the same as those from verifying every pair in every bucket.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.llm import runs, tasks
from battedball.llm.alignment import TOLERANCE, find_spanning_edges
from battedball.llm.components import connected_components
from battedball.llm.order_minhash import (
    WORD_HASH_DTYPE,
    OrderMinHash,
    hash_words,
    label_occurrences,
)
from battedball.operators.joins import deduplicate_by_key, skew_safe_join

SIMILARITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class TilingConfig:
    """Limits on the average size of a bucket partition. Affects performance but not results."""

    texts: int = 128
    shingles: int = 500_000

    def parts(self, size: Column) -> Column:
        """Return the number of partitions needed for a group's rows with a non-null ``size``."""
        return F.greatest(
            F.ceil(F.count(size) / self.texts), F.ceil(F.sum(size) / self.shingles)
        )


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: OrderMinHash = OrderMinHash(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, class_id, kept`` per distinct ``doc_id``.

    Texts with a similarity of at least ``threshold`` (see ``alignment``) are linked, ignoring case
    and whitespace. Each class is a connected component, identified by its minimum ``doc_id``, which
    is the document that is kept. Texts shorter than a shingle only match exact duplicates; null and
    blank texts form one class. Rows with a null id fall back to ``tasks.document_key``, and an id
    with several texts is assigned the minimum of their class ids.
    """
    texts = docs.select(tasks.document_key().alias("node"), "text")
    sketches = _compute_sketches(texts, minhash)
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "signatures")]
    distinct_texts = sketches.groupBy("content").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), *sketch_aggs
    )
    distinct_texts = tasks.materialize(distinct_texts, "distinct-texts")
    roots = _cluster_candidates(texts, distinct_texts, threshold, minhash, tiling)

    content_roots = distinct_texts.join(roots, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    content_roots = content_roots.select(
        "content", F.coalesce("root", "node").alias("root")
    )
    joined = skew_safe_join(
        sketches, tasks.materialize(content_roots, "classes"), ["content"], "left"
    )
    class_id = F.min(F.coalesce("root", "node")).alias("class_id")
    classes = joined.groupBy(F.col("node").alias("doc_id")).agg(class_id)
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one row per class from ``near_duplicate_classes``, preserving all columns."""
    retained_docs = tasks.drop_rejected_documents(
        docs, near_duplicate_classes(docs, threshold)
    )
    return deduplicate_by_key(retained_docs, tasks.document_key())


def _compute_sketches(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        word_hashes = hash_words(batch)
        shingles = [minhash.shingles(hashes) for hashes in word_hashes]
        content_hashes = [xxhash.xxh3_128_digest(hashes) for hashes in word_hashes]
        return [
            content_hashes,
            list(map(len, shingles)),
            list(map(minhash.sign, shingles)),
        ]

    schema = "content BINARY, size BIGINT, signatures ARRAY<BIGINT>"
    sketches = tasks.map_rows(
        texts, [tasks.sanitize_text()], sketch_batch, schema, ["node"]
    )
    return tasks.materialize(sketches, "sketches")


def _cluster_candidates(
    texts: DataFrame,
    distinct_texts: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    tiling: TilingConfig,
) -> DataFrame:
    """Return the connected components of the verified candidate pairs as ``node, root``."""
    members = _build_lsh_buckets(distinct_texts, tiling)
    words = _tokenize_candidates(texts, members)
    tile = F.struct("bucket", _assign_bucket_part("parts").alias("part")).alias("tile")
    tiles = members.select(tile, "node", F.col("node").alias("root"))
    roots = connected_components(_verify_candidates(tiles, words, threshold, minhash))

    large_bucket_members = members.filter("parts > 1")
    if large_bucket_members.isEmpty():
        return roots
    unresolved = _filter_multi_class_buckets(large_bucket_members, roots)
    candidates = _prune_by_shingle_overlap(unresolved, words, threshold, minhash)
    cross_class_edges = _verify_candidates(
        _build_cross_class_tiles(candidates, tiling), words, threshold, minhash
    )
    return connected_components(roots.union(cross_class_edges))


def _build_lsh_buckets(distinct_texts: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Return ``bucket, parts, node, size`` for buckets that contain more than one text.

    Single-partition buckets with identical members are deduplicated.
    """
    postings = distinct_texts.select(
        "node", "size", "content", F.explode("signatures").alias("bucket")
    )
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        tiling.parts(F.col("size")).alias("parts"),
        F.bit_xor(F.xxhash64("content")).alias("roster"),
    )
    dedup_key = F.when(F.col("parts") == 1, F.col("roster")).otherwise(F.col("bucket"))
    distinct_buckets = buckets.filter("texts > 1").groupBy(dedup_key, "parts")
    distinct_buckets = distinct_buckets.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "parts"
    )
    members = skew_safe_join(
        postings.drop("content"),
        tasks.materialize(distinct_buckets, "buckets"),
        ["bucket"],
    )
    return tasks.materialize(members, "bucket-members")


def _tokenize_candidates(texts: DataFrame, members: DataFrame) -> DataFrame:
    def encode_batch(batch: pa.Array) -> list:
        return [[words.tobytes() for words in hash_words(batch)]]

    candidates = skew_safe_join(
        texts,
        tasks.materialize(members.select("node").distinct(), "candidates"),
        ["node"],
    )
    words = tasks.map_rows(
        candidates, [tasks.sanitize_text()], encode_batch, "words BINARY", ["node"]
    )
    return tasks.materialize(words.distinct(), "candidate-words")


def _assign_bucket_part(num_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_parts_col)


def _verify_candidates(
    tiles: DataFrame, words: DataFrame, threshold: float, minhash: OrderMinHash
) -> DataFrame:
    """Return edges between the ``root`` values of similar texts within each ``tile``."""

    def iter_edges(batches: tasks.Batches) -> Iterator[tuple[int, int]]:
        slices = tasks.slice_batches(batches, "words")
        rows = (row for batch in slices for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in itertools.groupby(rows, key=lambda row: row[0]):
            _, roots, word_buffers = zip(*tile_rows)
            shingles = [
                minhash.shingles(np.frombuffer(buffer, WORD_HASH_DTYPE))
                for buffer in word_buffers
            ]
            yield from find_spanning_edges(shingles, np.array(roots), threshold)

    def verify_partition(batches: tasks.Batches) -> Iterator[list]:
        edges = iter_edges(batches)
        while edge_batch := list(itertools.islice(edges, tasks.SLICE_ROWS)):
            yield list(np.array(edge_batch, np.int64).T)

    tile_words = tiles.join(words, "node").select("tile", "root", "words")
    tile_words = tile_words.repartition(
        tasks.get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return tasks.map_batches(
        tile_words.sortWithinPartitions("tile"), verify_partition, "a BIGINT, b BIGINT"
    )


def _filter_multi_class_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-class buckets with their ``root`` and the largest class as ``main``."""
    members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    class_sizes = members.groupBy("bucket", "root").count()
    largest_class = F.max_by("root", F.struct("count", "root")).alias("main")
    buckets = (
        class_sizes.groupBy("bucket")
        .agg(largest_class, F.count("*").alias("classes"))
        .filter("classes > 1")
    )
    unresolved = skew_safe_join(
        members, tasks.materialize(buckets, "mixed-buckets"), ["bucket"]
    )
    return tasks.materialize(
        unresolved.select("bucket", "node", "size", "root", "main"), "undecided"
    )


def _prune_by_shingle_overlap(
    members: DataFrame, words: DataFrame, threshold: float, minhash: OrderMinHash
) -> DataFrame:
    """Keep members that share enough shingles with other members to possibly reach the threshold.

    This prunes texts that only quote a common passage, and outliers of a near-duplicate group.
    """
    total_shingles = (
        members.select("node", "size").distinct().agg(F.sum("size")).first()[0] or 0
    )
    num_shards = runs.estimate_num_shards(members.sparkSession, total_shingles)
    unshared_counts = _count_unshared_shingles(
        words.join(members.select("node"), "node", "semi"), minhash, num_shards
    )
    max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0)) + TOLERANCE
    candidates = members.join(unshared_counts, "node", "left").filter(
        max_overlap >= threshold * F.col("size")
    )
    candidates = tasks.materialize(candidates, "able-to-match")
    min_sizes = tasks.materialize(
        candidates.groupBy("bucket").agg(F.min("size").alias("shortest")), "shortest"
    )
    required_overlap = threshold * (F.col("size") + F.col("shortest")) / (1 + threshold)
    return skew_safe_join(candidates, min_sizes, ["bucket"]).filter(
        max_overlap >= required_overlap
    )


def _count_unshared_shingles(
    words: DataFrame, minhash: OrderMinHash, num_shards: int
) -> DataFrame:
    """Count the shingles unique to each text as ``node, unshared``, omitting texts with none."""

    def emit_postings(batches: tasks.Batches) -> Iterator[list]:
        for batch in tasks.slice_batches(batches, "words", 4 * tasks.SLICE_BYTES):
            word_hashes = (
                np.frombuffer(buffer, WORD_HASH_DTYPE)
                for buffer in batch["words"].to_pylist()
            )
            shingles = [
                label_occurrences(minhash.shingles(hashes)).view(np.int64)
                for hashes in word_hashes
            ]
            node_ids = np.repeat(batch["node"].to_numpy(), list(map(len, shingles)))
            records = runs.merge_sums(
                [[np.concatenate(shingles), np.ones_like(node_ids), node_ids]]
            )
            yield runs.partition_into_runs(
                runs.hash_to_shards(records[0], num_shards), records
            )

    def count_unshared_by_node(
        shard_runs: Iterator[tuple[int, runs.Columns]],
    ) -> Iterator[list]:
        _, doc_freqs, node_id_sums = runs.merge_sums(
            columns for _, columns in shard_runs
        )
        node_ids, counts = np.unique(node_id_sums[doc_freqs == 1], return_counts=True)
        yield runs.partition_into_runs(
            runs.hash_to_shards(node_ids, num_shards), [node_ids, counts]
        )

    postings = tasks.map_batches(words, emit_postings, runs.RUNS_SCHEMA)
    partial_counts = runs.map_shards(
        postings, num_shards, count_unshared_by_node, runs.RUNS_SCHEMA
    )
    return runs.sum_by_key(partial_counts, num_shards, "node BIGINT, unshared BIGINT")


def _build_cross_class_tiles(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Build a tile for each pair of bucket partitions, unless both belong to the largest class."""
    outside_main = F.col("root") != F.col("main")
    part_counts = members.groupBy("bucket").agg(
        tiling.parts(F.when(outside_main, F.col("size"))).alias("outer_parts"),
        tiling.parts(F.when(~outside_main, F.col("size"))).alias("inner_parts"),
    )
    members = skew_safe_join(
        members,
        tasks.materialize(part_counts.filter("outer_parts > 0"), "tiling"),
        ["bucket"],
    )
    num_outer = F.col("outer_parts")
    num_inner = F.col("inner_parts")
    part_id = F.when(outside_main, _assign_bucket_part("outer_parts")).otherwise(
        num_outer + _assign_bucket_part("inner_parts")
    )
    paired_part_ids = F.sequence(
        F.lit(0), num_outer + F.when(outside_main, num_inner).otherwise(0) - 1
    )
    part_pairs = members.select(
        "*", part_id.alias("own"), F.explode(paired_part_ids).alias("other")
    )
    low = F.least("own", "other").alias("low")
    high = F.greatest("own", "other").alias("high")
    return part_pairs.select(
        F.struct("bucket", low, high).alias("tile"), "node", "root"
    )
