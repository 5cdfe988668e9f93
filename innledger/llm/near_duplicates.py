"""Near-duplicate document clustering using Order MinHash and banded alignment.

1. Exact duplicates are collapsed into one node, so each distinct text is compared only once.
2. Nodes with a matching sketch share a bucket, and each is aligned with the bucket's leader. If all
   match, the bucket forms one cluster and its remaining pairs can be skipped.
3. Unresolved and large buckets use prefix filtering instead of a size cap or all-pairs comparison.
   Similar texts must share one of their rarest k-mers (Xiao et al., "Efficient similarity joins for
   near duplicate detection", 2008), which excludes texts that only have boilerplate in common. For
   each such k-mer, the nodes are aligned with the most central one. After that, only pairs that are
   still in different clusters are aligned.
4. Pairs between large clusters that have the same k-mers in a different order are pruned using the
   triangle inequality, at a cost of one alignment per node and cluster.

None of these steps loses a link within a bucket.
"""

from collections.abc import Callable
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from innledger.llm.batches import Columns, to_list_array, map_chunks
from innledger.llm.documents import (
    KEY_TYPE,
    keyed_texts,
    row_key,
    join_texts,
    exclude_keys,
)
from innledger.llm.order_minhash import (
    OrderMinHash,
    edit_distance,
    label_occurrences,
    within_edit_distance,
)
from innledger.operators.components import connected_components
from innledger.operators.joins import salted_join, lookup
from innledger.operators.sieve import split_by_bloom_filter
from innledger.sources.scratch import Scratch

_LARGE_BUCKET_SIZE = 64


def near_duplicate_clusters(
    docs: DataFrame, threshold: float = 0.8, hashing: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two texts are linked if the edit similarity of their word k-mer sequences (1 - distance /
    longer length) is at least ``threshold``. Case and whitespace are ignored. Every link is
    verified on the full texts; see :class:`OrderMinHash` for the false negative rate.

    Null and empty texts are duplicates of each other, and a text with fewer than k words matches
    only exact duplicates. Rows with a null or duplicate ``doc_id`` are clustered by their own text;
    a cluster with only null ids has a null ``class_id``. Other columns are ignored.
    """
    return _assign_clusters(docs, threshold, hashing).selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, hashing: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of :func:`near_duplicate_clusters`.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    """
    clusters = _assign_clusters(docs, threshold, hashing)
    canonical_docs = exclude_keys(docs, clusters.where("key != keeper"))
    duplicate_keys = (
        clusters.where("key = keeper").groupBy("key").count().where("count > 1")
    )
    duplicate_keys = Scratch(docs.sparkSession, "repeated-rows").save(
        duplicate_keys.select("key")
    )
    if duplicate_keys.isEmpty():
        return canonical_docs
    candidates, unique_docs = split_by_bloom_filter(
        canonical_docs, [row_key(canonical_docs)], duplicate_keys
    )
    keyed = candidates.select(
        struct("*").alias("doc"), row_key(candidates).alias("key")
    )
    deduplicated = keyed.groupBy("key").agg(expr("min_by(doc, string(doc)) AS doc"))
    return unique_docs.union(deduplicated.select("doc.*"))


def _assign_clusters(
    docs: DataFrame, threshold: float, hashing: OrderMinHash
) -> DataFrame:
    """Map each row's ``key`` to ``keeper``, the key of its cluster's canonical row."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    min_key = expr("min(struct(key.doc_id IS NULL, key)).key")
    with Scratch(spark, "order-minhash") as scratch:
        sketches = scratch.save(_compute_sketches(texts, hashing))
        nodes = scratch.save(
            sketches.groupBy("digest")
            .agg(min_key.alias("key"), first("sketches").alias("sketches"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = scratch.save(_find_candidate_buckets(nodes, scratch))
        candidate_nodes = scratch.save(
            nodes.join(members.select("node").distinct(), "node").drop("sketches")
        )
        candidates = join_texts(texts, candidate_nodes)
        linker = _CandidateLinker(
            scratch.save(candidates.select("node", "text")), threshold, hashing, scratch
        )

        clustered = scratch.save(candidate_nodes.join(linker.classes(members), "node"))
        canonical_keys = clustered.groupBy("class").agg(min_key.alias("linked_to"))
        assignments = lookup(clustered, canonical_keys, "class", "node").select(
            "node", "linked_to"
        )
        by_digest = nodes.join(assignments, "node", "left").select(
            "digest", coalesce("linked_to", "key").alias("keeper")
        )
        clusters = lookup(sketches.select("key", "digest"), by_digest, "digest", "key")
        return Scratch(spark, "near-duplicates").save(clusters.select("key", "keeper"))


def _compute_sketches(texts: DataFrame, hashing: OrderMinHash) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        kmers = hashing.kmers(chunk["text"])
        sizes = np.full(len(kmers), hashing.n_sketches)
        return {
            "key": chunk["key"],
            "digest": [
                blake2b(sequence, digest_size=16).digest() for sequence in kmers
            ],
            "sketches": to_list_array(hashing.sketches(kmers).ravel(), sizes),
        }

    return map_chunks(
        texts, sketch_chunk, f"key {KEY_TYPE}, digest binary, sketches array<bigint>"
    )


def _find_candidate_buckets(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` in a multi-node ``bucket``, with the bucket ``size`` and ``leader``."""
    members = nodes.select("node", explode("sketches").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    return lookup(
        members, scratch.save(buckets.where("size > 1")), "bucket", "node", "inner"
    )


class _CandidateLinker:
    """Finds enough links among ``texts`` (``node``, ``text``) to connect all similar candidates."""

    def __init__(
        self,
        texts: DataFrame,
        threshold: float,
        hashing: OrderMinHash,
        scratch: Scratch,
    ) -> None:
        self._texts = texts
        self._threshold = Fraction(threshold).limit_denominator()
        self._hashing = hashing
        self._work = scratch

    def classes(self, members: DataFrame) -> DataFrame:
        """Cluster the members of the candidate buckets, returning ``node`` and ``class``."""
        leader_pairs = members.where(f"node != leader AND size <= {_LARGE_BUCKET_SIZE}")
        leader_pairs = leader_pairs.withColumnsRenamed({"leader": "a", "node": "b"})
        aligned = self._aligned(leader_pairs)

        mismatches = leader_pairs.where("size > 2").join(
            aligned.where("NOT is_link"), ["a", "b"]
        )
        unresolved_buckets = self._work.save(mismatches.select("bucket").distinct())
        unresolved = members.join(
            unresolved_buckets, "bucket", "left_semi"
        ).unionByName(members.where(f"size > {_LARGE_BUCKET_SIZE}"))
        rare_kmers = self._rarest_kmers(unresolved.select("node").distinct())
        aligned = aligned.union(
            self._aligned(self._central_pairs(rare_kmers), skip=aligned)
        )

        links = aligned.where("is_link")
        hubs = links.groupBy(col("b").alias("node")).agg(F.min("a").alias("hub"))
        initial_clusters = self._texts.join(hubs, "node", "left").selectExpr(
            "node", "nvl(hub, node) AS class"
        )
        clusters = self._merged(self._work.save(initial_clusters), links)
        remaining = self._aligned(
            self._pairs_across_classes(rare_kmers, clusters), skip=aligned
        )
        return self._merged(clusters, remaining.where("is_link"))

    def _aligned(self, pairs: DataFrame, skip: DataFrame | None = None) -> DataFrame:
        """Align each distinct pair (``a``, ``b``) not in ``skip`` and add an ``is_link`` flag."""
        max_edit_ratio = 1 - self._threshold

        def is_link(a: np.ndarray, b: np.ndarray) -> bool:
            return within_edit_distance(a, b, int(max_edit_ratio * max(len(a), len(b))))

        pairs = pairs.select("a", "b").distinct()
        new_pairs = pairs if skip is None else pairs.join(skip, ["a", "b"], "anti")
        return self._measured(new_pairs, is_link, "is_link", "boolean")

    def _measured(
        self, pairs: DataFrame, metric: Callable, col_name: str, dtype: str
    ) -> DataFrame:
        """Compute ``metric`` on the k-mers of ``a`` and ``b``, distributing the pairs by ``b``."""
        hashing = self._hashing

        def align(chunk: pa.RecordBatch) -> Columns:
            values = map(
                metric, hashing.kmers(chunk["other"]), hashing.kmers(chunk["text"])
            )
            return {"a": chunk["a"], "b": chunk["b"], col_name: list(values)}

        pairs = self._work.save(pairs)
        texts = lookup(pairs, self._texts.toDF("a", "other"), "a", "b", "inner")
        texts = lookup(
            texts, self._texts.toDF("b", "text"), "b", "a", "inner", profile=pairs
        )
        return self._work.save(
            map_chunks(texts, align, f"a bigint, b bigint, {col_name} {dtype}")
        )

    def _rarest_kmers(self, nodes: DataFrame) -> DataFrame:
        """Return the k-mers that could be the rarest one a node shares with a similar node.

        ``reach`` is an upper bound on the overlap: the k-mer plus the node's more frequent ones.
        """
        hashing = self._hashing

        def explode_kmers(chunk: pa.RecordBatch) -> Columns:
            kmers = [
                label_occurrences(sequence) for sequence in hashing.kmers(chunk["text"])
            ]
            sizes = [len(sequence) for sequence in kmers]
            return {
                "node": np.repeat(chunk["node"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "kmer": np.concatenate(kmers).view(np.int64),
            }

        texts = self._texts.join(nodes, "node", "left_semi")
        save = self._work.save
        kmers = save(
            map_chunks(texts, explode_kmers, "node bigint, size bigint, kmer bigint")
        )
        shared = save(kmers.groupBy("kmer").count().where("count > 1"))
        max_overlap = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "kmer")
        )
        ranked = lookup(kmers, shared, "kmer", "node", "inner").withColumn(
            "reach", max_overlap
        )
        return save(
            ranked.where(self._suffices(col("reach"), col("size"))).drop("count")
        )

    def _central_pairs(self, rare_kmers: DataFrame) -> DataFrame:
        """Pair each k-mer's nodes with the one that has the smallest fraction of rarer k-mers."""
        centres = rare_kmers.groupBy("kmer").agg(
            expr("max(struct(reach / size AS share, node, size, reach)) AS other")
        )
        return self._possible_pairs(
            lookup(rare_kmers, centres, "kmer", "node", "inner")
        )

    def _pairs_across_classes(
        self, rare_kmers: DataFrame, clusters: DataFrame
    ) -> DataFrame:
        """Generate candidate pairs of nodes that share a rare k-mer but are in different clusters.

        Every pair has a node outside the k-mer's largest cluster, whose members are never paired
        with each other. If a k-mer has several large clusters, the pairs between them are pruned.
        """
        clustered = self._work.save(rare_kmers.join(clusters, "node"))
        kmer_stats = (
            clustered.groupBy("kmer", "class")
            .count()
            .groupBy("kmer")
            .agg(
                expr("max(struct(count, class)).class AS largest"),
                expr(f"count_if(count > {_LARGE_BUCKET_SIZE}) AS n_crowds"),
                count("*").alias("n"),
            )
            .where("n > 1")
        )
        shared_kmers = self._work.save(
            lookup(clustered, kmer_stats, "kmer", "node", "inner")
        )
        hot_kmers = shared_kmers.where("n_crowds > 1")
        if hot_kmers.isEmpty():
            return self._pairs_of_outsiders(shared_kmers, expr("class = largest"))
        large_clusters = (
            hot_kmers.groupBy("kmer", "class")
            .count()
            .where(f"count > {_LARGE_BUCKET_SIZE}")
        )
        shared_kmers = self._work.save(
            lookup(
                shared_kmers, self._work.save(large_clusters), ["kmer", "class"], "node"
            )
        )
        in_large_cluster = col("count").isNotNull()
        pairs = self._pairs_of_outsiders(
            shared_kmers, in_large_cluster | expr("class = largest")
        )
        return pairs.union(
            self._pairs_across_crowds(shared_kmers.where(in_large_cluster))
        )

    def _pairs_of_outsiders(
        self, shared_kmers: DataFrame, in_major_cluster: Column
    ) -> DataFrame:
        """Pair each k-mer's nodes across clusters, unless both satisfy ``in_major_cluster``."""
        minor_nodes = shared_kmers.where(~in_major_cluster).selectExpr(
            "kmer", "struct(node, size, reach, class) AS other"
        )
        joined = salted_join(shared_kmers, minor_nodes, "kmer", "node")
        return self._possible_pairs(
            joined.where(in_major_cluster | expr("class < other.class"))
        )

    def _pairs_across_crowds(self, large_clusters: DataFrame) -> DataFrame:
        """Generate candidate pairs between large clusters, pruned by the triangle inequality.

        The distance between two texts is at least the difference of their distances to a third.
        Each cluster's members are grouped by their distance (``ring``) to its centre, the node that
        gives the cluster its id. A node from another cluster is compared with that centre, then
        paired only with members at a similar distance.
        """
        save = self._work.save
        join_keys = ["kmer", "centre"]
        centres = large_clusters.selectExpr("kmer", "class AS centre").distinct()
        with_centres = save(
            salted_join(large_clusters, centres, "kmer", "node").where(
                "centre <= class"
            )
        )
        centre_pairs = with_centres.selectExpr("centre AS a", "node AS b").distinct()
        distances = self._measured(centre_pairs, edit_distance, "ring", "bigint")
        with_distances = save(
            with_centres.join(
                distances.toDF("centre", "node", "ring"), ["centre", "node"]
            )
        )

        members = with_distances.where("centre = class")
        probes = with_distances.where("centre < class").selectExpr(
            *join_keys, "struct(node, size, reach, ring) AS other"
        )
        joined = salted_join(
            probes, members.select(*join_keys, "ring").distinct(), join_keys, "other"
        )
        size = col("other.size")
        min_distance = F.abs(col("ring") - col("other.ring"))
        in_range = save(joined.where(self._suffices(size, size + min_distance)))
        return self._possible_pairs(
            salted_join(members, in_range, [*join_keys, "ring"], "node")
        )

    def _possible_pairs(self, candidates: DataFrame) -> DataFrame:
        max_overlap = least("reach", "other.reach")
        size = greatest("size", "other.size")
        pairs = candidates.where(self._suffices(max_overlap, size))
        return pairs.selectExpr("other.node AS a", "node AS b").where("a != b")

    def _suffices(self, overlap: Column, size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap.cast("bigint") * denominator >= size * numerator

    def _merged(self, clusters: DataFrame, links: DataFrame) -> DataFrame:
        """Merge the clusters connected by ``links``."""
        edges = lookup(links, clusters.toDF("a", "class_a"), "a", "b")
        edges = lookup(edges, clusters.toDF("b", "class_b"), "b", "a", profile=links)
        cluster_edges = self._work.save(
            edges.where("class_a != class_b")
            .selectExpr("class_a AS a", "class_b AS b")
            .distinct()
        )
        if cluster_edges.isEmpty():
            return clusters
        components = connected_components(cluster_edges, self._work).toDF(
            "class", "united"
        )
        relabelled = lookup(clusters, components, "class", "node")
        return self._work.save(
            relabelled.selectExpr("node", "nvl(united, class) AS class")
        )
