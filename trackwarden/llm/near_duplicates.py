"""Jaccard similarity self-join of documents over word n-grams, using MinHash LSH banding.

Documents that share a band hash are candidates, and their full n-gram sets determine whether they are linked. A single
bucket may contain a third of the corpus, so candidate pairs are never materialized:

- Documents with identical sets are deduplicated into one node with a copy count.
- Nodes are grouped by pivot, a node chosen by vote in their largest bucket, and compared with the group's centre: the
  pivot's set, or a consensus set for large groups. Nodes close enough to the centre form the core. Jaccard distance is
  a metric, so core nodes are linked without pairwise comparison. Each group thus has a core and a non-core subgroup
  (the `circle` column).
- Boilerplate produces large subgroups of unrelated nodes. Such a node is pruned if so many of its n-grams are absent
  from all of its candidates that it cannot reach the threshold with any of them.
- Each subgroup is partitioned into blocks of bounded size. Two blocks that share a bucket form a tile: one task that
  compares their nodes by matrix multiplication and returns a link count and one edge per node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, first, struct
from xxhash import xxh3_128_digest

from trackwarden.functions.sql import named_exprs, quoted
from trackwarden.llm.batches import make_arrow_udf, apply_text_udf
from trackwarden.llm.minhash import Banding, choose_banding, hash_ngram_sets
from trackwarden.llm.shuffles import (
    VERSION_EXPR,
    salted_join,
    checkpoint_and_cleanup,
    stores_result,
    versioned_texts,
)
from trackwarden.operators.components import connected_components
from trackwarden.operators.selection import top_k_per_group

_MATRIX_CELLS = 2**22
# Nodes sampled to compute a large group's consensus centre. Any centre gives the same links; a good one saves comparisons.
_VOTERS = 9
# Counting the frequencies of a set's n-grams costs about as much as shuffling the set to this many tiles.
_WIDE_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs almost surely. Pairs
    below the threshold are never linked. A block holds about `grams_per_block` n-grams and at most about
    `nodes_per_block` documents, which bounds memory usage per task.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    grams_per_block: int = 2**19
    nodes_per_block: int = 1024

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall, self.max_hashes)


DEFAULT_SIMILARITY = SimilarityConfig()


@stores_result
def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each `doc_id` with its `n_links` to other documents and `class_id`, the lowest id in its connected component.

    Words are compared without normalization. Null texts and texts without words have no links. Rows with a null `doc_id`
    are dropped. Rows sharing a `doc_id` count as one document, represented by the text with the lowest hash. Other
    columns are ignored, and empty input returns no rows.
    """
    candidates = _Candidates(docs, similarity)
    clusters = candidates.classes(
        candidates.consensus_centres(), core_similarity=(1 + similarity.threshold) / 2
    )
    return clusters.drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row for the lowest `doc_id` in each cluster.

    Clusters are the same as in `jaccard_join`. Link counts are not needed here, so all nodes linked to a pivot are
    resolved at once, and a large group of near duplicates takes linear time. Rows with a null `doc_id` are all kept.
    Among rows sharing a `doc_id`, the one whose text was compared is kept, with ties broken by the full row hash.
    """
    columns = [quoted(name) for name in docs.columns]
    duplicate_ids = _find_duplicate_ids(docs, similarity)
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti").select(*columns)
    multi_row_docs = docs.join(
        checkpoint_and_cleanup(duplicate_ids.filter("keeps_one")), "doc_id", "left_semi"
    )
    rows = multi_row_docs.select(
        "doc_id", *named_exprs(version=VERSION_EXPR), struct(*columns).alias("row")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        *named_exprs(row="min_by(row, struct(version, xxhash64(string(row))))")
    )
    return unique_docs.union(deduplicated.select("row.*"))


@stores_result
def _find_duplicate_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `doc_id` that has rows to drop. `keeps_one` is true if it is the lowest id in its cluster."""
    candidates = _Candidates(docs, similarity)
    clusters = candidates.classes(
        candidates.pivot_centres(), core_similarity=similarity.threshold
    )
    return clusters.filter("doc_id != class_id OR n_rows > 1").select(
        "doc_id", *named_exprs(keeps_one="doc_id = class_id")
    )


class _Candidates:
    """LSH candidate index: document nodes, buckets with multiple nodes, and the n-gram sets of the nodes in them."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        weight_expr = f"greatest(n_grams / {similarity.grams_per_block}, 1 / {similarity.nodes_per_block})"
        self._blocks = f"int(least(ceil(sum({weight_expr})), count(*)))"
        texts = versioned_texts(docs)
        signature_fn = partial(
            _compute_signatures, n=similarity.n, banding=similarity.banding
        )
        signature = apply_text_udf(
            signature_fn,
            "fingerprint binary, n_grams bigint, buckets array<bigint>",
            "string(text)",
        )
        signatures = texts.select("doc_id", "version", signature.alias("signature"))
        doc_signatures = signatures.groupBy("doc_id").agg(
            *named_exprs(
                n_rows="count(*)",
                version="min(version)",
                signature="min_by(signature, version)",
            )
        )
        self._documents = checkpoint_and_cleanup(
            doc_signatures.select("doc_id", "n_rows", "version", "signature.*")
        )

        by_fingerprint = self._documents.filter("n_grams > 0").groupBy(
            "fingerprint", "n_grams"
        )
        self._nodes = checkpoint_and_cleanup(
            by_fingerprint.agg(
                *named_exprs(
                    node="min(doc_id)",
                    version="min_by(version, doc_id)",
                    copies="count(*)",
                ),
                first("buckets").alias("buckets"),
            )
        )
        entries = self._nodes.select("node", explode("buckets").alias("bucket"))
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(*named_exprs(size="count(*)", lowest="min(node)"))
            .filter("size > 1")
        )
        self._entries = checkpoint_and_cleanup(
            entries.join(checkpoint_and_cleanup(shared_buckets), "bucket")
        )

        candidates = self._nodes.join(self._pivots(), "node").select(
            "node", "version", "pivot", "copies", "n_grams"
        )
        with_text = candidates.join(
            texts.toDF("node", "version", "text"), ["node", "version"]
        )
        grams = apply_text_udf(
            lambda batch: [s.tobytes() for s in hash_ngram_sets(batch, similarity.n)],
            "binary",
            "string(text)",
        )
        self._sets = checkpoint_and_cleanup(
            with_text.dropDuplicates(["node", "version"])
            .withColumn("grams", grams)
            .drop("text")
        )

    def pivot_centres(self) -> DataFrame:
        """Return the n-gram set of each `pivot` as the `centre` of its group."""
        return self._sets.select(*named_exprs(pivot="node", centre="grams"))

    def consensus_centres(self) -> DataFrame:
        """Like `pivot_centres`, but for multi-block groups use the n-grams found in a majority of sampled nodes.

        Edited copies are twice as far from each other as from their source text, which the majority vote recovers.
        """
        large_groups = (
            self._sets.groupBy("pivot")
            .agg(*named_exprs(blocks=self._blocks))
            .filter("blocks > 1")
        )
        hashed = self._sets.join(checkpoint_and_cleanup(large_groups), "pivot").select(
            "pivot", "node", *named_exprs(draw="xxhash64(node)")
        )
        sample = checkpoint_and_cleanup(
            top_k_per_group(hashed, ["pivot"], ["draw"], _VOTERS)
        )
        sampled_sets = (
            self._sets.join(sample, "node", "left_semi")
            .groupBy("pivot")
            .agg(*named_exprs(sets="collect_list(grams)"))
        )
        consensus = sampled_sets.select(
            "pivot",
            make_arrow_udf(_compute_majority_sets, "binary")("sets").alias("centre"),
        )
        return (
            self.pivot_centres()
            .join(sample, "pivot", "left_anti")
            .union(checkpoint_and_cleanup(consensus))
        )

    def classes(self, centres: DataFrame, core_similarity: float) -> DataFrame:
        """Return each document's cluster id, link count and row count. Link counts are exact if every core is a clique."""
        members = self._without_loners(self._members(centres, core_similarity))
        assignments = members.join(
            checkpoint_and_cleanup(self._circles(members)), ["pivot", "in_core"]
        )
        assignments = checkpoint_and_cleanup(
            assignments.select(
                "*", *named_exprs(circle="struct(pivot, in_core, blocks)")
            )
        )
        core_links = assignments.filter("in_core").select(
            "node", *named_exprs(partner="lowest", links="documents - copies")
        )
        links = checkpoint_and_cleanup(
            core_links.unionByName(self._links_in_tiles(assignments))
        )

        components = connected_components(
            links.select(*named_exprs(a="node", b="partner"))
        )
        linked_nodes = (
            links.groupBy("node")
            .agg(*named_exprs(links="sum(links)"))
            .join(components, "node")
        )
        nodes = self._nodes.join(linked_nodes, "node", "left").select(
            "fingerprint",
            *named_exprs(
                class_id="coalesce(component, node)",
                n_links="coalesce(links, 0) + copies - 1",
            ),
        )
        documents = self._documents.join(
            checkpoint_and_cleanup(nodes.filter("n_links > 0 OR class_id != node")),
            "fingerprint",
            "left",
        )
        cluster_columns = named_exprs(
            class_id="coalesce(class_id, doc_id)", n_links="coalesce(n_links, 0)"
        )
        return documents.select("doc_id", *cluster_columns, "n_rows")

    def _pivots(self) -> DataFrame:
        """Assign pivots: each node votes for the lowest node of its largest bucket, then takes that bucket's top-voted pivot.

        A large cluster has a bucket in every band, each missing some of its nodes. Voting keeps the cluster in one group.
        """
        largest_buckets = self._entries.groupBy("node").agg(
            *named_exprs(largest="min(struct(-size, lowest AS pivot, bucket))")
        )
        node_votes = checkpoint_and_cleanup(
            largest_buckets.select("node", "largest.pivot", "largest.bucket")
        )
        vote_counts = (
            self._entries.join(node_votes.drop("bucket"), "node")
            .groupBy("bucket", "pivot")
            .count()
        )
        bucket_pivots = vote_counts.groupBy("bucket").agg(
            *named_exprs(pivot="min(struct(-count, pivot)).pivot")
        )
        return node_votes.drop("pivot").join(
            checkpoint_and_cleanup(bucket_pivots), "bucket"
        )

    def _members(self, centres: DataFrame, core_similarity: float) -> DataFrame:
        """Return each node with its pivot and whether it is in the core of that group."""
        with_centres = salted_join(self._sets, centres, ["pivot"], spread_by="node")
        in_core = (
            make_arrow_udf(_jaccard_similarities, "double")("grams", "centre")
            >= core_similarity
        )
        return checkpoint_and_cleanup(
            with_centres.select(
                "node", "pivot", "copies", "n_grams", in_core.alias("in_core")
            )
        )

    def _circles(self, members: DataFrame) -> DataFrame:
        agg_exprs = named_exprs(
            blocks=self._blocks, documents="sum(copies)", lowest="min(node)"
        )
        return members.groupBy("pivot", "in_core").agg(*agg_exprs)

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune nodes in large non-core subgroups that cannot reach the similarity threshold.

        A set's similarity to any other is at most the fraction of its n-grams that are not unique to it. Frequencies
        are counted over all nodes that share a bucket with such a subgroup, so no candidate is missed.
        """
        large_subgroups = checkpoint_and_cleanup(
            self._circles(members).filter(f"NOT in_core AND blocks > {_WIDE_BLOCKS}")
        )
        if large_subgroups.isEmpty():
            return members
        nodes_to_check = checkpoint_and_cleanup(
            members.join(large_subgroups, ["pivot", "in_core"], "left_semi")
        )
        buckets = checkpoint_and_cleanup(
            self._entries.join(nodes_to_check, "node", "left_semi")
            .select("bucket")
            .distinct()
        )
        neighbours = checkpoint_and_cleanup(
            self._entries.join(buckets, "bucket", "left_semi").select("node").distinct()
        )
        gram = explode(
            make_arrow_udf(_ngram_sets_to_lists, "array<bigint>")("grams")
        ).alias("gram")
        grams = self._sets.join(neighbours, "node", "left_semi").select("node", gram)
        gram_frequencies = grams.groupBy("gram").agg(
            *named_exprs(node="min(node)", holders="count(*)")
        )
        unique_counts = (
            gram_frequencies.filter("holders = 1")
            .groupBy("node")
            .agg(*named_exprs(alone="count(*)"))
        )
        isolated = nodes_to_check.join(unique_counts, "node").filter(
            expr("(n_grams - alone) / n_grams") < self._similarity.threshold
        )
        return checkpoint_and_cleanup(members.join(isolated, "node", "left_anti"))

    def _links_in_tiles(self, assignments: DataFrame) -> DataFrame:
        """Compare each node's set with the blocks of every subgroup it shares a bucket with, except its own core."""
        entries = checkpoint_and_cleanup(
            self._entries.select("node", "bucket").join(
                assignments.select("node", "circle"), "node"
            )
        )
        bucket_subgroups = checkpoint_and_cleanup(
            entries.groupBy("bucket").agg(*named_exprs(others="collect_set(circle)"))
        )
        comparisons = (
            entries.join(bucket_subgroups, "bucket")
            .groupBy("node", "circle")
            .agg(*named_exprs(others="array_distinct(flatten(collect_list(others)))"))
            .selectExpr(
                "node",
                "circle",
                "explode(filter(others, x -> x != circle OR NOT x.in_core)) AS other",
            )
            .selectExpr("*", "explode(sequence(0, other.blocks - 1)) AS block")
        )
        own_block = "struct(circle, pmod(hash(node), circle.blocks) AS block)"
        other_block = "struct(other AS circle, block)"
        comparisons = comparisons.select(
            "node",
            *named_exprs(
                low=f"least({own_block}, {other_block})",
                high=f"greatest({own_block}, {other_block})",
            ),
            *named_exprs(
                is_low=f"{own_block} <= {other_block}",
                is_high=f"{own_block} >= {other_block}",
            ),
        )
        tiles = comparisons.join(
            self._sets.select("node", "copies", "grams"), "node"
        ).groupBy("low", "high")
        compare = partial(_compare_tile, threshold=self._similarity.threshold)
        return tiles.applyInArrow(
            lambda tile: compare(tile), "node bigint, partner bigint, links bigint"
        )


def _compute_signatures(texts: Sequence[str], n: int, banding: Banding) -> list[tuple]:
    sets = hash_ngram_sets(texts, n)
    buckets = banding.band_hashes(
        [grams if len(grams) else np.zeros(1, np.uint64) for grams in sets]
    ).tolist()
    return [
        (xxh3_128_digest(grams), len(grams), doc_buckets)
        for grams, doc_buckets in zip(sets, buckets, strict=True)
    ]


def _decode_ngram_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(grams.as_buffer(), np.uint64) for grams in column]


def _ngram_sets_to_lists(column: pa.Array) -> pa.Array:
    return pa.array(
        [grams.view(np.int64) for grams in _decode_ngram_sets(column)],
        pa.list_(pa.int64()),
    )


def _compute_majority_sets(sampled_sets: pa.Array) -> pa.Array:
    def compute_majority(sets: Sequence[np.ndarray]) -> bytes:
        grams, counts = np.unique(np.concatenate(sets), return_counts=True)
        return grams[2 * counts > len(sets)].tobytes()

    return pa.array(
        [compute_majority(_decode_ngram_sets(sets.values)) for sets in sampled_sets],
        pa.binary(),
    )


def _jaccard_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    def jaccard(a: np.ndarray, b: np.ndarray) -> float:
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return intersection_size / (len(a) + len(b) - intersection_size)

    return pa.array(
        map(jaccard, _decode_ngram_sets(left), _decode_ngram_sets(right)), pa.float64()
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node with its count of linked documents and the root of its connected component in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = _decode_ngram_sets(tile["grams"])
    low, high = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_low", "is_high")
    )
    sizes = np.array([len(grams) for grams in sets])
    intersections = _intersection_sizes(sets, low, high)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(low, high)] = (
        intersections / (sizes[low, None] + sizes[high] - intersections) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.arange(len(nodes)) == root
        while frontier.any():
            roots[frontier], unvisited[frontier] = nodes[root], False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    link_counts = adjacency @ copies
    return pa.table({"node": nodes, "partner": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by pairs of different sets by multiplying slices of the set/n-gram incidence matrix."""
    grams = np.concatenate(sets)
    order = np.argsort(grams)
    equals_next = np.diff(grams[order]) == 0
    equals_prev = np.append(False, equals_next)
    is_shared = equals_prev | np.append(equals_next, False)
    rows = np.repeat(np.arange(len(sets)), [len(grams) for grams in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    width = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, columns.max(initial=-1) + 1, width):
        cells = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), columns[cells][-1] - start + 1), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
