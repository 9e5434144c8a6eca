"""Near-deduplication by banded MinHash, sequential Bayesian pruning and exact verification.

Each distinct text is a *node*, and nodes whose signatures match on a band share an LSH *bucket*. A bucket's full
set of pairs is never materialized. Instead, its nodes are compared in two passes:

1. Compare every node with one *centre*, the best-connected member of most of its buckets. This connects a
   cluster of near-duplicates of any size with one comparison per member.
2. Compare all pairs in a bucket that the first pass did not connect, so no link is lost.

Both passes split their groups into *tiles* of bounded size, and fetch texts only for pairs that pass pruning.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import add_batch_columns, map_groups, sanitize_text
from fundmix.llm.keepers import MAX_BROADCAST_KEYS, row_key
from fundmix.llm.minhash import (
    ExactPairVerifier,
    Shingles,
    MinHashConfig,
    filter_candidate_pairs,
    first_shared_band,
)
from fundmix.llm.ragged import (
    to_list_array,
    segment_ids,
    concat_ranges,
    slice_by_budget,
    segment_sums,
)
from fundmix.llm.words import raw_bytes
from fundmix.network.components import connected_components
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.storage.scratch import Saved, self_cleaning

# Target load per block, where a text's load is its size in units of ``_LOAD_BYTES``, rounded up. A tile compares two
# blocks. Members are replicated to every tile of their block, so large buckets use larger blocks, up to a cap.
BLOCK_LOAD = 128

_MANY_BLOCKS, _MOST_GROWTH = 16, 8
_LOAD_BYTES = 8 * 2**10
_PAIRS_PER_BATCH = 2**14
_TILE_KEYS = ["bucket", "low_block", "high_block"]


@self_cleaning
def find_near_duplicates(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_load: int = BLOCK_LOAD,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of similar texts.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Returns one row per input row with ``doc_id``,
    ``n_shingles``, ``component_id`` (the cluster's smallest id), ``kept`` and ``row_key``, the join key used by
    :func:`apply_dedup_decisions`. Other input columns are ignored, regardless of name. Texts are never truncated,
    and empty input produces empty output.

    Exactly one row per cluster is kept, even among identical rows: the one with the smallest id, nulls last. Rows
    that only share an id are separate documents. A null, empty or blank text has no shingles and forms its own
    cluster. There are no false positive links; see :class:`MinHashConfig` for the false negative probability.
    """
    sketches = Saved(_compute_sketches(documents, similarity)).rows
    sketch = F.struct("rank", "row_key", "load", "signature")
    # Texts without words never match anything, including identical texts.
    distinct_texts = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sketch).alias("first"))
    )
    nodes = Saved(
        distinct_texts.select(
            "digest", F.col("first.rank.row").alias("node"), "first.*"
        )
    ).rows

    members = Saved(_find_shared_buckets(nodes, similarity)).rows
    candidates = Saved(
        _fetch_candidate_texts(documents, nodes, members, broadcast_keys)
    ).rows
    find_edges = partial(
        _find_similarity_edges,
        candidates=candidates,
        similarity=similarity,
        block_load=block_load,
    )
    centre_edges = find_edges(_group_by_centre(members, candidates))
    labelled = members.join(centre_edges.toDF("centre", "node"), "node", "left")
    remaining_edges = find_edges(
        labelled.select(
            "bucket",
            "band",
            "node",
            "load",
            F.coalesce("centre", "node").alias("label"),
        )
    )

    components = Saved(
        nodes.select("node", "digest", "rank").join(
            connected_components(centre_edges.union(remaining_edges)), "node"
        )
    ).rows
    leaders = components.join(
        prepare_for_skew_join(
            components.groupBy("component").agg(F.min("rank").alias("leader"))
        ),
        "component",
    )
    leader_by_digest = nodes.join(leaders.select("digest", "leader"), "digest", "left")
    leader_by_digest = leader_by_digest.select(
        "digest", F.coalesce("leader", "rank").alias("leader")
    )
    leader = F.coalesce("leader", "rank")
    return sketches.join(
        prepare_for_skew_join(leader_by_digest), "digest", "left"
    ).select(
        "rank.doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        (leader["row"] == F.col("rank.row")).alias("kept"),
        "row_key",
    )


def _compute_sketches(documents: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute each document's MinHash signature and metadata. The lowest ``rank`` in a cluster is the row to keep."""

    def sketch_batch(texts: pa.Array) -> list:
        shingles = Shingles(texts, similarity.shingle_words)
        return [
            np.diff(shingles.sets()[1]),
            list(map(bytes, shingles.signatures(similarity.signature_size))),
        ]

    text = sanitize_text("text")
    sketches = add_batch_columns(
        documents.select("doc_id", "text"),
        text,
        sketch_batch,
        "n_shingles bigint, signature binary",
    )
    rank_fields = F.isnull("doc_id").alias("lacks_id"), F.col("doc_id").alias("doc_id")
    return sketches.select(
        F.struct(*rank_fields, F.monotonically_increasing_id().alias("row")).alias(
            "rank"
        ),
        row_key().alias("row_key"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.ceil(F.octet_length(text) / _LOAD_BYTES).alias("load"),
        "n_shingles",
        "signature",
    )


def _find_shared_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return one row per node and LSH ``bucket``, with the bucket's ``size``, excluding singleton buckets."""
    band_values = F.substring(
        "signature", F.col("band") * similarity.band_size + 1, similarity.band_size
    )
    banded = nodes.select(
        "node",
        "load",
        "signature",
        F.explode(F.lit(list(range(similarity.bands)))).alias("band"),
    )
    members = banded.select(
        F.xxhash64("band", band_values).alias("bucket"), "band", "node", "load"
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return members.join(prepare_for_skew_join(bucket_sizes), "bucket")


def _fetch_candidate_texts(
    documents: DataFrame, nodes: DataFrame, members: DataFrame, broadcast_keys: int
) -> DataFrame:
    """Return the nodes that share a bucket, with their text and ``centrality`` (the sum of their bucket sizes).

    With at most ``broadcast_keys`` candidates, a broadcast semi join filters the scan so no other text is shuffled.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    candidate_nodes = Saved(
        nodes.join(centrality, "node").select(
            "row_key", "node", "centrality", "signature"
        )
    )
    texts = documents.select(
        row_key().alias("row_key"), sanitize_text("text").alias("text")
    )
    if candidate_nodes.count <= broadcast_keys:
        texts = texts.join(
            F.broadcast(candidate_nodes.rows.select("row_key")), "row_key", "semi"
        )
    return candidate_nodes.rows.join(texts.dropDuplicates(["row_key"]), "row_key").drop(
        "row_key"
    )


def _group_by_centre(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group nodes by centre. Non-centre nodes share a label, so each is compared only with its centre."""
    with_centrality = members.join(candidates.select("node", "centrality"), "node")
    centres = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("centre")
    )
    candidate_centres = members.join(prepare_for_skew_join(centres), "bucket").filter(
        "node != centre"
    )
    assignments = candidate_centres.groupBy("node", "load").agg(
        F.mode("centre", deterministic=True).alias("bucket")
    )
    member_and_centre_expr = (
        "stack(2, node, load, -1L, bucket, 1L, bucket) AS (node, load, label)"
    )
    return assignments.selectExpr(
        "bucket", "0 AS band", member_and_centre_expr
    ).distinct()


@self_cleaning
def _find_similarity_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: MinHashConfig,
    block_load: int,
) -> DataFrame:
    """Return enough edges (``src``, ``dst``) to connect all similar nodes that share a bucket but not a ``label``."""
    tiles = _tile_buckets(Saved(members).rows, block_load).join(
        candidates.select("node", "signature"), "node"
    )
    schema = "bucket bigint, low_block bigint, high_block bigint, node bigint, partners array<bigint>"
    candidate_pairs = map_groups(
        tiles,
        _TILE_KEYS,
        ["block", "node"],
        partial(_prune_pairs, similarity),
        schema,
        "signature",
    )
    with_texts = candidate_pairs.join(candidates.select("node", "text"), "node")
    return map_groups(
        with_texts,
        _TILE_KEYS,
        ["node"],
        partial(_verify_pairs, similarity),
        "src bigint, dst bigint",
        "text",
    )


def _tile_buckets(members: DataFrame, block_load: int) -> DataFrame:
    """Hash-partition each bucket into blocks, and replicate each member once per block it must be compared with.

    Members with the bucket's dominant label go in the last blocks, which are not compared with each other. The cost
    is therefore linear in size for a mostly connected bucket, and zero for a fully connected one.
    """
    label_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    dominant_label = F.max(
        F.struct("load", (-F.col("label")).alias("tie"), "label")
    ).alias("main")
    buckets = (
        label_loads.groupBy("bucket")
        .agg(dominant_label, F.sum("load").alias("total"))
        .filter("total > main.load")
    )
    target_load = F.least(
        F.greatest(F.col("total") / _MANY_BLOCKS, F.lit(block_load)),
        F.lit(_MOST_GROWTH * block_load),
    )
    buckets = buckets.select(
        "bucket",
        F.col("main.label").alias("main_label"),
        F.ceil((F.col("total") - F.col("main.load")) / target_load).alias(
            "other_blocks"
        ),
        F.ceil(F.col("main.load") / target_load).alias("main_blocks"),
    )
    is_main = F.col("label") == F.col("main_label")
    node_hash = F.xxhash64("node")
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    replicated = members.join(prepare_for_skew_join(buckets), "bucket").select(
        *("bucket", "band", "node", "label"),
        F.when(is_main, other_blocks + F.pmod(node_hash, main_blocks))
        .otherwise(F.pmod(node_hash, other_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
            )
        ).alias("met"),
    )
    tile_columns = {
        "low_block": F.least("block", "met"),
        "high_block": F.greatest("block", "met"),
    }
    return replicated.withColumns(tile_columns).drop("met")


def _prune_pairs(
    similarity: MinHashConfig, tiles: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return the members of pairs that pass pruning, listing each pair in the ``partners`` of its first member.

    A pair that shares several buckets is kept only in the bucket of its first shared band.
    """
    block, low_block, high_block, band, label, node = (
        tiles[name].to_numpy()
        for name in ("block", "low_block", "high_block", "band", "label", "node")
    )
    signatures = raw_bytes(tiles["signature"])[0].reshape(len(tiles), -1)
    row_indices = np.arange(len(tiles))
    tile_ids = segment_ids(bounds)
    tile_ends = bounds[1:][tile_ids]
    high_starts = (bounds[:-1] + segment_sums(block == low_block, bounds))[tile_ids]
    first_partner = np.select(
        [low_block == high_block, block == low_block],
        [row_indices + 1, high_starts],
        tile_ends,
    )
    counts, pairs = tile_ends - first_partner, []
    for batch in slice_by_budget(counts, _PAIRS_PER_BATCH):
        batch_pairs = np.stack(
            [
                np.repeat(row_indices[batch], counts[batch]),
                concat_ranges(first_partner[batch], counts[batch]),
            ]
        )
        batch_pairs = batch_pairs[:, label[batch_pairs[0]] != label[batch_pairs[1]]]
        batch_pairs = batch_pairs[
            :, filter_candidate_pairs(signatures, *batch_pairs, similarity)
        ]
        pairs.append(
            batch_pairs[
                :,
                first_shared_band(signatures, *batch_pairs, similarity)
                >= band[batch_pairs[0]],
            ]
        )
    left, right = np.hstack(pairs)
    with_partners = tiles.select([*_TILE_KEYS, "node"]).append_column(
        "partners", to_list_array(left, node[right], len(tiles))
    )
    return with_partners.take(np.union1d(left, right))


def _verify_pairs(
    similarity: MinHashConfig, tiles: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return a spanning forest of the candidate pairs that pass the exact similarity check."""
    nodes, first_rows, node_indices = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    verifier = ExactPairVerifier(tiles["text"].take(first_rows), similarity)
    partner_indices = np.searchsorted(nodes, tiles["partners"].flatten().to_numpy())
    partner_lists = np.split(
        partner_indices, np.cumsum(tiles["partners"].value_lengths().to_numpy())[:-1]
    )
    verified = [
        verifier.link(node_index, partners)
        for node_index, partners in zip(node_indices, partner_lists)
    ]
    sources = np.repeat(node_indices, [len(partners) for partners in verified])
    return pa.record_batch(
        {"src": nodes[sources], "dst": nodes[np.concatenate(verified)]}
    )
