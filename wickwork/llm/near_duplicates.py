"""Group near-duplicate documents using LSH banding over SetSketch registers.

1. Documents with identical shingle sets become one *node*, identified by their minimum ``doc_id``.
2. Nodes whose sketches match on a whole band of registers share a *bucket*.
3. Each bucket member is compared only with the bucket's *leader* (its minimum node): first by the
   joint likelihood of their sketches, then on their full sets. Matching pairs are the edges from
   which connected components are computed.
4. A bucket whose members are now all in one component is resolved. The rest are compared exactly,
   in bounded-size tiles that emit only the edges that merge components. Members with too many
   unique shingles are pruned first, and a bucket's largest component is not compared with itself.

As a result, even very large buckets are never capped or expanded into a list of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from wickwork.llm.frames import (
    document_key,
    select_id_and_text,
    in_blocks,
    deduplicate_documents,
    text_hash,
)
from wickwork.llm.set_sketch import JointLikelihood, sketch
from wickwork.llm.shingles import ShingleSets
from wickwork.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    replies,
    tally,
    totals_in_key_order,
)
from wickwork.operators.components import find_connected_components
from wickwork.session import truncate_lineage, prepare_join_side

_EDGE_SCHEMA = "node BIGINT, leader BIGINT"
_BLOCK_BYTES = 4 << 20
# Longer documents take multiple slots in a cell, which also bounds the amount of text per tile.
_SHINGLES_PER_SLOT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        n_bands, band_registers: A pair with similarity ``s`` shares no bucket with probability
            ``(1 - s ** band_registers) ** n_bands``, by default one in eight million at 0.8.
        cell_members: Approximate number of bucket members per cell (one side of a tile).
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 40
    band_registers: int = 5
    cell_members: int = 512

    def links(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given overlap and sizes meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.min_percent * (left_size + right_size - overlap)
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and the document with that id is kept.

    Null and blank texts have no shingles and match nothing, and long texts are never truncated.
    Duplicate rows get identical results. Texts that share an id may inherit each other's matches,
    and a row with a null id is only grouped with texts that have an identical shingle set. Other
    columns are ignored, and empty input returns an empty result.
    """
    return _assign_components(docs, config).drop("digest", "text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows of ``docs`` that ``find_near_duplicate_groups`` keeps, one per group.

    Rows with the same id and shingles are deduplicated. Texts with different shingles that share a
    kept id, or have a null id, are all retained.
    """
    kept = _assign_components(docs, config).filter("kept")
    representatives = kept.groupBy("digest", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    keys = representatives.select(
        document_key(F.col("doc_id"), F.col("text_hash")).alias("key")
    )
    return deduplicate_documents(docs).join(keys, "key", "left_semi").select("row.*")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_id_and_text(docs)
    sketches = truncate_lineage(_compute_sketches(texts, config))
    nodes = truncate_lineage(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("node"))
    )
    members = truncate_lineage(_bucket_members(nodes, config))
    member_ids = prepare_join_side(
        members.select(F.col("node").alias("doc_id")).distinct()
    )
    texts = truncate_lineage(texts.join(member_ids, "doc_id", "left_semi").distinct())

    candidates = members.filter("node != leader").select("node", "leader").distinct()
    edges = _verify_pairs(
        _filter_candidate_pairs(candidates, nodes, config), texts, config
    )
    roots = find_connected_components(edges)
    merged_roots = find_connected_components(
        _find_remaining_edges(members, roots, texts, config)
    )

    labelled = _relabel_nodes(
        _relabel_nodes(nodes.select("digest", "node"), roots), merged_roots
    )
    return sketches.join(labelled, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(node, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
        *("digest", "text_hash"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_registers = config.n_bands * config.band_registers

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            registers = sketch(sets.hashes, sets.offsets, n_registers).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets.each()
                    ],
                    "registers": pack_arrays(
                        registers, n_registers * np.arange(len(batch) + 1)
                    ),
                }
            )

    schema = "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, registers BINARY"
    return texts.withColumn("text_hash", text_hash()).mapInArrow(sketch_batches, schema)


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of buckets with at least two nodes, with the minimum as ``leader``."""
    band_bytes = 2 * config.band_registers
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("registers", 1 + band * band_bytes, band_bytes)
        )
        for band in range(config.n_bands)
    ]
    banded = nodes.select(
        "node", "n_shingles", F.explode(F.array(*buckets)).alias("bucket")
    )
    sizes = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return banded.join(truncate_lineage(sizes.filter("size > 1")), "bucket")


def _join_pair_attributes(pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join both endpoints' attributes. Leaders can be skewed, and Spark can split the last join."""
    leader_attrs = node_attrs.toDF(
        "leader", *(f"leader_{name}" for name in node_attrs.columns[1:])
    )
    return pairs.join(node_attrs, "node").join(leader_attrs, "leader")


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "registers"):
            likelihood = JointLikelihood(
                unpack_arrays(batch["registers"], np.uint16)[0].reshape(len(batch), -1),
                unpack_arrays(batch["leader_registers"], np.uint16)[0].reshape(
                    len(batch), -1
                ),
                batch["n_shingles"].to_numpy(),
                batch["leader_n_shingles"].to_numpy(),
            )
            is_candidate = likelihood.may_reach(config.min_percent / 100)
            yield batch.select(["node", "leader"]).filter(is_candidate)

    pair_sketches = _join_pair_attributes(
        pairs, nodes.select("node", "n_shingles", "registers")
    )
    return pair_sketches.mapInArrow(filter_batches, _EDGE_SCHEMA)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            encoded = pc.dictionary_encode(
                pa.concat_arrays([batch["text"], batch["leader_text"]])
            )
            sets = ShingleSets.of(encoded.dictionary, config.shingle_words)
            shingles, (left, right) = sets.each(), encoded.indices.to_numpy().reshape(
                2, -1
            )
            overlaps = [
                len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                for i, j in zip(left, right, strict=True)
            ]
            is_match = config.links(
                np.array(overlaps), sets.sizes[left], sets.sizes[right]
            )
            yield batch.select(["node", "leader"]).filter(is_match)

    return _join_pair_attributes(pairs, texts.toDF("node", "text")).mapInArrow(
        verify, _EDGE_SCHEMA
    )


def _relabel_nodes(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``node`` with its component root, if it has one."""
    joined = df.join(roots, "node", "left")
    return joined.withColumn("node", F.coalesce("root", "node")).drop("root")


def _find_remaining_edges(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between the components of bucket members not yet compared with each other."""
    non_leaders = truncate_lineage(
        members.filter("size > 2 AND node != leader")
        .join(roots, "node", "left")
        .selectExpr(
            "bucket",
            "node AS doc_id",
            "n_shingles",
            "coalesce(root, node) AS component",
        )
    )
    bucket_flags = non_leaders.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    unresolved = truncate_lineage(
        non_leaders.join(
            prepare_join_side(bucket_flags.filter("mixed")), "bucket", "left_semi"
        )
    )
    texts = truncate_lineage(texts.join(unresolved, "doc_id", "left_semi"))
    candidates = truncate_lineage(
        unresolved.join(
            _filter_by_shared_shingles(texts, config), "doc_id", "left_semi"
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    tiles = _assign_tiles(candidates, config.cell_members).join(texts, "doc_id")
    return tiles.groupBy("bucket", "low_cell", "high_cell").applyInArrow(
        find_tile_edges, _EDGE_SCHEMA
    )


def _filter_by_shared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ids of texts with enough non-unique shingles to possibly match another text.

    This prunes the many documents that share only boilerplate before the tiled comparison.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, n_blocks = in_blocks(texts, n_bytes, _BLOCK_BYTES)

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes = ShingleSets.of(block["text"], config.shingle_words).hashes
        return tally(
            block["block"][0].as_py(), *np.unique(hashes, return_counts=True), n_blocks
        )

    def filter_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        sets = ShingleSets.of(block["text"], config.shingle_words)
        is_shared = (
            totals_in_key_order(counts)[np.unique(sets.hashes, return_inverse=True)[1]]
            > 1
        )
        n_shared = np.diff(lengths_to_offsets(is_shared)[sets.offsets])
        return block.select(["doc_id"]).filter(
            config.links(n_shared, sets.sizes, n_shared)
        )

    by_block = blocks.groupBy("block")
    counts = replies(by_block.applyInArrow(count_shingles, PARTIAL_COUNTS_SCHEMA))
    return by_block.cogroup(counts.groupBy("block")).applyInArrow(
        filter_block, "doc_id BIGINT"
    )


def _assign_tiles(members: DataFrame, cell_members: int) -> DataFrame:
    """Hash-partition each bucket into cells and replicate members to every tile of their cell.

    A tile is a pair of cells. The bucket's largest component (``main``) gets dedicated cells, which
    are numbered after the ``n_stray`` cells of the remaining members and paired only with those.
    """

    def count_cells(n_slots: Column) -> Column:
        return F.ceil(n_slots / cell_members)

    slots = F.col("places")
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20, 0)")).alias("roster"),
    )
    layouts = (
        component_stats.groupBy("bucket")
        .agg(
            F.max_by("component", slots).alias("main"),
            count_cells(F.max(slots)).alias("n_main"),
            count_cells(F.sum(slots) - F.max(slots)).alias("n_stray"),
            F.sum("roster").alias("roster"),
        )
        .filter("n_stray > 0")
        .dropDuplicates(["roster"])
    )
    hash_expr = "xxhash64(doc_id, bucket)"
    return (
        members.join(prepare_join_side(layouts), "bucket")
        .selectExpr(
            *("bucket", "doc_id", "component"),
            f"IF(component = main, n_stray + pmod({hash_expr}, n_main), pmod({hash_expr}, n_stray)) AS cell",
            "IF(component = main, n_stray, n_stray + n_main) AS n_partners",
        )
        .withColumn("partner", F.expr("explode(sequence(0, n_partners - 1))"))
        .filter("partner != cell")
        .selectExpr(
            *("bucket", "doc_id", "component"),
            "least(cell, partner) AS low_cell",
            "greatest(cell, partner) AS high_cell",
        )
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return edges from each component to the minimum component id reachable within the tile."""
    sets = ShingleSets.of(tile["text"], config.shingle_words)
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    adjacency = config.links(sets.overlaps(), sets.sizes[:, None], sets.sizes)
    left, right = (component_indices[endpoints] for endpoints in np.nonzero(adjacency))
    parents = np.arange(len(components))
    while (parents[left] != parents[right]).any():
        np.minimum.at(parents, parents[left], parents[right])
        parents = parents[parents]
    edges = pa.table({"node": components, "leader": components[parents]})
    return edges.filter(components != components[parents])
