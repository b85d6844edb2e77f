"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are represented by their smallest ``doc_id``.
2. The representatives' PartEnum signatures are counted across the corpus. Each representative keeps
   enough of its rarest signatures to guarantee that no similar pair is missed.
3. Signatures that first occur in the same document form a *cell*. A shingle set is shuffled once to
   each cell in which it shares a signature, regardless of how many it shares there.
4. Intersection sizes are computed exactly within *tiles* of bounded size. A small cell is a single
   tile, while a large cell is split across many.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from duebook.llm.arrays import Groups, lengths_to_offsets, run_starts
from duebook.llm.blocks import FINGERPRINT_DTYPE, Block, Blocks, build_records
from duebook.llm.partenum import Sets, Signatures, build_shingle_sets
from duebook.llm.tasks import BATCH_BYTES, NULL_ID_SENTINEL, Columns, map_groups
from duebook.operators.components import (
    connected_components,
    local_connected_components,
)
from duebook.operators.groups import with_group_aggregates
from duebook.operators.lookup import Lookup, attach
from duebook.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Fixed overhead counted per set on top of its shingles. It bounds the number of sets in a tile.
_SET_BYTES = 2048
_MATRIX_CELLS = 4 << 20

# A text's representative id, and whether the requesting block is the one that emits its signatures.
_REPRESENTATIVE_DTYPE = np.dtype([("doc_id", "<i8"), ("here", "?")])
_SIGNATURE_COUNT_DTYPE = np.dtype([("code", "<u4"), ("row", "<u2"), ("count", "<u2")])
_CELL_ASSIGNMENT_DTYPE = np.dtype([("count", "<u4"), ("cell", "<i8")])
_SHINGLE_SET_SCHEMA = "doc_id long, representative long, n_shingles long, cells array<long>, shingles array<long>"


class JaccardJoin:
    """Finds the pairs of rows in ``docs`` with a Jaccard similarity of at least ``threshold``.

    Shingles are sequences of ``width`` words, identified by 64-bit hashes; see ``build_shingle_sets``
    for short texts. Texts are never truncated. Null texts, texts without words and rows with a null
    ``doc_id`` match nothing. Rows that share a ``doc_id`` each get an output row, and their matches
    are combined.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        block_bytes: int = BATCH_BYTES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._chunk_bytes = block_bytes // 2
        blocks = Blocks(docs.select("doc_id", "text"), block_bytes)
        settings = width, self._threshold
        representatives = blocks.ask(
            _emit_text_fingerprints,
            FINGERPRINT_DTYPE,
            _select_representatives,
            _REPRESENTATIVE_DTYPE,
        )
        cell_assignments = blocks.ask(
            partial(_emit_signature_counts, *settings),
            _SIGNATURE_COUNT_DTYPE,
            _aggregate_signature_counts,
            _CELL_ASSIGNMENT_DTYPE,
            representatives,
        )
        self._sets = materialize(
            blocks.apply(
                partial(_route_to_cells, *settings),
                _SHINGLE_SET_SCHEMA,
                representatives,
                cell_assignments,
            )
        )

        estimated_bytes = (8 * col("n_shingles") + _SET_BYTES).alias("weight")
        members = self._sets.select(
            "doc_id", "shingles", estimated_bytes, explode("cells").alias("cell")
        )
        chunk_counts = members.groupBy("cell").agg(
            self._chunks(F.sum("weight")).alias("chunks")
        )
        self._large = materialize(chunk_counts.where("chunks > 2"))
        members = attach(members, Lookup(self._large, "cell"), spread_by=["doc_id"])
        self._members = members.fillna(1, "chunks")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``representative`` of its text."""
        return self._sets.select("doc_id", "n_shingles", "representative")

    def pairs(self) -> DataFrame:
        """Return every similar pair of representatives, ``a`` < ``b``, with its ``similarity``."""
        n_chunks = col("chunks")
        tiles = _tiles_for_chunk(_assign_chunk(n_chunks), n_chunks)
        return (
            self._links(self._members, tiles, spanning=False).where("a < b").distinct()
        )

    def components(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the connected component's smallest ``doc_id``.

        The pairs of a large component are never enumerated. Each tile emits only enough edges to
        connect its sets, and the first pass compares each chunk of a large cell only with the next.
        That is enough to connect a cluster of near-duplicates; the second pass compares only the
        sets outside that cluster with the whole cell.
        """
        chunk = _assign_chunk(col("chunks"))
        ring_tiles = array_distinct(array(chunk, (chunk + 1) % col("chunks")))
        components = connected_components(
            self._links(self._members, ring_tiles).select("a", "b")
        )
        if not self._large.where("chunks > 3").isEmpty():
            components = connected_components(
                self._outside_links(components).union(components)
            )
        labelled_nodes = with_group_aggregates(
            components, "component", "node", component_id=(F.min, "node")
        )
        component_ids = materialize(
            labelled_nodes.selectExpr("node AS representative", "component_id")
        )
        salt_columns = ["doc_id", spark_partition_id()]
        joined = attach(
            self.membership(),
            Lookup(component_ids, "representative"),
            spread_by=salt_columns,
        )
        component_id = coalesce("component_id", "representative").alias("component_id")
        return joined.select("doc_id", "n_shingles", component_id, "representative")

    def _outside_links(self, components: DataFrame) -> DataFrame:
        """Return the edges in large cells that are not within the cell's current largest component."""
        component_lookup = Lookup(components.toDF("doc_id", "group"), "doc_id")
        members = attach(
            self._members.where("chunks > 3"), component_lookup, spread_by=["cell"]
        )
        members = members.withColumn("group", coalesce("group", "doc_id"))
        component_sizes = members.groupBy("cell", "group").agg(
            F.sum("weight").alias("weight")
        )
        cell_stats = component_sizes.groupBy("cell").agg(
            max_by("group", "weight").alias("largest"),
            self._chunks(F.max("weight")).alias("inner"),
            self._chunks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        n_inner_chunks = col("inner")
        n_outer_chunks = col("outer")
        unresolved_cells = Lookup(
            materialize(cell_stats.where(n_outer_chunks > 0)), "cell", mandatory=True
        )
        inner_tiles = _tiles_for_chunk(
            n_outer_chunks + _assign_chunk(n_inner_chunks), n_outer_chunks
        )
        outer_tiles = _tiles_for_chunk(
            _assign_chunk(n_outer_chunks), n_outer_chunks + n_inner_chunks
        )
        tiles = when(col("group") == col("largest"), inner_tiles).otherwise(outer_tiles)
        members = attach(members, unresolved_cells, spread_by=["doc_id"])
        return self._links(members, tiles).select("a", "b")

    def _chunks(self, estimated_bytes: Column) -> Column:
        return ceil(estimated_bytes / self._chunk_bytes)

    def _links(
        self, members: DataFrame, tiles: Column, spanning: bool = True
    ) -> DataFrame:
        tile_members = members.select(
            "doc_id", "shingles", "cell", explode(tiles).alias("tile")
        )
        tile_members = tile_members.select(
            "doc_id", "shingles", xxhash64("cell", "tile").alias("tile")
        )
        verify_pairs = partial(_verify_candidate_pairs, self._threshold, spanning)
        return map_groups(
            tile_members, "tile", verify_pairs, "a long, b long, similarity double"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest ``doc_id`` in each connected component."""
    components = JaccardJoin(docs, width, threshold).components()
    duplicate_ids = (
        components.where("doc_id > component_id").select("doc_id").distinct()
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(docs["*"])


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id", "cell"), n_chunks)


def _tiles_for_chunk(chunk: Column, n_chunks: Column) -> Column:
    """Return the tiles that pair ``chunk`` with each of the first ``n_chunks`` chunks."""
    other_chunks = sequence(lit(0), n_chunks - 1)
    return transform(other_chunks, lambda other: array_sort(array(chunk, other)))


def _group_exact_duplicates(block: Block) -> Groups:
    data = block.texts.lower().data
    spans = pairwise(block.texts.offsets.tolist())
    digests = b"".join(xxhash.xxh3_128_digest(data[start:end]) for start, end in spans)
    hashes, checksums = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    return Groups(block.address(hashes), checksums)


def _emit_text_fingerprints(block: Block) -> tuple[np.ndarray, Columns]:
    groups = _group_exact_duplicates(block)
    return groups.keys[0], {
        "check": groups.keys[1],
        "doc_id": groups.reduce(np.minimum, block.doc_ids),
    }


def _select_representatives(claims: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Select the smallest ``doc_id`` for each text fingerprint in ``claims``.

    A duplicated row may appear in several blocks; only the first of them emits its signatures.
    """
    groups = Groups(claims["code"], claims["check"])
    doc_ids = groups.spread(groups.reduce(np.minimum, claims["doc_id"]))
    candidate_blocks = np.where(
        claims["doc_id"] == doc_ids, blocks, np.iinfo(blocks.dtype).max
    )
    is_owner_block = blocks == groups.spread(
        groups.reduce(np.minimum, candidate_blocks)
    )
    return build_records(_REPRESENTATIVE_DTYPE, doc_id=doc_ids, here=is_owner_block)


class _BlockSignatures:
    """A block's shingle sets, and the signatures of its representative rows.

    ``firsts`` holds the representative of each distinct text in the block.
    """

    def __init__(
        self, width: int, threshold: Fraction, block: Block, firsts: np.ndarray
    ):
        self.sets = build_shingle_sets(block.texts, width)
        text_groups = _group_exact_duplicates(block)
        row_representatives = text_groups.spread(firsts)
        self.representatives = np.where(
            self.sets.sizes, row_representatives["doc_id"], block.doc_ids
        )
        row_indices = np.arange(len(block.doc_ids))
        is_first_in_block = (
            text_groups.spread(text_groups.reduce(np.minimum, row_indices))
            == row_indices
        )
        is_representative = (
            is_first_in_block
            & row_representatives["here"]
            & (block.doc_ids != NULL_ID_SENTINEL)
        )
        self.signatures = Signatures(self.sets.only(is_representative), threshold)
        self.same = Groups(block.address(self.signatures.hashes))


def _emit_signature_counts(
    width: int, threshold: Fraction, block: Block, firsts: np.ndarray
) -> tuple[np.ndarray, Columns]:
    block_signatures = _BlockSignatures(width, threshold, block, firsts)
    return block_signatures.same.keys[0], {
        "row": block_signatures.same.reduce(
            np.minimum, block_signatures.signatures.rows
        ).astype(np.uint16),
        "count": np.minimum(block_signatures.same.sizes, (1 << 16) - 1),
    }


def _aggregate_signature_counts(holders: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    groups = Groups(holders["code"])
    counts = np.minimum(
        groups.reduce(np.add, holders["count"].astype(np.int64)), (1 << 32) - 1
    )
    first_occurrences = groups.reduce(
        np.minimum, (blocks.astype(np.int64) << 16) | holders["row"]
    )
    return build_records(
        _CELL_ASSIGNMENT_DTYPE,
        count=groups.spread(counts),
        cell=groups.spread(first_occurrences * (counts > 1)),
    )


def _route_to_cells(
    width: int,
    threshold: Fraction,
    block: Block,
    firsts: np.ndarray,
    census: np.ndarray,
) -> Columns:
    """Return each row with its assigned cells, including its shingles only if it has a cell.

    ``census`` holds the corpus-wide count and the cell of each distinct signature in the block.
    """
    block_signatures = _BlockSignatures(width, threshold, block, firsts)
    groups = block_signatures.same
    signatures = block_signatures.signatures
    frequency_ranks = np.empty(len(census), np.int64)
    frequency_ranks[np.argsort(census["count"], kind="stable")] = np.arange(len(census))
    probe_mask = signatures.needed(groups.spread(frequency_ranks)) & groups.spread(
        census["count"] > 1
    )
    row_indices, cells = Groups(
        signatures.rows[probe_mask], groups.spread(census["cell"])[probe_mask]
    ).keys
    cell_counts = np.bincount(row_indices, minlength=len(block.doc_ids))
    routed_sets = block_signatures.sets.only(cell_counts > 0)
    is_null_id = block.doc_ids == NULL_ID_SENTINEL
    return {
        "doc_id": pa.array(block.doc_ids, mask=is_null_id),
        "representative": pa.array(block_signatures.representatives, mask=is_null_id),
        "n_shingles": block_signatures.sets.sizes,
        "cells": pa.ListArray.from_arrays(lengths_to_offsets(cell_counts), cells),
        "shingles": pa.ListArray.from_arrays(
            lengths_to_offsets(routed_sets.sizes), routed_sets.features.view(np.int64)
        ),
    }


def _verify_candidate_pairs(
    threshold: Fraction, spanning: bool, tiles: pa.Table
) -> Columns:
    """Return the pairs within each tile whose similarity is at least ``threshold``.

    If ``spanning``, return only an edge from each set to the first set in its connected component.
    """
    shingles = tiles["shingles"].combine_chunks()
    doc_ids = tiles["doc_id"].to_numpy()
    features = shingles.flatten().to_numpy()
    sizes = shingles.value_lengths().to_numpy()
    offsets, edges = lengths_to_offsets(sizes), []
    for start, end in pairwise([*run_starts(tiles["tile"].to_numpy()), len(tiles)]):
        sets = Sets(
            features[offsets[start] : offsets[end]], sizes[start:end].astype(np.int64)
        )
        intersection_sizes = _compute_intersection_sizes(sets)
        union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
        is_similar = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        a, b = np.nonzero(np.triu(is_similar, 1))
        if spanning:
            a = local_connected_components(end - start, a, b)
            b = np.arange(end - start)
        edges.append(
            (
                doc_ids[start + a],
                doc_ids[start + b],
                intersection_sizes[a, b] / union_sizes[a, b],
            )
        )
    a, b, similarity = map(np.concatenate, zip(*edges))
    return {"a": np.minimum(a, b), "b": np.maximum(a, b), "similarity": similarity}


def _compute_intersection_sizes(sets: Sets) -> np.ndarray:
    """Return a matrix with the pairwise intersection sizes above its diagonal.

    Rare features are counted pair by pair, and frequent features by matrix multiplication.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.features, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), sets.sizes)[order]
    features = sets.features[order]
    frequencies = np.diff(run_starts(features), append=len(features))
    is_frequent = frequencies > max(n_sets // 64, 1)
    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)

    is_rare = np.repeat(~is_frequent & (frequencies > 1), frequencies)
    rare_set_ids = set_ids[is_rare]
    rare_features = features[is_rare]
    for lag in range(1, frequencies[~is_frequent].max(initial=1)):
        is_same_feature = rare_features[lag:] == rare_features[:-lag]
        np.add.at(
            intersection_sizes.ravel(),
            rare_set_ids[:-lag][is_same_feature] * n_sets
            + rare_set_ids[lag:][is_same_feature],
            1,
        )

    frequent_set_ids = set_ids[np.repeat(is_frequent, frequencies)]
    counts = frequencies[is_frequent]
    offsets = lengths_to_offsets(counts)
    batch_size = _MATRIX_CELLS // n_sets
    for start in range(0, len(counts), batch_size):
        batch_counts = counts[start : start + batch_size]
        incidence_matrix = np.zeros((n_sets, len(batch_counts)), np.float32)
        row_indices = frequent_set_ids[
            offsets[start] : offsets[start + len(batch_counts)]
        ]
        incidence_matrix[
            row_indices, np.repeat(np.arange(len(batch_counts)), batch_counts)
        ] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int32)
    return intersection_sizes
