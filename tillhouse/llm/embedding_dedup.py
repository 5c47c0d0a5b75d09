"""Group near-duplicate embeddings within each label by cosine similarity.

Identical vectors are first deduplicated and counted. Random hyperplanes then partition each label
into cells small enough for one task, using as many independent layouts as the target recall
requires. Cells that are still oversized are split into tiles. Each tile counts LSH collisions,
verifies the candidate pairs, and returns a neighbour count and one edge per vector instead of the
pairs themselves. A pair is assigned to the first layout in which it shares a cell, so it is counted
only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import configure_workers
from tillhouse.llm.collisions import CollisionSearch, l2_normalize
from tillhouse.llm.union_find import with_component_min, union_find
from tillhouse.llm.workspace import Workspace, fingerprint, with_lookup_columns
from tillhouse.operators.lookup import join_lookup

VECTORS_PER_CELL = 2048
VECTOR_SPACE_KEY = ["label", "dimensions"]
CELL_KEY = [*VECTOR_SPACE_KEY, "layout", "cell"]
VALID_VECTOR_CONDITION = """
    (label IS NOT NULL
     AND forall(embedding, x -> abs(x) < double('inf'))
     AND exists(embedding, x -> x != 0)) IS TRUE
"""


def group_similar_vectors(
    embeddings: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the connected component's lowest ``vec_id``) and ``kept``.

    Two rows match if they have the same ``label`` and their ``embedding`` cosine similarity, in
    double precision, is at least ``min_cosine``. A row never matches if its label is null, or if
    its vector is null, empty, all zeros or has a null or non-finite element. Vectors of different
    dimensions never match. Each row is a separate vector, so duplicate rows match each other. A row
    with a null ID can belong to a component, but never supplies its ID and is never marked as kept.
    The three columns overwrite any with the same names; all other columns pass through.
    """
    vector_hash = fingerprint("label", "embedding").alias("values")
    key = F.struct(F.expr(VALID_VECTOR_CONDITION).alias("comparable"), vector_hash)
    keyed = embeddings.select("vec_id", "label", "embedding", key.alias("key"))
    grouped = keyed.filter("key.comparable").groupBy("key", "label")
    with Workspace(embeddings.sparkSession) as workspace:
        distinct_vectors = workspace.save(
            grouped.agg(F.first("embedding"), F.count("*"), F.min("vec_id"))
            .toDF("key", "label", "embedding", "copies", "first_id")
            .withColumn("dimensions", F.size("embedding"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        tile_results = workspace.save(
            _search_tiles(
                _assign_tiles(workspace, distinct_vectors, search, cell_vectors), search
            )
        )
        roots = union_find(workspace, tile_results.select("node", "leader"))
        components = with_component_min(
            workspace, roots, distinct_vectors.drop("embedding"), "first_id"
        )
        neighbour_counts = tile_results.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        component_lookup = workspace.keep(
            components.join(neighbour_counts, "node", "left").selectExpr(
                "key", "smallest", "copies - 1 + zeroifnull(partners) AS n_links"
            )
        )

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        component_id = F.coalesce(lookup_row["smallest"], "vec_id")
        return {
            "n_links": F.zeroifnull(lookup_row["n_links"]),
            "component_id": component_id,
            "kept": F.coalesce(component_id == F.col("vec_id"), F.lit(False)),
        }

    return with_lookup_columns(embeddings, key, component_lookup, build_columns)


def _assign_tiles(
    workspace: Workspace,
    distinct_vectors: DataFrame,
    search: CollisionSearch,
    cell_vectors: int,
) -> DataFrame:
    """Replicate each vector to its tiles, where a tile is a pair of blocks within one cell."""

    def compute_cell_ids(vectors: pa.Array, n_planes: pa.Array) -> pa.Array:
        group_keys = np.stack(
            [pc.list_value_length(vectors).to_numpy(), n_planes.to_numpy()], axis=1
        )
        cells_by_row = {}
        for group_key in np.unique(group_keys, axis=0):
            rows = np.flatnonzero((group_keys == group_key).all(axis=1))
            cells_by_row.update(
                zip(
                    rows,
                    search.cells(_to_matrix(vectors.take(rows)), int(group_key[1])),
                )
            )
        return pa.array(
            [cells_by_row[row] for row in range(len(vectors))], pa.list_(pa.int64())
        )

    configure_workers(workspace.spark)
    plane_count = F.greatest(F.ceil(F.log2(F.count("*") / cell_vectors)), F.lit(0))
    vector_spaces = workspace.save(
        distinct_vectors.groupBy(*VECTOR_SPACE_KEY).agg(plane_count.alias("cuts"))
    )
    cell_ids = F.arrow_udf(compute_cell_ids, "array<long>")("embedding", "cuts").alias(
        "cells"
    )
    hashed = join_lookup(distinct_vectors, vector_spaces, VECTOR_SPACE_KEY).select(
        *VECTOR_SPACE_KEY, "node", "copies", "embedding", cell_ids
    )
    cell_members = workspace.save(hashed).select(
        "*", F.posexplode("cells").alias("layout", "cell")
    )
    block_counts = cell_members.groupBy(*CELL_KEY).agg(
        F.ceil(F.count("*") / cell_vectors).alias("blocks")
    )
    return (
        join_lookup(
            cell_members,
            workspace.save(block_counts.filter("blocks > 1")),
            CELL_KEY,
            "left",
        )
        .fillna({"blocks": 1})
        .selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )


def _search_tiles(tiles: DataFrame, search: CollisionSearch) -> DataFrame:
    """Search each tile and return one row per matched ``node``.

    ``partners`` is the node's neighbour count and ``leader`` is its component root in that tile.
    """

    def summarise_tile(tile: pa.Table) -> pa.Table:
        src, dst = _find_tile_edges(tile, search)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        neighbour_counts = np.zeros(len(tile), np.int64)
        np.add.at(neighbour_counts, src, copies[dst])
        np.add.at(neighbour_counts, dst, copies[src])
        roots = nodes[_find_component_roots(len(tile), src, dst)]
        summary = pa.table(
            {"node": nodes, "partners": neighbour_counts, "leader": roots}
        )
        return summary.filter(neighbour_counts > 0)

    grouped = tiles.drop("blocks", "other").groupBy(*CELL_KEY, "low", "high")
    return grouped.applyInArrow(summarise_tile, "node long, partners long, leader long")


def _find_tile_edges(
    tile: pa.Table, search: CollisionSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return source and destination row indices of the edges uniquely assigned to this tile."""
    vectors = l2_normalize(_to_matrix(tile["embedding"]))
    blocks = tile["block"].to_numpy()
    low, high, layout = (tile[name][0].as_py() for name in ("low", "high", "layout"))
    queries = np.flatnonzero(blocks == low)
    targets = np.flatnonzero(blocks == high)
    candidates = search.candidates(vectors[queries], vectors[targets])
    if low == high:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    queries = queries[row_mask]
    targets = targets[col_mask]
    adjacency = candidates[row_mask][:, col_mask]
    for cell_ids in _to_matrix(tile["cells"]).T[:layout]:
        adjacency &= cell_ids[queries, None] != cell_ids[targets]
    adjacency &= vectors[queries] @ vectors[targets].T >= search.min_cosine
    src, dst = np.nonzero(adjacency)
    return queries.astype(np.int32)[src], targets.astype(np.int32)[dst]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    parent = np.arange(n_nodes, dtype=np.int32)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
