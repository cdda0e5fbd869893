"""Exact clustering of near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first. The distinct vectors are sorted along their first
principal axis and split into equal-sized tiles, regardless of skew. Each tile is compared with
itself and with the later tiles within the search radius on that axis. A comparison returns link
counts and a spanning forest instead of the pairs, and these are merged incrementally into one row
per vector.

No link is missed. The trade-off is that for vectors spread uniformly in all directions, every tile
is within the search radius of every other, and the cost is quadratic in the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meritline.graph.components import connected_components
from meritline.llm import packets
from meritline.llm.blocks import Columns, map_partitions
from meritline.llm.cosine_tiles import (
    PrincipalAxes,
    directions,
    iter_similarity_panels,
    iter_matrices_by_dimension,
)
from meritline.llm.workspace import working_tables
from meritline.operators.ranking import number_sorted_runs
from meritline.operators.relational import sum_by_key, lookup, union_all
from meritline.session import create_local_dataframe
from meritline.sources.scratch import (
    TemporaryTables,
    materialize,
    materialize_and_measure,
    temporary_tables,
)

# Spark orders NaN above infinity, and array_contains returns null if there is no match and the
# array has a null element.
_HAS_DIRECTION = """
    array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) > 0 OR array_min(embedding) < 0)
    AND array_contains(embedding, float('inf')) IS NOT NULL"""
_CONTENT = (
    "struct(xxhash64(embedding) AS high, xxhash64(size(embedding), embedding) AS low)"
)
# Limits the size of the covariance matrix collected on the driver.
_MAX_ROTATED = 1024
# Limits the number of unmerged link tables on disk.
_PASSES_PER_FOLD = 8


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    tile_bytes: int = 8 * 2**20,
    tiles_per_pass: int = 3,
) -> DataFrame:
    """Link the ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). A tile holds ``tile_bytes`` of doubles and is compared with ``tiles_per_pass`` others at a
    time, which bounds task memory and shuffle files on disk. Neither setting affects the result.

    Vectors that are null, empty or zero, or have a null or non-finite component, have no links.
    Vectors of different dimensions never link, however large the dimensions. Each row counts as a
    separate vector: duplicate rows link to each other, and all rows tied for the smallest id are
    kept. Null ids rank last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    content_hash_expr = f"if({_HAS_DIRECTION}, {_CONTENT}, NULL) AS content"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", content_hash_expr
    )
    valid_rows = rows.filter("content IS NOT NULL")
    result = rows.filter("content IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    spark = vectors.sparkSession
    with working_tables(spark) as temp_tables, temporary_tables(spark) as link_tables:
        distinct_vectors, metrics = materialize_and_measure(
            valid_rows.groupBy("content").agg(
                F.first("embedding").alias("embedding"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("least_id"),
            ),
            temp_tables,
            length="ceil(avg(size(embedding)))",
        )
        if avg_dims := metrics["length"]:
            basis = _fit_principal_axes(distinct_vectors, min(avg_dims, _MAX_ROTATED))
            tiles = _assign_tiles(
                distinct_vectors,
                basis,
                max(tile_bytes // (8 * avg_dims), 1),
                temp_tables,
            )
            links = _merge_pass_results(
                _iter_comparison_passes(tiles, basis, threshold, tiles_per_pass),
                link_tables,
            )
            components = materialize(_assign_components(tiles, links))
            clustered_rows = lookup(
                valid_rows.drop("embedding"), components, ["content"]
            )
            result = result.unionByName(clustered_rows.drop("content"))
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _fit_principal_axes(distinct_vectors: DataFrame, n_dims: int) -> PrincipalAxes:
    """Fit principal axes to the normalized distinct vectors.

    A trailing column of ones makes the moment matrix also hold the column sums and the row count.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            for _, matrix in iter_matrices_by_dimension(batch["embedding"]):
                padded = np.zeros((len(matrix), n_dims + 1))
                padded[:, : matrix.shape[1]] = directions(matrix)[:, : n_dims + 1]
                padded[:, n_dims] = 1
                total += padded.T @ padded
        yield {"cell": np.flatnonzero(total), "moment": total[total != 0]}

    partial_sums = map_partitions(
        distinct_vectors.select("embedding"), compute_moments, "cell int, moment double"
    )
    sums = sum_by_key(partial_sums, ["cell"]).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    moments /= moments[n_dims, n_dims]
    mean = moments[n_dims, :n_dims]
    return PrincipalAxes.of(moments[:n_dims, :n_dims] - np.outer(mean, mean))


def _assign_tiles(
    distinct_vectors: DataFrame,
    basis: PrincipalAxes,
    rows_per_tile: int,
    temp_tables: TemporaryTables,
) -> DataFrame:
    """Sort by the first-axis projection ``place``, then add row number ``node`` and ``tile``."""

    def add_projection(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            projection = np.zeros(len(batch))
            for rows, matrix in iter_matrices_by_dimension(batch["embedding"]):
                # Offset by dimension so vectors of different sizes are outside the search radius.
                projection[rows] = 4 * matrix.shape[1] + basis.coordinates(matrix)[:, 0]
            yield dict(zip(batch.column_names, batch.columns), place=projection)

    schema = StructType([*distinct_vectors.schema, *StructType.fromDDL("place double")])
    sorted_runs = temp_tables(
        map_partitions(distinct_vectors, add_projection, schema)
        .repartitionByRange("place", "content")
        .sortWithinPartitions("place", "content")
        .selectExpr(
            "*",
            "spark_partition_id() AS run",
            "monotonically_increasing_id() AS serial",
        )
    )
    temp_tables.release_all_but(sorted_runs)
    numbered = number_sorted_runs(sorted_runs, [], "node", temp_tables)
    return numbered.selectExpr("*", f"(node - 1) div {rows_per_tile} AS tile")


def _iter_comparison_passes(
    tiles: DataFrame, basis: PrincipalAxes, threshold: float, tiles_per_pass: int
) -> Iterator[DataFrame]:
    """Compare each tile with the later tiles in its search radius, ``tiles_per_pass`` per pass."""
    tile_ranges = (
        tiles.groupBy("tile")
        .agg(F.min("place"), F.max("place"))
        .toArrow()
        .sort_by("tile")
    )
    tile_ids, mins, maxs = (column.to_numpy() for column in tile_ranges.columns)
    # The distance between unit vectors at the threshold, which bounds their distance on any axis.
    radius = math.sqrt(2 - 2 * threshold) + 1e-6
    n_following = np.searchsorted(mins, maxs + radius, side="right") - 1 - tile_ids
    n_preceding = tile_ids - np.searchsorted(maxs + radius, mins)
    neighbor_counts = create_local_dataframe(
        tiles.sparkSession,
        [
            {"tile": t, "ahead": a, "behind": b}
            for t, a, b in zip(tile_ids, n_following, n_preceding)
        ],
        "tile long, ahead long, behind long",
    )
    rows = lookup(
        tiles.select("tile", "node", "copies", "embedding"), neighbor_counts, ["tile"]
    )
    for tile_offsets in batched(
        range(1, max(n_following.max(), 1) + 1), tiles_per_pass
    ):
        with_itself = tile_offsets[0] == 1
        offset_filter = f"gap -> if(gap = 0, {with_itself} OR ahead >= {tile_offsets[0]}, gap <= behind)"
        explode_expr = f"explode(filter(array(0, {', '.join(map(str, tile_offsets))}), {offset_filter})) AS gap"
        replicated_rows = rows.selectExpr("*", explode_expr).selectExpr(
            "tile - gap AS to", "gap = 0 AS at_home", "node", "copies", "embedding"
        )
        compare = partial(_compare_tiles, basis, threshold, with_itself)
        yield packets.receive(
            replicated_rows, compare, "node long, n_links long, root long"
        )


def _compare_tiles(
    basis: PrincipalAxes, threshold: float, with_itself: bool, met: pa.Table
) -> Columns:
    """Return each linked vector's link count and smallest connected node within ``met``."""
    met = met.sort_by("node")
    node, copies, is_local = (
        met[name].to_numpy() for name in ("node", "copies", "at_home")
    )
    n_links = np.zeros(len(met), np.int64)
    root = np.arange(len(met))
    for rows, matrix in iter_matrices_by_dimension(met["embedding"].combine_chunks()):
        n_local = int(is_local[rows].sum())
        right_start = 0 if with_itself else n_local
        for a, b, adjacency in iter_similarity_panels(
            matrix, n_local, right_start, basis, threshold
        ):
            a, b = rows[a], rows[b]
            n_links[a] += np.einsum("ab,b->a", adjacency, copies[b])
            n_links[b] += np.einsum("ab,a->b", adjacency, copies[a])
            _union_panel(root, a, b, adjacency)
    has_links = n_links > 0
    return {
        "node": node[has_links],
        "n_links": n_links[has_links],
        "root": node[root[has_links]],
    }


def _union_panel(
    root: np.ndarray, a: np.ndarray, b: np.ndarray, adjacency: np.ndarray
) -> None:
    """Union all pairs linked in a panel, taking one edge per row and column in each iteration.

    Each iteration merges every tree that still has an edge to another, so few are needed.
    """
    while (cross_edges := adjacency & (root[a, None] != root[b])).any():
        row_mask = cross_edges.any(axis=1)
        column_mask = cross_edges.any(axis=0)
        _union_edges(root, a[row_mask], b[cross_edges.argmax(axis=1)[row_mask]])
        _union_edges(root, a[cross_edges.argmax(axis=0)[column_mask]], b[column_mask])


def _union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges to a union-find forest whose nodes point directly to their tree's smallest node."""
    while (is_cross_edge := root[a] != root[b]).any():
        a = root[a[is_cross_edge]]
        b = root[b[is_cross_edge]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def _merge_pass_results(
    passes: Iterator[DataFrame], temp_tables: TemporaryTables
) -> DataFrame:
    """Return each linked ``node`` with its total ``n_links`` and smallest connected node ``root``.

    Passes are merged incrementally. A node in a dense cluster has rows in every pass, so retaining
    them all would take quadratic space.
    """
    merged = []
    for pass_batch in batched(map(temp_tables, passes), _PASSES_PER_FOLD):
        links = union_all([*merged, *pass_batch])
        edges = links.filter("node <> root").selectExpr("node AS a", "root AS b")
        combined = union_all(
            [links.drop("root"), connected_components(edges, temp_tables)]
        )
        agg_exprs = F.expr("sum(n_links) AS n_links"), F.expr("min(component) AS root")
        merged = [temp_tables(combined.groupBy("node").agg(*agg_exprs))]
        temp_tables.release_all_but(*merged)
    return merged[0]


def _assign_components(tiles: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct ``content`` hash."""
    exact_duplicate_links = tiles.selectExpr(
        "node", "content.*", "least_id", "copies - 1 AS n_links"
    )
    combined = union_all([exact_duplicate_links, links])
    nodes = combined.groupBy("node").agg(
        F.expr("struct(max(high) AS high, max(low) AS low) AS content"),
        F.expr("min(least_id) AS least_id"),
        F.expr("sum(n_links) AS n_links"),
        F.expr("coalesce(min(root), node) AS component"),
    )
    component_ids = nodes.groupBy("component").agg(
        F.expr("min(least_id) AS component_id")
    )
    return lookup(nodes, component_ids, ["component"]).select(
        "content", "n_links", "component_id"
    )
