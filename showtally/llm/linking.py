"""Find connected components of similar nodes from candidate buckets, without enumerating all pairs.

Two nodes are linked if they share a bucket and pass verification. A pair that is already connected
cannot change the components, so it is never generated:

1. Each node is verified against one pivot, the most representative node in its buckets. This
   connects a cluster of duplicates with one comparison per member.
2. Buckets whose members are now all connected are resolved; the rest remain open. New pivots are
   sampled as long as the open buckets have many outsiders (members outside the bucket's largest,
   or `major`, component) and the number of outsider pairs keeps halving.
3. Every remaining cross-component pair in a bucket is verified, so no link is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from showtally.llm.documents import map_slices
from showtally.llm.ragged import lengths_to_offsets, segment_ids, run_offsets, take
from showtally.operators.graph import component_roots, resolve_terminal_nodes
from showtally.operators.joins import (
    broadcast_if_small,
    filter_possible_matches,
    aggregate_by_key,
)
from showtally.operators.lineage import measure, materialize_as_parquet
from showtally.sources.tables import create_empty_df

# At or below this many outsider pairs per open bucket member, new pivots are not worth the cost.
_PAIRS_PER_MEMBER_THRESHOLD = 16
_MEMBERS_PER_JOIN = 1024
_CLOSE_HUB_BUCKETS = 4

# Target bytes per tile side. Short texts count as a minimum size, which caps the pairs per tile.
_TILE_SIDE_BYTES = 1 << 20
_MIN_MEMBER_BYTES = 2048
_PAIRS_PER_BATCH = 1 << 19

_GRID_COLUMNS = ["major", "anchor"]
_ENDPOINT_COLUMNS = ["source", "target"]
_PAIR_COLUMNS = [*_ENDPOINT_COLUMNS, "source_root", "target_root"]
_PAIR_SCHEMA = ", ".join(f"{name} long" for name in _PAIR_COLUMNS)

Transform = Callable[[DataFrame], DataFrame]

TextPairPredicate = Callable[[pa.Array, np.ndarray, np.ndarray], Sequence[bool]]
"""Given texts and each pair's left and right index into them, returns which pairs are linked."""


@dataclass(frozen=True)
class _OpenBuckets:
    """Members of multi-component buckets, with each bucket's `size`, `major` and `outsiders`."""

    members: DataFrame
    member_count: int
    outsider_pairs: float


def find_connected_components(
    members: DataFrame,
    verify: Transform,
    verify_open: Transform,
    refine: Transform | None = None,
    first: DataFrame | None = None,
) -> DataFrame:
    """Return `node` and `root` for every non-root node of each connected component.

    `members` is a materialized table of `key`, `node` and the node's `weight`; the highest-weight
    nodes are the initial pivots. `verify` keeps the pairs whose `source` and `target` are linked.
    `verify_open` runs the final step on the members of the open buckets; see
    `find_cross_group_pairs` and `compare_in_tiles`. Before that, `refine` optionally computes finer
    buckets for the unresolved `node`s. `first` optionally limits the initial pivot round to a
    subset of the members.

    If `members` comes from `merge_buckets`, two members are only compared when their `buckets`
    overlap.
    """
    member_cols = ["key", "node", *_merge_origin_columns(members)]
    roots = create_empty_df(members.sparkSession, "node long, root long")
    pivot_candidates = (members if first is None else first).withColumn(
        "root", col("node")
    )
    prev_pair_count = inf
    while True:
        # Edges point to higher-weight components, so they form a forest.
        edges = _to_root_edges(verify(_pivot_pairs(pivot_candidates))).dropDuplicates(
            ["source"]
        )
        roots = _remap_roots(
            roots, resolve_terminal_nodes(edges).select("source", "target")
        )
        open_buckets = _find_open_buckets(members.select(member_cols), roots)
        if refine and open_buckets.member_count:
            open_buckets = _find_open_buckets(
                materialize_as_parquet(refine(open_buckets.members.select("node"))),
                roots,
            )
        if not open_buckets.member_count:
            return roots
        pair_threshold = _PAIRS_PER_MEMBER_THRESHOLD * open_buckets.member_count
        if not pair_threshold < open_buckets.outsider_pairs <= prev_pair_count / 2:
            break
        prev_pair_count = open_buckets.outsider_pairs
        random_weight = xxhash64("root", lit(prev_pair_count))
        members = pivot_candidates = materialize_as_parquet(
            open_buckets.members.withColumn("weight", random_weight)
        )
    edges = _to_root_edges(verify_open(open_buckets.members))
    return _remap_roots(roots, component_roots(edges))


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge overlapping buckets into a members table for `find_connected_components`.

    Each input row holds the `key` and `nodes` of a bucket or a fragment of one.

    Near-duplicates produce hundreds of buckets with mostly the same nodes. Buckets with the same
    `hub`, their most representative node, are merged, and a hub that shares several buckets with a
    higher-weight hub is merged into it. Each member then appears once per merged bucket, with the
    keys of its original `buckets`.
    """
    node = explode("nodes").alias("node")
    entries = buckets.select("key", F.ceil(log2(size("nodes"))).alias("weight"), node)
    # Pack weight and node into one number, since Spark uses a slow sort aggregate for structs.
    weights = entries.groupBy("node").agg(F.sum("weight").alias("weight"))
    weights = weights.withColumn("rank", expr(f"weight * {2**64}BD + node"))
    hub_aggs = max_by("node", "rank").alias("hub"), F.max("weight").alias("weight")
    hubs = aggregate_by_key(
        entries.drop("weight").join(weights, "node"), ["key"], *hub_aggs
    )
    members = materialize_as_parquet(
        buckets.join(hubs, "key")
        .select("hub", "weight", "key", node)
        .repartition("node", "hub")
        .groupBy("node", "hub", "weight")
        .agg(collect_list("key").alias("buckets"))
    )
    close_members = members.where(size("buckets") >= _CLOSE_HUB_BUCKETS).where(
        "node <> hub"
    )
    parent_hub = expr("max(struct(weight, hub)).hub AS later")
    return (
        members.join(
            aggregate_by_key(close_members, ["node"], parent_hub).toDF("hub", "later"),
            "hub",
            "left",
        )
        .groupBy(coalesce("later", "hub").alias("key"), "node")
        .agg(
            expr("max(if(node = hub, weight, -1)) AS weight"),
            flatten(collect_list("buckets")).alias("buckets"),
        )
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def join_endpoints(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair's endpoint attributes from `nodes`, as the structs `left` and `right`."""
    attributes = struct(*(name for name in nodes.columns if name != "node"))
    for endpoint, side in (("source", "left"), ("target", "right")):
        pairs = pairs.join(
            nodes.select(col("node").alias(endpoint), attributes.alias(side)), endpoint
        )
    return pairs


def compare_texts(
    pairs: DataFrame, texts: DataFrame, are_linked: TextPairPredicate
) -> DataFrame:
    """Filter pairs with `are_linked`, looking up each `node`'s `text` in `texts`."""

    def filter_linked(batch: pa.RecordBatch) -> list:
        encoded = pa.concat_arrays([batch["left"], batch["right"]]).dictionary_encode()
        is_linked = are_linked(
            encoded.dictionary, *np.split(encoded.indices.to_numpy(), 2)
        )
        return batch.select(_PAIR_COLUMNS).filter(is_linked).columns

    text_pairs = join_endpoints(pairs.select(_PAIR_COLUMNS), texts).selectExpr(
        *_PAIR_COLUMNS, "left.text AS left", "right.text AS right"
    )
    return map_slices(text_pairs, filter_linked, _PAIR_SCHEMA)


def compare_in_portions(
    pairs: DataFrame, texts: DataFrame, are_linked: TextPairPredicate, room: int
) -> DataFrame:
    """Run `compare_texts` in chunks, shuffling the texts of about `room` pairs at a time."""

    def get_chunk(index: int, num_chunks: int) -> tuple[DataFrame, DataFrame]:
        chunk = pairs.where(pmod(xxhash64("source"), lit(num_chunks)) == index)
        return chunk, chunk.select(explode(array(_ENDPOINT_COLUMNS)).alias("node"))

    pairs, compare = materialize_as_parquet(pairs), partial(
        compare_texts, are_linked=are_linked
    )
    num_chunks = ceil(pairs.count() / room)
    if num_chunks == 1:
        texts = filter_possible_matches(texts, get_chunk(0, 1)[1], ["node"])
    return _compare_in_chunks(compare, get_chunk, num_chunks, texts)


def _compare_in_chunks(
    compare: Callable[[DataFrame, DataFrame], DataFrame],
    get_chunk: Callable[[int, int], tuple[DataFrame, DataFrame]],
    num_chunks: int,
    texts: DataFrame,
) -> DataFrame:
    """Run `compare` on each chunk's rows and the texts of its nodes, and union the results."""

    def compare_chunk(index: int) -> DataFrame:
        chunk, required_nodes = get_chunk(index, num_chunks)
        return materialize_as_parquet(
            compare(chunk, filter_possible_matches(texts, required_nodes, ["node"]))
        )

    if num_chunks <= 1:
        return compare(get_chunk(0, 1)[0], texts)
    return reduce(DataFrame.union, map(compare_chunk, range(num_chunks)))


def find_cross_group_pairs(members: DataFrame, condition: str = "true") -> DataFrame:
    """Return distinct pairs of an outsider (`seeker`) and a bucket member from another component.

    `condition` is an additional SQL predicate on the pair. The join is salted to spread large
    buckets across tasks.
    """
    num_tiles = F.ceil(col("size") / _MEMBERS_PER_JOIN)
    probe = struct("*").alias("seeker")
    tile = _explode_tile_indices(num_tiles).alias("tile")
    return (
        members.withColumn("tile", pmod("node", num_tiles))
        .join(
            members.where("root <> major").select("key", probe, tile), ["key", "tile"]
        )
        .where(f"(root = major OR root < seeker.root) AND {condition}")
        .select("seeker.node", "node", "seeker.root", "root")
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def compare_in_tiles(
    members: DataFrame,
    texts: DataFrame,
    are_linked: TextPairPredicate,
    room: float = inf,
) -> DataFrame:
    """Return the linked subset of `find_cross_group_pairs` without creating rows for other pairs.

    A large component is the `major` of many buckets with mostly the same nodes. These buckets form
    one outsiders-by-members grid, which is partitioned into tiles. A tile is a single row holding
    its nodes' texts and buckets, from which a task generates the pairs, so each pair in a grid is
    compared once. Sparse grids are split first, so that only members of large buckets are
    replicated to many tiles. About `room` texts are shuffled at a time.
    """

    def filter_linked(batch: pa.RecordBatch) -> list:
        nodes = batch["nodes"].flatten()
        matches = [np.zeros((2, 0), np.int64)]
        for endpoints in _iter_pair_batches(batch["nodes"]):
            matches.append(
                endpoints.compress(are_linked(nodes.field("text"), *endpoints), axis=1)
            )
        endpoints = np.hstack(matches)
        return [
            nodes.field(name).take(indices)
            for name in ("node", "root")
            for indices in endpoints
        ]

    def compare(assignments: DataFrame, texts: DataFrame) -> DataFrame:
        nodes = collect_list(struct(*assignments.drop("tile").columns, "text")).alias(
            "nodes"
        )
        tiles = (
            assignments.join(texts, "node")
            .repartition("tile")
            .groupBy("tile")
            .agg(nodes)
        )
        return map_slices(tiles, filter_linked, _PAIR_SCHEMA)

    def get_chunk(index: int, num_chunks: int) -> tuple[DataFrame, DataFrame]:
        grid_nodes = nodes.withColumn(
            "top", pmod(F.hash(*_GRID_COLUMNS).cast("long") + index, lit(num_chunks))
        )
        first_row_nodes = grid_nodes.where("top = 0")
        multi_tile = grid_nodes.join(grid_shapes, _GRID_COLUMNS).where("top < height")
        single_tile = first_row_nodes.join(
            grid_shapes, _GRID_COLUMNS, "left_anti"
        ).selectExpr("*", "1L height", "1L width")
        assignments = _assign_tiles(single_tile.unionByName(multi_tile), num_chunks)
        return assignments, first_row_nodes.select("node").union(
            multi_tile.select("node")
        )

    nodes, grids = _build_grids(members, texts)
    num_replicas = measure(grids, copies=expr("sum(places - nodes)"))["copies"] or 0
    num_chunks = ceil((nodes.count() + num_replicas) / room)
    grid_shapes = broadcast_if_small(grids.select(*_GRID_COLUMNS, "height", "width"))
    return _compare_in_chunks(compare, get_chunk, num_chunks, texts).distinct()


def _build_grids(members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each grid's nodes with their `buckets`, and the grids from `_find_large_grids`."""
    bucket_keys = col("buckets") if _merge_origin_columns(members) else array("key")
    buckets = flatten(collect_list(bucket_keys)).alias("buckets")
    nodes = members.groupBy("major", "node", "root").agg(buckets)
    nodes = materialize_as_parquet(nodes.withColumn("anchor", col("major")))
    grids = _find_large_grids(nodes, texts)
    sparse_grids = grids.where("places > entries").select("major")
    if sparse_grids.isEmpty():
        return nodes, grids
    sparse_grids = broadcast_if_small(sparse_grids)
    subgrid_nodes = materialize_as_parquet(
        _assign_anchors(nodes.join(sparse_grids, "major", "left_semi"))
    )
    return (
        nodes.join(sparse_grids, "major", "left_anti").unionByName(subgrid_nodes),
        grids.where("places <= entries").union(_find_large_grids(subgrid_nodes, texts)),
    )


def _find_large_grids(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the multi-tile grids, with their number of node-to-tile assignments as `places`."""
    is_outsider = col("root") != col("major")
    text_sizes = texts.select("node", octet_length("text").alias("bytes"))
    member_bytes = greatest("bytes", 8 * size("buckets"), lit(_MIN_MEMBER_BYTES))
    grids = aggregate_by_key(
        nodes.join(text_sizes.where(col("bytes") > _MIN_MEMBER_BYTES), "node", "left"),
        _GRID_COLUMNS,
        F.ceil(F.sum(when(is_outsider, member_bytes)) / _TILE_SIDE_BYTES).alias(
            "height"
        ),
        F.ceil(F.sum(member_bytes) / _TILE_SIDE_BYTES).alias("width"),
        count("*").alias("nodes"),
        count_if(is_outsider).alias("outsiders"),
        F.sum(size("buckets")).alias("entries"),
    )
    num_assignments = expr("nodes * height + outsiders * (width - 1)")
    return materialize_as_parquet(
        grids.where("width > 1 AND outsiders > 0").withColumn("places", num_assignments)
    )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Assign each open bucket, unsplit, to the grid of its `anchor`: its lowest-hash outsider.

    Buckets with mostly the same nodes usually share an anchor, so they stay in the same grid.
    """
    entries = nodes.select("major", "node", "root", explode("buckets").alias("bucket"))
    anchors = aggregate_by_key(
        entries,
        ["major", "bucket"],
        expr(
            "min_by(node, xxhash64(major, node)) FILTER (WHERE root <> major) AS anchor"
        ),
        (F.min("root") < F.max("root")).alias("spans"),
    )
    return (
        entries.join(anchors.where("spans"), ["major", "bucket"])
        .groupBy(*_GRID_COLUMNS, "node", "root")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _assign_tiles(nodes: DataFrame, stride: int) -> DataFrame:
    """Replicate each node to the tiles of its grid in which it is compared.

    Every node is on the build side (`sought`) of one column of tiles; an outsider is also on the
    probe side (`seeks`) of one row. Only every `stride`-th row is populated, starting at row `top`.
    """
    is_outsider = col("root") != col("major")
    start_row, height, width = map(col, ("top", "height", "width"))
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    first_cell = row * width
    last_cell = (row + 1) * width - 1
    column_cells = sequence(
        start_row * width + column, height * width - 1, width * stride
    )
    row_and_column_cells = array_union(sequence(first_cell, last_cell), column_cells)
    cells = when(
        is_outsider & (row % stride == start_row), row_and_column_cells
    ).otherwise(column_cells)
    return nodes.withColumn("cell", explode(cells)).select(
        struct(*_GRID_COLUMNS, "cell").alias("tile"),
        "node",
        "root",
        "buckets",
        is_outsider.alias("outsider"),
        (is_outsider & col("cell").between(first_cell, last_cell)).alias("seeks"),
        (col("cell") % width == column).alias("sought"),
    )


def _iter_pair_batches(tiles: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield bounded batches of candidate pairs, as indices into the tiles' flattened nodes.

    Each bucket is a bitmap over a tile's nodes, so a probe node's candidates are the union of its
    buckets' bitmaps.
    """
    nodes = tiles.flatten()
    tile_sizes = tiles.value_lengths().to_numpy()
    root, is_outsider, is_probe, is_build = (
        nodes.field(name).to_numpy(zero_copy_only=False)
        for name in ("root", "outsider", "seeks", "sought")
    )
    tile_starts = np.repeat(lengths_to_offsets(tile_sizes)[:-1], tile_sizes)
    offsets = lengths_to_offsets(nodes.field("buckets").value_lengths().to_numpy())
    node_indices = segment_ids(offsets)
    key_codes = pd.factorize(nodes.field("buckets").flatten().to_numpy())[0]
    bucket_ids = pd.factorize(key_codes * len(nodes) + tile_starts[node_indices])[0]
    word, bit = np.divmod(node_indices - tile_starts[node_indices], 64)
    bitmaps = np.zeros((bucket_ids.max() + 1, word.max() + 1), "<i8")
    np.bitwise_or.at(bitmaps, (bucket_ids, word), is_build[node_indices] << bit)

    probes = np.flatnonzero(is_probe)
    batch_offsets = run_offsets(
        np.cumsum(np.repeat(tile_sizes, tile_sizes)[probes]) // _PAIRS_PER_BATCH
    )
    for start, stop in zip(batch_offsets, batch_offsets[1:]):
        probe_buckets, probe_offsets = take(bucket_ids, offsets, probes[start:stop])
        candidates = np.bitwise_or.reduceat(bitmaps[probe_buckets], probe_offsets[:-1])
        rows, words = np.nonzero(candidates)
        set_bits = np.flatnonzero(
            np.unpackbits(candidates[rows, words].view(np.uint8), bitorder="little")
        )
        left = probes[start + rows[set_bits >> 6]]
        right = tile_starts[left] + (words[set_bits >> 6] << 6 | set_bits & 63)
        yield np.array([left, right])[
            :, ~is_outsider[right] | (root[right] < root[left])
        ]


def _merge_origin_columns(members: DataFrame) -> list[str]:
    """Return `["buckets"]` if `members` has that column from `merge_buckets`, otherwise `[]`."""
    return [name for name in members.columns if name == "buckets"]


def _to_root_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("source_root AS source", "target_root AS target")


def _remap_roots(roots: DataFrame, root_updates: DataFrame) -> DataFrame:
    """Update the node-to-root mapping from (old root, new root) pairs."""
    root_updates = root_updates.toDF("node", "root")
    return materialize_as_parquet(
        root_updates.union(
            with_root(roots.toDF("member", "node"), root_updates).drop("node")
        )
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    pivot_agg = F.max(struct("weight", "root", "node", *_merge_origin_columns(members)))
    pivots = aggregate_by_key(members, ["key"], pivot_agg.alias("pivot"))
    candidates = members.join(pivots, "key").where("root <> pivot.root")
    if _merge_origin_columns(members):
        candidates = candidates.where(
            size(array_intersect("buckets", "pivot.buckets")) > 0
        )
        candidates = candidates.withColumn("pivot", col("pivot").dropFields("buckets"))
    best_pivots = aggregate_by_key(
        candidates, ["node", "root"], F.max("pivot").alias("pivot")
    )
    return best_pivots.select("node", "pivot.node", "root", "pivot.root").toDF(
        *_PAIR_COLUMNS
    )


def _find_open_buckets(members: DataFrame, roots: DataFrame) -> _OpenBuckets:
    members = with_root(members, roots)
    bucket_stats = (
        members.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("size"),
            max_by("root", "count").alias("major"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    bucket_stats = materialize_as_parquet(bucket_stats.where("outsiders > 0"))
    totals = measure(
        bucket_stats, size=F.sum("size"), pairs=F.sum(col("outsiders") ** 2 / 2)
    )
    members = members.join(bucket_stats, "key")
    return _OpenBuckets(members, totals["size"] or 0, totals["pairs"] or 0)


def _explode_tile_indices(num_tiles: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_tiles - 1))
