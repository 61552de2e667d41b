"""Connected components within groups, without enumerating all pairs or collecting a whole group.

A large group is split into blocks, and a few *anchors* are replicated to every block. Members connected
to the group's main anchor within their block are transitively connected, so they need no more comparisons.
Only the unmatched members (``outsiders``) are then compared against every block. The cost for a group of
near duplicates is therefore linear in its size, and no link that would merge two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ridelake.llm.batches import map_rows
from ridelake.operators.skew import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    join_with_salting,
    get_row_limit,
    get_shuffle_partitions,
)
from ridelake.workspace import Scratch

# Takes a member's index within its block and candidate indices; returns the candidates that match.
Test = Callable[[int, np.ndarray], np.ndarray]
TestFactory = Callable[[Sequence], Test]
# Takes the members and unmatched nodes of some groups; returns links and the nodes still to be compared.
Shortcut = Callable[[DataFrame, DataFrame, Scratch], tuple[DataFrame, DataFrame]]

_WHOLE_GROUP_BLOCK = -1
_NUM_ANCHORS = 12
_MIN_BLOCK_ROWS = 64
_MAX_BLOCK_ROWS = 1024
_BLOCK_BYTES = 2 << 20


def find_spanning_links(
    members: DataFrame,
    make_test: TestFactory,
    scratch: Scratch,
    shortcut: Shortcut | None = None,
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as all matching pairs in each group.

    ``members`` has ``group``, ``node``, the ``content`` to compare, and the group's row count (``size``)
    and total content size (``bytes``). ``make_test`` receives the contents of one block. A block holds at
    most an average partition's worth of members, and a few megabytes unless single members exceed that.

    Comparing unmatched nodes costs O(unmatched count * group size), so groups with more than two full
    blocks of unmatched nodes are passed through ``shortcut`` first.
    """
    members = scratch.pin(members.select("group", "size", "bytes", "node", "content"))
    rows_per_partition = members.count() // get_shuffle_partitions(members)
    limit_by_rows = min(
        max(rows_per_partition, _MIN_BLOCK_ROWS), get_max_block_rows(members)
    )
    limit_by_bytes = greatest(floor(_BLOCK_BYTES * col("size") / col("bytes")), lit(2))
    block_rows = least(limit_by_bytes, lit(limit_by_rows))

    n_blocks = ceil(col("size") / block_rows)
    sample_hash = pmod(xxhash64("group", "node"), col("size"))
    is_anchor = (n_blocks > 1) & (sample_hash < least(block_rows, lit(_NUM_ANCHORS)))
    block_id = when(n_blocks > 1, _assign_block(n_blocks)).otherwise(_WHOLE_GROUP_BLOCK)
    target_blocks = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(block_id)
    )
    block_members = members.select(
        "group",
        explode(target_blocks).alias("block"),
        is_anchor.alias("leads"),
        "node",
        "content",
    )
    block_components = scratch.pin(
        _map_blocks(
            block_members,
            partial(_link_block, make_test),
            "group long, node long, root long, outside boolean",
        )
    )
    links = block_components.selectExpr("node AS a", "root AS b")
    if block_components.filter("outside").isEmpty():
        return links
    unmatched = scratch.pin(
        block_components.filter("outside").select("group", "node").distinct()
    )
    skewed_groups = (
        unmatched.groupBy("group")
        .count()
        .filter(col("count") > 2 * get_max_block_rows(members))
    )
    if shortcut and not skewed_groups.isEmpty():
        skewed_groups = broadcast_if_small(scratch.pin(skewed_groups))
        shortcut_links, pending_nodes = shortcut(
            *(df.join(skewed_groups, "group", "semi") for df in (members, unmatched)),
            scratch,
        )
        links = links.unionByName(shortcut_links)
        unmatched = unmatched.join(skewed_groups, "group", "anti").unionByName(
            pending_nodes
        )
    tiles = _build_unmatched_tiles(members, unmatched, block_rows, scratch)
    return links.unionByName(
        _map_blocks(tiles, partial(_link_tile, make_test), "a long, b long")
    )


def get_max_block_rows(df: DataFrame) -> int:
    """Return the target maximum number of rows per block for the session of ``df``."""
    return min(_MAX_BLOCK_ROWS, get_row_limit(df, MAX_GROUP_ROWS))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _build_unmatched_tiles(
    members: DataFrame, outsiders: DataFrame, block_rows: Column, scratch: Scratch
) -> DataFrame:
    """Build a grid per group, with blocks of unmatched nodes as rows and blocks of all members as columns."""
    unmatched_counts = outsiders.groupBy("group").agg(count("*").alias("outsiders"))
    group_stats = scratch.pin(
        unmatched_counts.join(members.select("group", "size").distinct(), "group")
    )
    group_members = join_with_salting(
        members.drop("size"), group_stats, ["group"], "size", "node"
    )
    height = ceil(col("outsiders") / block_rows)
    width = ceil(col("size") / block_rows)
    row_tiles = sequence(
        _assign_block(height) * width, (_assign_block(height) + 1) * width - 1
    )
    column_tiles = sequence(_assign_block(width), height * width - 1, width)
    tiles_by_side = create_map(
        lit(True), when(col("outside"), row_tiles), lit(False), column_tiles
    )
    return (
        group_members.join(
            outsiders.withColumn("outside", lit(True)), ["group", "node"], "left"
        )
        .select(
            "group", "node", "content", explode(tiles_by_side).alias("leads", "blocks")
        )
        .select("group", explode("blocks").alias("block"), "leads", "node", "content")
    )


def _map_blocks(
    block_members: DataFrame, link_fn: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Call ``link_fn`` with each block's group, block id, number of ``leads`` rows, nodes and contents."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block_key, block in groupby(rows, itemgetter(0, 1)):
            _, _, lead_flags, nodes, contents = zip(*block)
            yield from link_fn(*block_key, sum(lead_flags), nodes, contents)

    sorted_members = block_members.repartition(
        get_shuffle_partitions(block_members), "group", "block"
    ).sortWithinPartitions("group", "block", desc("leads"), "node", "content")
    return map_rows(sorted_members, process_partition, schema)


def _link_block(
    make_test: TestFactory,
    group: int,
    block: int,
    anchors: int,
    nodes: Sequence[int],
    contents: Sequence,
) -> Iterator[tuple]:
    match_fn = make_test(contents)
    roots = _find_component_roots(match_fn, len(nodes), len(nodes), 0)
    # The main anchor depends only on the anchors, so all blocks of the group choose the same one.
    main_root = (
        roots[
            np.bincount(_find_component_roots(match_fn, anchors, anchors, 0)).argmax()
        ]
        if anchors
        else None
    )
    for node, root, min_node in zip(
        nodes, roots, _get_component_min_nodes(nodes, roots)
    ):
        is_unmatched = block != _WHOLE_GROUP_BLOCK and root != main_root
        if is_unmatched or node != min_node:
            yield group, node, min_node, is_unmatched


def _link_tile(
    make_test: TestFactory,
    _group: int,
    _tile: int,
    outsiders: int,
    nodes: Sequence[int],
    contents: Sequence,
) -> Iterator[tuple]:
    roots = _find_component_roots(make_test(contents), len(nodes), outsiders, outsiders)
    return (
        (node, min_node)
        for node, min_node in zip(nodes, _get_component_min_nodes(nodes, roots))
        if node != min_node
    )


def _find_component_roots(
    match_fn: Test, n_rows: int, n_sources: int, first_target: int
) -> list[int]:
    """Return each row's component root, comparing sources only with later targets in other components."""
    roots = np.arange(n_rows)
    for source in range(min(n_sources, n_rows - 1)):
        start = max(source + 1, first_target)
        candidates = start + np.flatnonzero(roots[start:] != roots[source])
        if len(candidates):
            merge_mask = np.zeros(n_rows, bool)
            merge_mask[roots[match_fn(source, candidates)]] = True
            roots[merge_mask[roots]] = roots[source]
    return roots.tolist()


def _get_component_min_nodes(nodes: Sequence[int], roots: list[int]) -> list[int]:
    min_node_by_root = dict(sorted(zip(roots, nodes), reverse=True))
    return [min_node_by_root[root] for root in roots]
