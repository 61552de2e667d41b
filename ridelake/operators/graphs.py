"""Connected components and shortest paths over an edge list with ``src`` and ``dst`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, xxhash64

from ridelake.operators.skew import JoinSide, prepare_for_skew_join
from ridelake.workspace import LoopState, pin

# Number of iterations chained into one query plan before the state is checkpointed.
STEPS_PER_CHECKPOINT = 6

_WALK_STEPS = 5


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops. Other columns are copied to both."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.filter("src != dst").selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node ID connected to it.

    Uses graph contraction: in each round, every node follows the lowest-hash neighbour for a few
    steps and is merged into the resulting leader. The graph shrinks by a constant factor regardless
    of topology, so even a long chain takes a logarithmic number of rounds.
    """
    contractions: list[DataFrame] = []
    remaining_edges = LoopState(symmetrise_edges(edges.select("src", "dst")).distinct())
    while not contractions or not remaining_edges.rows.isEmpty():
        leaders = pin(_find_leaders(remaining_edges.rows, seed=len(contractions)))
        contractions.append(leaders)
        remaining_edges.advance(
            remaining_edges.rows.join(leaders.toDF("src", "new_src"), "src")
            .join(leaders.toDF("dst", "new_dst"), "dst")
            .selectExpr("new_src AS src", "new_dst AS dst")
            .filter("src != dst")
            .distinct()
        )

    roots = contractions.pop()
    for leaders in reversed(contractions):
        with_roots = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = with_roots.select("node", coalesce("root", "leader").alias("leader"))
    roots = pin(roots)
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return roots.join(prepare_for_skew_join(component_ids), "leader").select(
        "node", "component"
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` to each reachable ``node`` and the fewest ``hops`` at that cost.

    ``edges`` must have a non-negative ``length`` and ``origins`` a ``node`` column. Each step relaxes
    only the edges of nodes that improved in the previous step, and the search ends when none did.
    """
    nodes = edges.select("dst").union(origins.select("node")).distinct()
    # Zero-cost self-loops carry each node's cost forward, so each step reads the state only once.
    self_loops = nodes.selectExpr("dst AS src", "dst", "0 AS length", "0 AS hop")
    adjacency = JoinSide(
        edges.selectExpr("src", "dst", "length", "1 AS hop").union(self_loops)
    )
    join_condition = expr("node = src AND (improved OR hop = 0)")
    best_path = expr(
        "min(struct(cost + length AS cost, hops + hop AS hops, hop = 1 AS improved))"
    )

    reached = LoopState(
        origins.selectExpr("node", "0L AS cost", "0 AS hops", "true AS improved")
    )
    while not reached.rows.filter("improved").isEmpty():
        state = reached.rows
        for _ in range(STEPS_PER_CHECKPOINT):
            candidates = adjacency.joined_to(state, join_condition)
            state = (
                candidates.groupBy("dst")
                .agg(best_path.alias("best"))
                .selectExpr("dst AS node", "best.*")
            )
        reached.advance(state)
    return reached.rows.drop("improved")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` by following lowest-hash neighbours for a fixed number of steps.

    Walks converge to a two-node cycle, so the leader is the smaller of the last two nodes visited.
    """
    min_hash_neighbour = F.min(struct(xxhash64(lit(str(seed)), "dst"), "dst"))["dst"]
    pointers = prepare_for_skew_join(edges.groupBy("src").agg(min_hash_neighbour))
    walks = pointers.toDF("node", "end")
    for _ in range(_WALK_STEPS - 1):
        walks = walks.selectExpr("node", "end AS via").join(
            pointers.toDF("via", "end"), "via"
        )
    return walks.selectExpr("node", "least(via, end) AS leader")
