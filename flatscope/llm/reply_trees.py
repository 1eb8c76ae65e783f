"""Extract conversations from reply trees as root-to-leaf paths, ranked by score.

The self-joins carry only ids and scores and use pointer doubling: each join doubles the known path
length, so a thread of a thousand replies takes ten joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.operators.columns import union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.ranking import with_row_number
from flatscope.storage.scratch import materialize

# Conversations with more turns are sorted across balanced range partitions instead of in a single task.
MAX_WINDOW_TURNS = 100_000

# Up to this rank, Spark prunes each tree to its top paths before the shuffle (window group limit).
_MAX_PRUNED_RANK = 1000

_MESSAGE_KEYS = ["tree_id", "message_id"]
_LAST_TURN = (1 << 63) - 1


def thread_messages(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert conversations (conv_id, turn, role, text) to linear reply trees and return (replies, messages).

    Each turn replies to the previous one, and a null turn sorts last. Rows with the same turn form one message,
    and rows with a null ``conv_id`` are dropped.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN))
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), turn.alias("message_id"), "role", "text"
    )
    messages = messages.where(F.col("tree_id").isNotNull())
    ids = messages.select(*_MESSAGE_KEYS)
    large_trees = find_large_trees(ids, MAX_WINDOW_TURNS)
    if large_trees.isEmpty():
        replies = _link_parents_by_tree(ids)
    else:
        ids = lookup_join(ids, large_trees, ["tree_id"], sizes=large_trees)
        is_small = F.isnull("n_rows")
        replies = _link_parents_by_tree(ids.where(is_small)).union(
            _link_parents_by_range(ids.where(~is_small))
        )
    return replies.withColumn("score", F.lit(0.0)), messages


def find_large_trees(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the materialized ``tree_id`` and ``n_rows`` of each tree with more than ``max_rows`` rows."""
    return materialize(
        df.groupBy("tree_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > max_rows)
    )


def select_best_paths(replies: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on the top ``max_branches`` paths of each tree, or on all paths if it is None.

    ``replies`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``; other columns are
    ignored. The result has ``tree_id``, ``branch`` (1-based rank by descending ``branch_score``, then
    leaf id), ``branch_score`` (the path's mean score), ``position`` (0 at the root) and ``message_id``.

    A message whose parent is null, missing or itself is a root. Null and NaN scores are excluded from
    the mean, and a path with no scores ranks last. Rows with a null tree or message id are ignored,
    duplicates keep the minimum parent id and maximum score, and paths that lead into a cycle are dropped.
    """
    nodes = _nodes(replies)
    path_nodes = lookup_join(_ancestors_of_leaves(nodes), nodes, _MESSAGE_KEYS, "inner")
    is_root = F.isnull("parent_id").alias("is_root")
    path_nodes = materialize(
        path_nodes.select(*_MESSAGE_KEYS, "leaf_id", "steps", "score", is_root)
    )
    # Round so that floating-point summation order does not break ties.
    paths = path_nodes.groupBy("tree_id", "leaf_id").agg(
        F.round(F.avg("score"), 9).alias("branch_score"),
        F.max("steps").alias("depth"),
        F.max("is_root").alias("whole"),
    )
    best_paths = _best(paths.where("whole"), max_branches)
    position = (F.col("depth") - F.col("steps")).alias("position")
    selected_nodes = lookup_join(
        path_nodes, best_paths, ["tree_id", "leaf_id"], "inner"
    )
    return materialize(
        selected_nodes.select(
            "tree_id", "branch", "branch_score", position, "message_id"
        )
    )


def _link_parents_by_tree(ids: DataFrame) -> DataFrame:
    """Set ``parent_id`` to the previous message in the tree. Deduplicate by dropping rows equal to their predecessor."""
    previous = F.lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    return ids.select(*_MESSAGE_KEYS, previous.alias("parent_id")).where(
        ~F.col("parent_id").eqNullSafe(F.col("message_id"))
    )


def _link_parents_by_range(ids: DataFrame) -> DataFrame:
    """Link parents like ``_link_parents_by_tree``, without processing a whole tree in a single task."""
    numbered = materialize(
        with_row_number(ids.select(*_MESSAGE_KEYS).distinct(), _MESSAGE_KEYS, "place")
    )
    previous = numbered.select(
        "tree_id",
        (F.col("place") + 1).alias("place"),
        F.col("message_id").alias("parent_id"),
    )
    return numbered.join(previous, ["tree_id", "place"], "left").select(
        *_MESSAGE_KEYS, "parent_id"
    )


def _best(paths: DataFrame, max_branches: int | None) -> DataFrame:
    """Return each tree's top paths with their rank as ``branch``. No single task gets all paths of a wide tree."""
    if max_branches is not None and max_branches <= _MAX_PRUNED_RANK:
        score_window = Window.partitionBy("tree_id").orderBy(
            F.desc_nulls_last("branch_score"), "leaf_id"
        )
        return paths.withColumn("branch", F.row_number().over(score_window)).where(
            F.col("branch") <= max_branches
        )
    sort_keys = {
        "unscored": F.isnull("branch_score"),
        "negated_score": -F.col("branch_score"),
    }
    numbered = materialize(
        with_row_number(
            paths.withColumns(sort_keys), ["tree_id", *sort_keys, "leaf_id"], "place"
        )
    )
    tree_stats = materialize(
        numbered.groupBy("tree_id").agg(
            F.min("place").alias("first"), F.count("*").alias("n_rows")
        )
    )
    branch = (F.col("place") - F.col("first") + 1).cast("int")
    ranked = lookup_join(
        numbered, tree_stats, ["tree_id"], "inner", sizes=tree_stats
    ).withColumn("branch", branch)
    return (
        ranked
        if max_branches is None
        else ranked.where(F.col("branch") <= max_branches)
    )


def _nodes(replies: DataFrame) -> DataFrame:
    """Return one row per message, with ``is_leaf`` and a ``parent_id`` that is null or references another message."""
    parent = F.nullif(F.col("parent_id"), F.col("message_id"))
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    deduped = replies.dropna(subset=_MESSAGE_KEYS).groupBy(*_MESSAGE_KEYS)
    deduped = materialize(
        deduped.agg(F.min(parent).alias("parent_id"), F.max(score).alias("score"))
    )
    valid_parents = deduped.select(
        "tree_id",
        F.col("message_id").alias("parent_id"),
        F.lit(True).alias("has_parent"),
    )
    non_leaves = deduped.select(
        "tree_id", F.col("parent_id").alias("message_id"), F.lit(True).alias("answered")
    )
    flagged = lookup_join(deduped, valid_parents, ["tree_id", "parent_id"]).join(
        non_leaves.distinct(), _MESSAGE_KEYS, "left"
    )
    parent = F.when(F.col("has_parent"), F.col("parent_id")).alias("parent_id")
    return materialize(
        flagged.select(
            *_MESSAGE_KEYS, parent, "score", F.isnull("answered").alias("is_leaf")
        )
    )


def _ancestors_of_leaves(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf_id`` with every ancestor ``message_id`` and its distance in ``steps`` (0 for the leaf itself).

    ``jumps`` maps each message to its ancestor ``stride`` steps up. Joining it to the leaves' known
    ancestors and to itself doubles the reach of both. Rows with no ancestor at that distance drop out,
    so one deep thread does not keep all the others in the remaining joins.
    """

    def build_edges(target_col: str, steps: int) -> DataFrame:
        origin_cols = [
            F.col("message_id").alias("origin_id"),
            F.col("is_leaf").alias("from_leaf"),
        ]
        return nodes.select(
            "tree_id",
            *origin_cols,
            F.col(target_col).alias("message_id"),
            F.lit(steps).alias("steps"),
        )

    max_tree_size = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jumps = build_edges("parent_id", 1).dropna(subset=["message_id"])
    stride = 1
    ancestor_dfs = [jumps.where("from_leaf")]
    frontier = jumps
    while stride < max_tree_size - 1 and not jumps.isEmpty():
        next_hops = jumps.select(
            "tree_id",
            F.col("origin_id").alias("message_id"),
            F.col("message_id").alias("further"),
        )
        joined = materialize(lookup_join(frontier, next_hops, _MESSAGE_KEYS, "inner"))
        extended = joined.withColumns(
            {"message_id": F.col("further"), "steps": F.col("steps") + stride}
        ).drop("further")
        frontier = union_by_name([extended, joined.drop("further").where("from_leaf")])
        stride *= 2
        jumps = extended.where(F.col("steps") == stride)
        ancestor_dfs.append(extended.where("from_leaf"))
    ancestors = union_by_name(
        [build_edges("message_id", 0).where("from_leaf"), *ancestor_dfs]
    )
    return ancestors.select(
        "tree_id", F.col("origin_id").alias("leaf_id"), "message_id", "steps"
    )
