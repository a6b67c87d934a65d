"""Select conversations from reply trees, where a message may have several replies. Uses only built-in Spark functions.

Each self-join doubles the distance to the known ancestor (pointer jumping), so depth ``d`` takes ``log2(d)`` joins to
aggregate all root-to-leaf paths, and as many to expand the selected ones into messages. No row ever holds a whole path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import store
from riskloom.sources.scratch import materialize, materialize_with_metrics

CONV_ID = "conv_id"
NODE_KEY = [CONV_ID, "node"]
PATH_COLUMNS = [CONV_ID, "branch", "branch_score", "length"]

# Messages are numbered in segments spanning this many turn numbers, so one conversation can be spread across tasks.
TURNS_PER_SEGMENT = 1024


def turns_as_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to linear reply trees, where each row replies to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and then text.
    """
    segment = F.expr(f"coalesce(bigint(turn) DIV {TURNS_PER_SEGMENT}, {2**63 - 1})")
    key = [CONV_ID, "stretch"]
    turns = turns.filter(F.col(CONV_ID).isNotNull()).select(
        CONV_ID, "turn", "role", "text", segment.alias("stretch")
    )
    segment_offset = F.sum("count").over(
        Window.partitionBy(CONV_ID).orderBy("stretch")
    ) - F.col("count")
    offsets = turns.groupBy(key).count().select(*key, segment_offset.alias("before"))
    segment_window = Window.partitionBy(key).orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    message_id = F.col("before") + F.row_number().over(segment_window)
    numbered = turns.join(offsets.hint("merge"), key).select(
        CONV_ID, "role", "text", message_id.alias("message_id")
    )
    return store(numbered).selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
    )


def best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``max_branches`` root-to-leaf paths, or on all paths if ``None``.

    Reads only ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Returns the path's
    ``conv_id``, ``branch`` (1 is the best), ``branch_score`` and ``length``, and the message's zero-based ``depth``,
    ``message_id``, ``role`` and ``text``.

    A path's score is the mean of its message scores, treating null and NaN as 0. Ties go to the longer path, then to the
    smaller leaf id. A message with a null or missing parent is a root. Messages with a null ``conv_id`` or
    ``message_id``, or with a cycle among their ancestors, are excluded. Rows with the same ids are deduplicated by
    keeping the maximum of ``(parent_id, score, role, text)``.

    ``messages`` is scanned twice: once for the parent links and again, after path selection, for the texts.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    link = F.struct(F.col("parent_id").alias("up"), score.alias("total"))
    content = F.struct("link", "role", "text")
    projected = messages.select(
        CONV_ID, F.col("message_id").alias("node"), link.alias("link"), "role", "text"
    )
    per_node = projected.dropna(subset=NODE_KEY).groupBy(NODE_KEY)
    nodes = store(per_node.agg(F.max("link").alias("link")).select(*NODE_KEY, "link.*"))
    texts = per_node.agg(F.max(content).alias("content")).select(
        *NODE_KEY, "content.role", "content.text"
    )

    ancestor_tables, totals = _build_ancestor_tables(
        nodes.select(*NODE_KEY, "up", F.lit(1).alias("length"), "total")
    )
    # Force a sort-merge join: links compress so well that Spark would try to broadcast even a large table of them.
    parents = nodes.select(CONV_ID, F.col("up").alias("node")).distinct().hint("merge")
    leaves = totals.join(parents, NODE_KEY, "left_anti").withColumn(
        "branch_score", F.col("total") / F.col("length")
    )
    rank_window = Window.partitionBy(CONV_ID).orderBy(
        F.desc("branch_score"), F.desc("length"), "node"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(rank_window))
    paths = ranked.selectExpr(*PATH_COLUMNS, "node", "length - 1 AS depth")
    paths = materialize(
        paths if max_branches is None else paths.filter(F.col("branch") <= max_branches)
    )
    for level in reversed(range(len(ancestor_tables))):
        paths = _with_ancestors(paths, ancestor_tables[level], 2**level)
    return paths.join(texts.hint("merge"), NODE_KEY).selectExpr(
        *PATH_COLUMNS, "depth", "node AS message_id", "role", "text"
    )


def _build_ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return per-level tables of ancestors ``2 ** level`` steps ``up``, and each node's path ``length`` and ``total``."""
    ancestor_tables = []
    n_unresolved = nodes.filter("up IS NOT NULL").count()
    while n_unresolved:
        unresolved = nodes.filter("up IS NOT NULL")
        ancestor_tables.append(unresolved.select(*NODE_KEY, "up"))
        ancestors = nodes.toDF(CONV_ID, "up", "beyond", "more_length", "more_total")
        doubled = unresolved.join(
            ancestors.hint("merge"), [CONV_ID, "up"], "left"
        ).selectExpr(
            *NODE_KEY,
            "beyond",
            "length + coalesce(more_length, 0)",
            "total + coalesce(more_total, 0)",
        )
        nodes, metrics = materialize_with_metrics(
            nodes.filter("up IS NULL").union(doubled), climbing=F.count("up")
        )
        if metrics.climbing == n_unresolved:
            break
        n_unresolved = metrics.climbing
    return ancestor_tables, nodes.filter("up IS NULL")


def _with_ancestors(paths: DataFrame, ancestors: DataFrame, distance: int) -> DataFrame:
    """Extend each path with the ancestors ``distance`` steps above the messages already on it."""
    node_and_ancestor = (
        f"array(struct(node, depth), struct(up AS node, depth - {distance} AS depth))"
    )
    joined = paths.join(ancestors.hint("merge"), NODE_KEY, "left")
    return joined.selectExpr(*PATH_COLUMNS, f"inline({node_and_ancestor})").filter(
        "depth >= 0"
    )
