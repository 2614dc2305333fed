"""Format reply trees as training conversations with a loss mask, using only DataFrame functions.

A messages table has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Every root-to-leaf path is a
branch. Pointer-doubling self-joins compute the depth and score of all branches in O(log depth) iterations, and only
the selected branches are then expanded and joined to their texts. The texts of a typical conversation are shuffled
once. A very long conversation is formatted in segments, so no task has to hold all of its text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import skew_aware_join
from stewardlens.functions.windows import with_row_number
from stewardlens.sources.scratch import materialize, read_union, save

BEGIN = "<s>"
# Opening and closing turn delimiters for each role. Any other role has its name embedded in the opening delimiter.
MARKS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE_MARKS = ("[ROLE]", "[TEXT]", "[/TEXT]")
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 1024

# Lookahead for the rest of a control token, after its opening bracket and any backslashes.
_CONTROL_TAIL = r"(?=\\*+/?(?:s>|(?:SYS|INST|REPLY|ROLE|TEXT)\]))"


def escape(text: Column) -> Column:
    """Insert a backslash after the opening bracket of every control token, including those that look escaped."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TAIL}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TAIL}", "$1")


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to make a null-safe join key."""
    return F.struct("conv_id").alias("tree")


def _split_by_trees(df: DataFrame, trees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows in `trees` and the rest. No shuffle if `trees` is materialized and can be broadcast."""
    return skew_aware_join(df, trees, ["tree"], "left_semi"), skew_aware_join(
        df, trees, ["tree"], "left_anti"
    )


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert a flat log of `conv_id`, integer `turn`, `role` and `text` to messages, each replying to the previous.

    No row is dropped: rows with the same turn are ordered by role and text, and null turns sort last. Consecutive
    turn numbers are used as message ids. Only conversations with gaps, duplicates or nulls are renumbered, using a
    global sort that distributes a long conversation across many tasks.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    turns = turns.select(_conversation_key(), F.col("turn").cast("long"), *content_cols)
    turn_counts = turns.groupBy("tree", "turn").count()
    is_consecutive = F.expr(
        "sum(count) = count(turn) AND try_subtract(max(turn), min(turn)) <=> count(turn) - 1 AS sound"
    )
    irregular_trees = materialize(
        turn_counts.groupBy("tree")
        .agg(is_consecutive)
        .filter("NOT sound")
        .select("tree")
    )
    irregular_turns, regular_turns = _split_by_trees(turns, irregular_trees)
    renumbered = with_row_number(
        irregular_turns, "message_id", "tree", F.asc_nulls_last("turn"), "role", "text"
    )
    return union_by_name(
        regular_turns.withColumn("message_id", F.col("turn")), renumbered
    ).selectExpr(
        "tree.conv_id",
        "message_id",
        "try_subtract(message_id, 1) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _select_message_versions(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Select `tree`, `node` and a `message` struct of `score`, `parent` and the text columns in `content_cols`."""
    ranking_cols = F.expr(
        "coalesce(nanvl(CAST(score AS double), 0D), 0D) AS score"
    ), F.col("parent_id").alias("parent")
    return messages.filter("message_id IS NOT NULL").select(
        _conversation_key(),
        F.col("message_id").alias("node"),
        F.struct(
            *ranking_cols,
            *(F.coalesce(name, F.lit("")).alias(name) for name in content_cols),
        ).alias("message"),
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("tree", "node").agg(
        F.max("message").alias("message"), F.count("*").alias("versions")
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's `depth` and `total` score to its root, and jump tables of its 1st, 2nd, 4th... `ancestor`.

    Each iteration writes only the paths it extended, so a few deep threads do not force a rewrite of all the others.
    """
    parents = nodes.selectExpr("tree", "node AS parent", "node AS ancestor")
    edges = skew_aware_join(
        nodes.select("tree", "node", "parent", "score"),
        parents,
        ["tree", "parent"],
        "left",
    )
    is_pending = "ancestor IS NOT NULL"
    steps = [
        save(
            edges.selectExpr(
                "tree", "node", "ancestor", "1L AS depth", "score AS total"
            ),
            is_pending,
        )
    ]
    jump_tables, prev_count = [], None
    # At least one path reaches its root in every iteration, unless only cycles remain.
    while steps[-1].count not in (0, prev_count):
        prev_count = steps[-1].count
        pending_paths = steps[-1].rows.filter(is_pending)
        jump_tables.append(pending_paths.select("tree", "node", "ancestor"))
        ancestor_paths = union_by_name(
            read_union(steps).filter("ancestor IS NULL"), pending_paths
        )
        ancestor_paths = ancestor_paths.toDF(
            "tree", "ancestor", "further", "more_depth", "more_total"
        )
        extended_paths = skew_aware_join(
            pending_paths, ancestor_paths, ["tree", "ancestor"]
        ).selectExpr(
            "tree",
            "node",
            "further AS ancestor",
            "depth + more_depth AS depth",
            "total + more_total AS total",
        )
        steps.append(save(extended_paths, is_pending))
    return read_union(steps).filter("ancestor IS NULL"), jump_tables


def _select_top_branches(
    nodes: DataFrame, paths: DataFrame, max_branches: int | None
) -> DataFrame:
    """Return the top leaves of each tree, with their rank as `branch`. No single task sorts all of a tree's leaves."""
    parents = nodes.selectExpr("tree", "parent AS node").distinct()
    leaves = paths.join(parents, ["tree", "node"], "left_anti").selectExpr(
        "*", "total / depth AS score"
    )
    sort_order = F.desc("score"), F.desc("depth"), "node"
    if max_branches is None:
        numbered = with_row_number(leaves, "place", "tree", *sort_order)
        offsets = numbered.groupBy("tree").agg(F.min("place").alias("first"))
        ranked = skew_aware_join(numbered, offsets, ["tree"]).withColumn(
            "branch", F.col("place") - F.col("first") + 1
        )
    else:
        # Spark pushes down the rank limit, so each task shuffles only its own top leaves.
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(*sort_order))
        ranked = leaves.withColumn("branch", rank).filter(
            F.col("branch") <= max_branches
        )
    return ranked.selectExpr(
        "tree", "CAST(branch AS int) AS branch", "score", "node", "depth"
    )


def _expand_branch_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to all nodes on its path. Applying the longest jumps first visits each ancestor exactly once."""
    path_nodes = leaves
    for level, jumps in reversed(list(enumerate(jump_tables))):
        stack_expr = (
            f"stack(2, node, depth, ancestor, depth - {1 << level}) AS (node, depth)"
        )
        path_nodes = skew_aware_join(
            path_nodes, jumps, ["tree", "node"], "left"
        ).selectExpr("tree", "branch", "score", stack_expr)
        path_nodes = path_nodes.filter("depth > 0")
    return path_nodes


def _attach_messages(path_nodes: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the top-scoring `message` to each path node in one shuffle by tree, which branch formatting reuses."""
    combined = union_by_name(path_nodes, versions).repartition("tree")
    message = F.max("message").over(Window.partitionBy("tree", "node"))
    return combined.withColumn("message", message).filter("branch IS NOT NULL")


def _role_delimiters(role: Column) -> tuple[Column, Column]:
    role_prefix, role_suffix, closing = map(F.lit, OTHER_ROLE_MARKS)
    opening = F.concat(role_prefix, escape(role), role_suffix)
    for name, (open_token, close_token) in MARKS.items():
        opening = F.when(role == name, open_token).otherwise(opening)
        closing = F.when(role == name, close_token).otherwise(closing)
    return opening, closing


def _render_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    turns = turns.select(
        "tree", "branch", "score", "node", "depth", "message.role", "message.text"
    )
    opening, closing = _role_delimiters(F.col("role"))
    opening = F.concat(F.when(F.col("depth") == 1, BEGIN).otherwise(""), opening)
    turn = F.concat(opening, escape(F.col("text")), closing)
    segment = F.expr(f"(depth - 1) DIV {segment_turns}")
    window = (
        Window.partitionBy("tree", "branch", "segment")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumns({"turn": turn, "segment": segment}).withColumn(
        "length", F.length("turn")
    )
    turns = turns.withColumn("end", F.sum("length").over(window))
    end = F.col("end")
    span = F.struct(
        (end - F.col("length") + F.length(opening)).alias("start"),
        (end - F.length(closing)).alias("end"),
    )
    segments = turns.groupBy("tree", "branch", "segment", "score").agg(
        F.sort_array(F.collect_list(F.struct("depth", "node", "turn"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))).alias(
            "loss_spans"
        ),
    )
    text = F.array_join("turns.turn", "").alias("text")
    message_ids = F.col("turns.node").alias("message_ids")
    return segments.select(
        "tree.conv_id", "branch", "segment", "score", message_ids, text, "loss_spans"
    )


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format the top `max_branches` branches of each conversation as training text, or all branches if None.

    Returns `conv_id`, `branch` (1 is the best), `segment`, the branch's mean `score`, `message_ids`, `text`, and
    `loss_spans`: the end-exclusive code point offsets of the assistant's content in `text`. A branch of up to
    `segment_turns` turns is one row, segment 0. A longer branch is split into several rows, whose texts concatenate
    in segment order. Ties go to the longer branch, then the smaller leaf id.

    A null text or role is treated as empty and a null score as zero. Rows with a null `conv_id` form one conversation.
    A message whose parent is null or missing is a root. Messages with a null id, or in or below a cycle, are excluded.
    Duplicate ids keep the top-scoring row. Other columns are ignored, nothing is truncated, and empty input gives
    empty output.
    """
    nodes = materialize(
        _deduplicate_versions(_select_message_versions(messages)).select(
            "tree", "node", "versions", "message.*"
        )
    )
    paths, jump_tables = _compute_root_paths(nodes)
    path_nodes = materialize(
        _expand_branch_paths(
            _select_top_branches(nodes, paths, max_branches), jump_tables
        )
    )
    tree_sizes = nodes.groupBy("tree").agg(F.sum("versions").alias("rows"))
    large_trees = materialize(
        tree_sizes.filter(F.col("rows") > segment_turns).select("tree")
    )
    large_tree_nodes, small_tree_nodes = _split_by_trees(path_nodes, large_trees)
    large_versions, small_versions = _split_by_trees(
        _select_message_versions(messages, "role", "text"), large_trees
    )
    large_tree_turns = skew_aware_join(
        large_tree_nodes, _deduplicate_versions(large_versions), ["tree", "node"]
    )
    return union_by_name(
        _render_segments(
            _attach_messages(small_tree_nodes, small_versions), segment_turns
        ),
        _render_segments(large_tree_turns, segment_turns),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation or segment back into an array of (`role`, `text`) structs."""
    role_prefix, role_suffix, other_closing = OTHER_ROLE_MARKS
    closing_pattern = "|".join(
        rf"\Q{closing}\E"
        for closing in (other_closing, *(pair[1] for pair in MARKS.values()))
    )

    def parse_turn(turn: Column) -> Column:
        role_and_body = F.substr(turn, F.lit(len(role_prefix) + 1))
        role, body = (
            F.split_part(role_and_body, F.lit(role_suffix), F.lit(part))
            for part in (1, 2)
        )
        for name, (opening, _) in MARKS.items():
            role = F.when(turn.startswith(opening), name).otherwise(role)
            body = F.when(
                turn.startswith(opening), F.substr(turn, F.lit(len(opening) + 1))
            ).otherwise(body)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    turns = F.split(text, rf"^\Q{BEGIN}\E|{closing_pattern}")
    return F.transform(F.array_remove(turns, ""), parse_turn)
