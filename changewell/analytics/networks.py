"""Graph analyses of revision history, page moves, shared editors and editors' page-to-page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import (
    PAGE_KEY,
    has_editor,
    has_type,
    is_human,
    is_page_change,
)
from changewell.functions.json_values import EVENT, parse_json_strictly
from changewell.layouts import EVENT_KEY
from changewell.operators.graph import connected_components, find_roots, page_rank
from changewell.operators.ordered import ROW_POSITION, OrderedRows
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed, materialize_to_parquet


def find_revision_roots(changes: DataFrame) -> DataFrame:
    """Find each revision's root (its oldest reachable stored ancestor) and its depth from that root.

    A revision's parent is the lowest earlier revision ID that its rows reference and that is itself stored.
    This is almost always the page's previous revision, so one sort collapses histories of any length into runs.
    Only the few edges between runs then need a graph traversal.
    """
    revision = EVENT["revision"]
    parent_refs = checkpointed(
        parse_json_strictly(changes, "raw_json")
        .withColumns(
            {
                "id": revision["new"].integer(),
                "old": revision["old"].integer(),
                "page": F.hash("title"),
            }
        )
        .filter(F.col("id").isNotNull())
        .select(
            "wiki",
            "page",
            "id",
            F.when(F.col("old") < F.col("id"), F.col("old")).alias("old"),
        )
        .distinct()
    )
    revisions = checkpointed(_group_revisions_into_runs(parent_refs))
    edge = F.struct(
        F.struct("wiki", "run").alias("parent"),
        (F.col("depth_in_run") + 1).alias("steps"),
    )
    run_starts = revisions.filter("depth_in_run = 0")
    unresolved_refs = checkpointed(
        salted_join(parent_refs.dropna(), run_starts, ["wiki", "id"], "left_semi")
    )
    edges = (
        salted_join(
            unresolved_refs, revisions.withColumnRenamed("id", "old"), ["wiki", "old"]
        )
        .groupBy(F.struct("wiki", F.col("id").alias("run")).alias("node"))
        .agg(F.min_by(edge, "old").alias("link"))
        .select("node", "link.*")
    )
    run_roots = find_roots(materialize_to_parquet(edges)).select(
        "node.*", F.col("root.run").alias("root"), "steps"
    )
    return revisions.join(run_roots, ["wiki", "run"], "left").select(
        "wiki",
        F.col("id").alias("revision_id"),
        F.coalesce("root", "run").alias("root_revision"),
        (F.col("depth_in_run") + F.zeroifnull("steps")).alias("chain_depth"),
    )


def _group_revisions_into_runs(parent_refs: DataFrame) -> DataFrame:
    """Return one row per revision with its ``run`` (the run's first revision ID) and ``depth_in_run``.

    Within a run, each revision's parent is the preceding revision. Partitioning by page only co-locates related
    revisions, and a run may end anywhere, so wrong titles and slice boundaries do not affect the final result.
    """
    revisions = parent_refs.groupBy("wiki", "id").agg(
        F.min("page").alias("page"), F.min("old").alias("old")
    )
    history = OrderedRows.of(revisions, ["page", "wiki"], ["id"])
    is_run_start = ~F.coalesce(
        F.lag("id").over(history.slice_window) == F.col("old"), F.lit(False)
    )
    latest_start = F.last("start", ignorenulls=True).over(history.slice_window)
    return (
        history.with_slice_columns(
            {"start": F.when(is_run_start, F.struct("id", ROW_POSITION))}
        )
        .with_slice_columns({"start": latest_start})
        .with_column("depth_in_run", F.col(ROW_POSITION) - F.col("start")[ROW_POSITION])
        .rows.select("wiki", "id", F.col("start.id").alias("run"), "depth_in_run")
    )


def resolve_final_titles(changes: DataFrame) -> DataFrame:
    """Resolve each page move to the page's final title, with the number of moves taken to reach it."""
    moves = checkpointed(
        parse_json_strictly(
            changes.filter(has_type("log") & F.col("title").isNotNull()), "raw_json"
        )
        .filter(EVENT["log_type"].text() == "move")
        .select(
            *EVENT_KEY, "title", EVENT["log_params"]["target"].text().alias("target")
        )
        .filter(F.col("target").isNotNull())
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Emit a row for each move's target and source title. Scanning a title in reverse time order links each inbound
    # move to the next outbound move. Inbound rows sort first, so a move to the same title is not its own successor.
    endpoints = F.array(
        F.struct(F.col("target").alias("title"), F.lit(False).alias("departs")),
        F.struct("title", F.lit(True).alias("departs")),
    )
    reverse_order = [F.desc("timestamp_event"), F.desc("source_event_id"), "departs"]
    successors = (
        OrderedRows.of(
            moves.select(*EVENT_KEY, "node", F.inline(endpoints)),
            PAGE_KEY,
            reverse_order,
        )
        .with_last_known("parent", F.when(F.col("departs"), F.col("node")))
        .rows.filter("NOT departs AND parent IS NOT NULL")
        .select("node", "parent", F.lit(1).alias("steps"))
    )
    last_moves = moves.select(
        F.col("node").alias("root"), F.col("target").alias("last_target")
    )
    chained_moves = salted_join(
        find_roots(materialize_to_parquet(successors)), last_moves, ["root"]
    )
    return moves.join(chained_moves, "node", "left").select(
        *EVENT_KEY,
        "title",
        F.coalesce("last_target", "target").alias("final_title"),
        (F.zeroifnull("steps") + 1).alias("moves"),
    )


def find_page_communities(changes: DataFrame) -> DataFrame:
    """Find each wiki's connected components of pages that share human editors, labelled by their smallest title.

    Each editor's pages are linked only to their smallest title, which gives the same components as linking all pairs.
    """
    account_key = ["wiki", "user_name"]
    editor_pages = checkpointed(
        _filter_human_page_changes(changes).select(*account_key, "title").distinct()
    )
    first_titles = editor_pages.groupBy(account_key).agg(
        F.min("title").alias("first_title")
    )
    edges = salted_join(editor_pages, first_titles, account_key).select(
        F.struct("wiki", F.col("first_title").alias("title")).alias("a"),
        F.struct(*PAGE_KEY).alias("b"),
    )
    components = connected_components(edges).select(
        "node.*", F.col("component.title").alias("component_title")
    )
    singletons = editor_pages.select(*PAGE_KEY, F.col("title").alias("component_title"))
    min_title = F.min("component_title").alias("component_title")
    pages = checkpointed(
        components.unionByName(singletons).groupBy(*PAGE_KEY).agg(min_title)
    )
    sizes = pages.groupBy("wiki", "component_title").agg(
        F.count("*").alias("component_pages")
    )
    return salted_join(pages, sizes, ["wiki", "component_title"]).select(
        *PAGE_KEY, "component_title", "component_pages"
    )


def compute_pagerank(
    changes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over human editors' transitions between consecutively edited pages, across wikis."""
    edits = _filter_human_page_changes(changes).select("user_name", *EVENT_KEY, "title")
    pages = checkpointed(
        edits.select(*PAGE_KEY)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    edits_with_node_ids = salted_join(edits, pages, PAGE_KEY).drop("title")
    edges = checkpointed(
        OrderedRows.of(
            edits_with_node_ids,
            ["user_name"],
            ["timestamp_event", "wiki", "source_event_id"],
        )
        .with_previous("source", F.col("node"))
        .rows.filter("source != node")
        .groupBy("source", F.col("node").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return pages.join(page_rank(pages, edges, iterations, damping), "node").select(
        *PAGE_KEY, "score"
    )


def _filter_human_page_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(is_page_change() & is_human() & has_editor())
