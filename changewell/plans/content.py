"""Analyses of pages, revision histories and edit comments."""

from pyspark.sql import DataFrame, SparkSession

from changewell.analytics import comments, moderation, networks, pages
from changewell.sources import data_folder


def page_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size change of each page."""
    return pages.growth(data_folder.changes(spark, data_dir))


def top_edited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages per wiki by human edits."""
    return pages.get_most_edited_pages(data_folder.changes(spark, data_dir))


def page_edit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between edits for each page."""
    return pages.get_edit_frequency(data_folder.changes(spark, data_dir))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pages per day by increase in human edits relative to the previous week."""
    return pages.get_trending_pages(data_folder.changes(spark, data_dir))


def cross_wiki_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article titles that humans edited in at least three wikis on the same day."""
    return pages.find_cross_wiki_titles(data_folder.changes(spark, data_dir))


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that account for at least 0.2% of a day's changes."""
    return pages.find_hot_pages(data_folder.changes(spark, data_dir))


def new_page_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new pages that were deleted within a week."""
    return pages.get_page_survival(data_folder.changes(spark, data_dir))


def vandalism_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find human edits that match simple vandalism heuristics."""
    return moderation.flagged_edits(data_folder.changes(spark, data_dir))


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions whose size change was reverted by the next revision."""
    return moderation.find_reverts(data_folder.changes(spark, data_dir))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edit sequences in which editors repeatedly revert each other."""
    return moderation.find_edit_wars(data_folder.changes(spark, data_dir))


def comment_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms in human comments for each wiki."""
    return comments.get_top_terms(data_folder.changes(spark, data_dir))


def bot_human_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bot-to-human likelihood ratio of each comment term."""
    return comments.get_term_likelihood_ratios(data_folder.changes(spark, data_dir))


def edited_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits by the page section named in their comment."""
    return comments.count_section_edits(data_folder.changes(spark, data_dir))


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each revision back to the root of its unbroken chain of stored revisions."""
    return networks.find_revision_roots(data_folder.changes(spark, data_dir))


def page_move_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the final title of each moved page."""
    return networks.resolve_final_titles(data_folder.changes(spark, data_dir))


def coedit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each wiki's pages into connected components linked by shared human editors."""
    return networks.find_page_communities(data_folder.changes(spark, data_dir))


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over human editors' transitions between pages."""
    return networks.compute_pagerank(data_folder.changes(spark, data_dir))
