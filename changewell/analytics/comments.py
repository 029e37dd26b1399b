"""Text analysis of edit comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import has_type, is_bot, is_human
from changewell.functions.text import section_name, terms
from changewell.operators.ranking import top_per_group


def get_top_terms(changes: DataFrame, top: int = 20) -> DataFrame:
    """Return each wiki's most frequent terms in human comments, with occurrence and comment counts."""
    # Append the distinct terms to the full term list to compute both counts in one pass.
    exploded_terms = F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias(
        "place", "term"
    )
    is_occurrence = F.col("place") < F.col("uses")
    counts = (
        changes.filter(is_human())
        .select("wiki", terms("comment").alias("terms"))
        .select("wiki", "terms", F.size("terms").alias("uses"))
        .select("wiki", "uses", exploded_terms)
        .groupBy("wiki", "term")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("comments"),
        )
    )
    ranked = top_per_group(
        counts, ["wiki"], [F.desc("occurrences"), "term"], top, "term_rank"
    )
    return ranked.select("wiki", "term", "term_rank", "occurrences", "comments")


def get_term_likelihood_ratios(changes: DataFrame, min_comments: int = 5) -> DataFrame:
    """Compute the bot-to-human likelihood ratio of a comment containing each term, with add-one smoothing."""
    commented = changes.filter(F.col("comment").isNotNull())
    bot_count = F.count_if(is_bot())
    human_count = F.count_if(is_human())
    human_to_bot_ratio = commented.agg((human_count + 2) / (bot_count + 2)).scalar()
    return (
        commented.select(
            "bot", F.explode(F.array_distinct(terms("comment"))).alias("term")
        )
        .groupBy("term")
        .agg(bot_count.alias("bot_comments"), human_count.alias("human_comments"))
        .filter(F.col("bot_comments") + F.col("human_comments") >= min_comments)
        .withColumn(
            "bot_ratio",
            (F.col("bot_comments") + 1)
            / (F.col("human_comments") + 1)
            * human_to_bot_ratio,
        )
    )


def count_section_edits(changes: DataFrame) -> DataFrame:
    """Count edits and distinct pages per wiki and section, for edits whose comment starts with ``/* section */``."""
    return (
        changes.filter(has_type("edit") & F.col("comment").startswith("/*"))
        .select("wiki", "title", section_name("comment").alias("section_name"))
        .filter(F.col("section_name") != "")
        .groupBy("wiki", "section_name")
        .agg(F.count("*").alias("edits"), F.count_distinct("title").alias("pages"))
    )
