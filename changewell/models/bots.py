"""Detect bot changes from behavioural features, for cases where the bot flag is missing or wrong."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.event_fields import namespace, size_change
from changewell.functions.json_values import parse_json_strictly
from changewell.functions.text import comment_shape
from changewell.functions.times import HOUR, period_no
from changewell.layouts import EVENT_KEY
from changewell.models.scoring import (
    ScoringResult,
    Scorer,
    signed_log2_bucket,
    evaluate_scores,
    to_category,
)
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = (
    "kind",
    "comment_shape",
    "size_change",
    "namespace",
    "hourly_volume",
    "pace",
)


def score_bots(changes: DataFrame, split_at: datetime) -> ScoringResult:
    """Train a bot classifier on changes before ``split_at`` and score every change at or after it.

    Features describe the change, its comment template and the account's activity rate. Scores depend neither on
    the bot flags of the scored rows nor on the text of user names, which serve only to identify accounts.
    """
    is_train = F.col("timestamp_event") < split_at
    scorer = Scorer.fit(
        _extract_features(changes.filter(is_train)).withColumnRenamed("bot", "label"),
        _FEATURE_COLUMNS,
    )
    scores = checkpointed(
        scorer.score(_extract_features(changes.filter(~is_train))).select(
            *EVENT_KEY, "bot", "score"
        )
    )
    metrics = evaluate_scores(scores.withColumnRenamed("bot", "label"))
    log.info("Bot scores on held-out changes: %s", metrics)
    return ScoringResult(scores, metrics)


def _extract_features(changes: DataFrame) -> DataFrame:
    # Mask the author's name in the comment so its punctuation does not leak into the comment shape.
    masked_comment = F.replace(
        "comment", F.coalesce("user_name", F.lit("")), F.lit("a")
    )
    event_features = checkpointed(
        parse_json_strictly(changes, "raw_json").select(
            *EVENT_KEY,
            "bot",
            "user_name",
            period_no("timestamp_event", HOUR).alias("hour"),
            to_category(F.col("change_type")).alias("kind"),
            to_category(F.hash(comment_shape(masked_comment))).alias("comment_shape"),
            to_category(signed_log2_bucket(size_change())).alias("size_change"),
            to_category(namespace()).alias("namespace"),
        )
    )
    epoch_seconds = F.unix_seconds("timestamp_event")
    event_count = F.count("*")
    mean_gap = F.try_divide(
        F.max(epoch_seconds) - F.min(epoch_seconds), event_count - 1
    )
    hourly_user_stats = event_features.groupBy("user_name", "hour").agg(
        event_count.alias("volume"), mean_gap.alias("mean_gap")
    )
    return salted_join(
        event_features, hourly_user_stats, ["user_name", "hour"], "left"
    ).withColumns(
        {
            "hourly_volume": to_category(signed_log2_bucket(F.col("volume"))),
            "pace": to_category(signed_log2_bucket(F.col("mean_gap"))),
        }
    )
