"""Score human edits for vandalism with a classifier trained on previously reviewed edits."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import editor, has_type, is_human
from changewell.functions.event_fields import (
    is_blanking,
    namespace,
    page_length,
    size_change,
)
from changewell.functions.json_values import parse_json_strictly
from changewell.functions.text import has_letter_run, is_address, is_shouting
from changewell.layouts import EVENT_KEY
from changewell.models.scoring import (
    ScoringResult,
    Scorer,
    signed_log2_bucket,
    evaluate_scores,
    to_category,
)
from changewell.scratch import checkpointed

log = logging.getLogger(__name__)


def score_vandalism(
    changes: DataFrame, reviews: DataFrame, split_at: datetime
) -> ScoringResult:
    """Train on reviewed edits before ``split_at`` and score every human edit from then on.

    An edit is labelled as vandalism if any review flags it. Features depend only on the edit itself, so it could
    be scored in real time; labels for later edits are used only for evaluation.
    """
    join_keys = list(EVENT_KEY)
    labels = (
        reviews.dropna()
        .groupBy(join_keys)
        .agg(F.bool_or("is_vandalism").alias("label"))
    )
    feature_cols = _feature_columns()
    edits = parse_json_strictly(
        changes.filter(has_type("edit") & is_human()), "raw_json"
    )
    edit_features = edits.withColumns(feature_cols).select(*join_keys, *feature_cols)
    is_training = F.col("timestamp_event") < split_at

    scorer = Scorer.fit(
        edit_features.filter(is_training).join(labels, join_keys), list(feature_cols)
    )
    scores = checkpointed(
        scorer.score(edit_features.filter(~is_training)).select(*join_keys, "score")
    )
    metrics = evaluate_scores(scores.join(labels, join_keys))
    log.info("Vandalism scores on held-out verdicts: %s", metrics)
    return ScoringResult(scores, metrics)


def _feature_columns() -> dict[str, Column]:
    comment = F.col("comment")
    length_ratio_bucket = F.floor(
        F.try_divide(page_length("new_len") * 10, page_length("old_len"))
    )
    features = {
        "unregistered": is_address(editor()),
        "comment_length": signed_log2_bucket(F.length(comment)),
        "shouting": is_shouting(comment),
        "letter_run": has_letter_run(comment),
        "exclaims": comment.contains("!"),
        "names_section": comment.startswith("/*"),
        "has_link": comment.contains("[["),
        "size_change": signed_log2_bucket(size_change()),
        "tenths_kept": F.when(length_ratio_bucket > 12, 12).otherwise(
            length_ratio_bucket
        ),
        "blanking": is_blanking(),
        "namespace": namespace(),
    }
    return {name: to_category(value) for name, value in features.items()}
