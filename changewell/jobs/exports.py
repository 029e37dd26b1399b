"""Row-level exports of the raw table: typed event details and a PII-masked copy."""

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.event_fields import emitted_at
from changewell.functions.json_values import EVENT, parse_json_strictly
from changewell.functions.privacy import mask_comment, mask_user_page, pseudonym
from changewell.layouts import EVENT_KEY
from changewell.sources.files import Files, check_safe_to_overwrite
from changewell.sources.store import Store

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.changewell.masking.secret"
SECRET_VARIABLE = "CHANGEWELL_MASKING_SECRET"


def flatten_events(changes: DataFrame) -> DataFrame:
    """Extract typed columns for the documented fields that ingest stores only in ``raw_json``.

    A missing or mistyped field becomes null without affecting the others. Malformed JSON yields all nulls.
    """
    return parse_json_strictly(changes, "raw_json").select(
        *EVENT_KEY,
        EVENT["$schema"].text().alias("schema_id"),
        EVENT["meta"]["uri"].text().alias("uri"),
        EVENT["meta"]["domain"].text().alias("domain"),
        EVENT["parsedcomment"].text().alias("parsed_comment"),
        EVENT["id"].integer().alias("change_id"),
        EVENT["namespace"].integer().alias("namespace"),
        EVENT["old_len"].integer().alias("old_len"),
        EVENT["new_len"].integer().alias("new_len"),
        EVENT["revision"]["old"].integer().alias("old_revision"),
        EVENT["revision"]["new"].integer().alias("new_revision"),
        emitted_at().alias("emitted_at"),
    )


def get_masking_secret(spark: SparkSession) -> str:
    """Return the masking secret from the session config, falling back to the environment.

    If neither is set, a random secret is generated for this session, so pseudonyms won't match across sessions.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)
    if not secret:
        log.warning(
            "Neither %s nor %s is set; using a random secret",
            SECRET_SETTING,
            SECRET_VARIABLE,
        )
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_SETTING, secret)
    return secret


def mask_changes(changes: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise user names, mask user pages, user links and IP addresses, and drop the raw JSON."""
    if not secret:
        raise ValueError(
            "Pseudonyms need a secret; without one anybody could work them out"
        )
    return changes.select(
        *EVENT_KEY,
        "change_type",
        "bot",
        mask_user_page(F.col("title")).alias("title"),
        pseudonym(F.col("user_name"), secret).alias("user_token"),
        mask_comment(F.col("comment")).alias("comment"),
    )


def overwrite_table(df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the previous export with ``df``, without a shuffle, and return the rows read back from storage."""
    spark = df.sparkSession
    check_safe_to_overwrite(spark, store.path, store.format)
    if Files(spark).names_in(store.path):
        existing_df = spark.read.load(store.path, store.format, **store.options)
        if not set(existing_df.columns) <= set(df.columns):
            raise FileExistsError(
                f"{store.path} holds a table with other columns and won't be replaced"
            )
    df.write.save(store.path, store.format, "overwrite", **store.options)
    return spark.read.load(store.path, store.format, df.schema, **store.options)
