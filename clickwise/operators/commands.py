"""Parsing of blacklist command messages and admin API block requests.

A command is a JSON object ``{"type": "add"|"remove", "userId": ..., "reason": ...,
"timestamp": ...}``, optionally with ``userName``. Fields are read as text so
that a quoted id is still seen (a numeric field would turn ``"2"`` into null),
and then checked strictly. Malformed JSON is caught by the parser's corrupt
record column rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.columns import computed_once
from clickwise.functions.text import is_json_object_text, strict_long
from clickwise.sources.tables import distinct_messages

END_MARK = "end_mark"

COMMAND_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField(END_MARK, T.StringType()),
])

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

OPS = ("add", "remove")

COMMAND_COLUMNS = ("seq", "arrival_time", "op", "user_id", "user_name", "reason", "issued_at")


def _json_fields(text: Column) -> tuple[Column, Column]:
    """The parsed JSON struct and whether ``text`` is a well-formed JSON object.

    The text is parsed as the first element of an array that ends with a marked element. Text after the
    object, a surplus bracket or a second object moves or hides the mark.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"1"}}]')), T.ArrayType(COMMAND_JSON), JSON_OPTIONS)
    parsed = F.get(elements, 0)
    well_formed = (is_json_object_text(text) & (F.size(elements) == 2)
                   & (F.get(elements, 1)[END_MARK] == "1"))
    return parsed, F.coalesce(well_formed, F.lit(False))


def annotate_commands(raw: DataFrame) -> DataFrame:
    """Add parsed fields and ``parsed_ok`` (well-formed object with a usable user id)."""
    parsed, well_formed = _json_fields(F.col("value"))
    with_json = computed_once(raw.withColumn("_j", parsed).withColumn("_wf", well_formed))
    user_id = strict_long(F.col("_j.userId"))
    ok = F.col("_wf") & user_id.isNotNull()
    return computed_once(with_json.select(
        *[F.col(c) for c in raw.columns],
        F.col("_j.type").alias("op"),
        user_id.alias("user_id"),
        F.coalesce(F.col("_j.userName"), F.lit("")).alias("user_name"),
        F.coalesce(F.col("_j.reason"), F.lit("")).alias("reason"),
        F.col("_j.timestamp").alias("issued_at"),
        F.coalesce(ok, F.lit(False)).alias("parsed_ok"),
    ))


def parse_command_rows(raw: DataFrame) -> DataFrame:
    """Typed commands of the messages that parse; no deduplication."""
    return (annotate_commands(raw).filter("parsed_ok")
            .drop("parsed_ok", "value"))


def parse_commands(raw: DataFrame) -> DataFrame:
    """Typed commands, one per distinct message that is a JSON object with a usable id."""
    msgs = distinct_messages(raw.select("seq", "arrival_time", "value"))
    return parse_command_rows(msgs).select(*COMMAND_COLUMNS)


def classify_commands(raw: DataFrame) -> DataFrame:
    """Label each distinct message add, remove, unknown or unparseable (case-sensitive)."""
    msgs = distinct_messages(raw.select("seq", "arrival_time", "value"))
    annotated = annotate_commands(msgs)
    status = (F.when(~F.col("parsed_ok"), F.lit("unparseable"))
              .when(F.col("op").isin(*OPS), F.col("op"))
              .otherwise(F.lit("unknown")))
    return annotated.select(
        "seq", status.alias("status"),
        F.when(F.col("parsed_ok"), F.col("user_id")).alias("user_id"),
    )


def command_report(classified: DataFrame) -> DataFrame:
    """Messages per status: the monitoring report of unknown and unparseable commands."""
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def valid_commands(commands: DataFrame) -> DataFrame:
    """Commands whose op is exactly ``add`` or ``remove``; the only ones that take effect."""
    return commands.filter(F.col("op").isin(*OPS))


BLOCK_REQUEST_COLUMNS = ("request_id", "received_at", "op", "user_id", "user_name", "reason", "valid")

DELETE_PATH = r"\A/api/blacklist/([^/]*)\z"


def normalize_block_requests(requests: DataFrame) -> DataFrame:
    """Typed registry edits from the admin API's request log.

    POST gives ``add`` with the body's id, name and reason; DELETE gives
    ``remove`` with the id taken from the path. Invalid requests keep their op
    and get ``valid = false`` and null fields.
    """
    parsed_col, well_formed_col = _json_fields(F.col("body"))
    requests = computed_once(requests.withColumn("_j", parsed_col).withColumn("_wf", well_formed_col))
    parsed, well_formed = F.col("_j"), F.col("_wf")
    method = F.col("method")
    is_post = method == "POST"
    is_delete = method == "DELETE"
    post_id = F.when(well_formed, strict_long(parsed["userId"]))
    delete_id = strict_long(F.regexp_extract(F.col("path"), DELETE_PATH, 1))
    user_id = F.when(is_post, post_id).when(is_delete, delete_id)
    valid = F.coalesce(user_id.isNotNull(), F.lit(False))
    name = F.when(is_post, F.coalesce(parsed["userName"], F.lit(""))).otherwise(F.lit(""))
    reason = F.when(is_post, F.coalesce(parsed["reason"], F.lit(""))).otherwise(F.lit(""))
    op = F.when(is_post, F.lit("add")).when(is_delete, F.lit("remove"))
    return requests.select(
        "request_id", "received_at", op.alias("op"),
        F.when(valid, user_id).alias("user_id"),
        F.when(valid, name).alias("user_name"),
        F.when(valid, reason).alias("reason"),
        valid.alias("valid"),
    )
