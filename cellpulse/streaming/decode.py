"""Message decoding shared by the stream jobs and their batch backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse import schemas
from cellpulse.functions import parsing, quality

REASON_MALFORMED_JSON = "MALFORMED: invalid JSON"
REASON_FIELDS = "FIELDS: expected 9 fields"
REASON_NULL_CELL = "CRITICAL: Null cell_id"
REASON_BAD_TIME = "FORMAT: unreadable collection_timestamp"

MESSAGE_KEY = ["msg_partition", "msg_offset"]


def _inside(value) -> F.Column:
    """The text as the member ``x`` of a JSON object; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"x":'), value, F.lit("}")))


def _is_json_object(value) -> F.Column:
    """True when the text is one JSON object and nothing else.

    Text that holds several values, or closes a bracket too many, may still be
    valid inside an object or inside an array, but not inside both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(_inside(value), "$.x", "variant"))
    return in_array.isNotNull() & kind.startswith("OBJECT")


def _field(message, field) -> F.Column:
    """A message's field if it has the JSON type that the column asks for."""
    path = f"$.x.{field.name}"
    kind = F.schema_of_variant(F.try_variant_get(message, path, "variant"))
    wanted = {"string": "STRING", "boolean": "BOOLEAN", "int": "BIGINT", "bigint": "BIGINT"}.get(
        field.dataType.simpleString(), "BIGINT|FLOAT|DOUBLE|DECIMAL.*")
    return F.when(kind.rlike(f"^({wanted})$"),
                  F.try_variant_get(message, path, field.dataType.simpleString()))


def flag_valid_json(messages: DataFrame) -> DataFrame:
    """Messages with ``_ok``: whether ``value`` is one valid JSON object.

    JSON lets an object repeat a key; the last value then counts. The session
    is set to read such objects, which Spark by default takes for invalid.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return messages.withColumn("_ok", F.coalesce(_is_json_object(F.col("value")), F.lit(False)))


def decode_json_readings(messages: DataFrame) -> DataFrame:
    """Valid messages expanded to the curated reading fields (no validation).

    Fields match by exact name; missing fields and values of the wrong JSON
    type are NULL; unknown fields are ignored. Date and time are read as UTC
    with an optional trailing ``Z``.
    """
    ok = flag_valid_json(messages).filter("_ok")
    data = _inside(F.col("value"))
    parsed = ok.select(*[c for c in ("msg_partition", "msg_offset") if c in messages.columns],
                       data.alias("d"))
    cols = []
    for field in schemas.PM_MESSAGE_TEXT.fields:
        src = _field(F.col("d"), field)
        if field.name == "collection_timestamp":
            src = parsing.utc_timestamp(src, allow_zone_suffix=True)
        elif field.name == "collection_date":
            src = F.to_date(parsing.utc_timestamp(
                F.concat(F.regexp_replace(src, "Z$", ""), F.lit("T00:00:00"))))
        cols.append(src.alias(field.name))
    keep = [c for c in ("msg_partition", "msg_offset") if c in messages.columns]
    return parsed.select(*keep, *cols)


def json_rejects(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one valid JSON object, kept as sent."""
    return (flag_valid_json(messages).filter(~F.col("_ok"))
            .select("msg_partition", "msg_offset", "msg_ts", "value",
                    F.lit(REASON_MALFORMED_JSON).alias("reason")))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): re-deliveries are copies of one message."""
    return messages.dropDuplicates(MESSAGE_KEY)


# --- tower CSV payloads -------------------------------------------------------

TOWER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def tower_lines(payloads: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Data lines of each payload with 1-based ``line_no``; headers and blanks dropped.

    Lines split at LF with a CR before it removed. A line whose first field
    is ``cell_id`` is a header. ``keep`` names the payload columns that stay.
    """
    lines = payloads.select(*keep, F.posexplode(F.split(F.col("value"), "\n"))
                            .alias("_pos", "_raw"))
    text = F.regexp_replace(F.col("_raw"), "\r$", "")
    return (lines.select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
                         text.alias("line"))
            .filter((F.trim(F.col("line")) != "")
                    & (F.split(F.col("line"), ",")[0] != F.lit("cell_id"))))


def judge_tower_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (NULL when the line is accepted)."""
    fields = F.split(F.col("line"), ",", -1)
    n = F.size(fields)
    ts_text = F.get(fields, 1)
    ts_ok = ts_text.rlike(TOWER_TS_PATTERN)
    cell = F.get(fields, 0)
    reason = (F.when(n != 9, F.lit(REASON_FIELDS))
              .when(F.coalesce(cell, F.lit("")) == "", F.lit(REASON_NULL_CELL))
              .when(~ts_ok | parsing.utc_timestamp(ts_text).isNull(), F.lit(REASON_BAD_TIME)))
    typed = []
    for i, (name, dtype) in enumerate(schemas.TOWER_CSV_FIELDS):
        raw = F.get(fields, i)
        if name == "collection_timestamp":
            typed.append(parsing.utc_timestamp(raw).alias(name))
        elif name in ("cell_id", "technology"):
            typed.append(raw.alias(name))
        else:
            typed.append(parsing.to_number(F.trim(raw), dtype).alias(name))
    return lines.select("msg_offset", "line_no", "line", reason.alias("reason"), *typed)


def tower_rejects(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("msg_offset", "line_no", "line",
                                                             "reason")


def tower_readings(judged: DataFrame) -> DataFrame:
    """Accepted lines with the stream health flags (availability < 95, DL > 85)."""
    ok = judged.filter(F.col("reason").isNull())
    dl, av = F.col("dl_prb_utilization_pct"), F.col("availability_pct")
    return ok.select("msg_offset", "line_no", *[n for n, _ in schemas.TOWER_CSV_FIELDS]) \
        .withColumn("is_outage", quality.outage_flag(av, quality.STREAM)) \
        .withColumn("is_saturated", quality.saturated_flag(dl, quality.STREAM)) \
        .withColumn("dq_passed", dl.isNotNull())
