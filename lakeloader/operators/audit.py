"""Audit-log envelopes to one flat row per event.

A delivered audit file holds one JSON envelope ``{"Records": [...]}``. The
flattening explodes ``Records``, parses ``eventTime`` to whole seconds and
promotes the record's fields one level, then derives the UTC ``date`` the
output is partitioned by. The same function serves batch backfills and the
streaming job, so both produce identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.dates import parse_event_time, utc_date
from lakeloader.functions.nested import parse_json

_S = T.StringType()
_MAP = T.MapType(T.StringType(), T.StringType())

# The 23 record fields of an audit event, in their declared order. A value
# that is an object or array where text is declared (also as a map value)
# is kept as compact JSON text by the JSON reader.
RECORD_SCHEMA = (
    T.StructType()
    .add("additionalEventData", _S)
    .add("apiVersion", _S)
    .add("awsRegion", _S)
    .add("errorCode", _S)
    .add("errorMessage", _S)
    .add("eventID", _S)
    .add("eventName", _S)
    .add("eventSource", _S)
    .add("eventTime", _S)
    .add("eventType", _S)
    .add("eventVersion", _S)
    .add("readOnly", T.BooleanType())
    .add("recipientAccountId", _S)
    .add("requestID", _S)
    .add("requestParameters", _MAP)
    .add("resources", T.ArrayType(
        T.StructType().add("ARN", _S).add("accountId", _S).add("type", _S)))
    .add("responseElements", _MAP)
    .add("sharedEventID", _S)
    .add("sourceIPAddress", _S)
    .add("serviceEventDetails", _MAP)
    .add("userAgent", _S)
    .add("userIdentity", T.StructType()
         .add("accessKeyId", _S)
         .add("accountId", _S)
         .add("arn", _S)
         .add("invokedBy", _S)
         .add("principalId", _S)
         .add("sessionContext", T.StructType()
              .add("attributes", T.StructType()
                   .add("creationDate", _S)
                   .add("mfaAuthenticated", _S))
              .add("sessionIssuer", T.StructType()
                   .add("accountId", _S)
                   .add("arn", _S)
                   .add("principalId", _S)
                   .add("type", _S)
                   .add("userName", _S)))
         .add("type", _S)
         .add("userName", _S)
         .add("webIdFederationData", T.StructType()
              .add("federatedProvider", _S)
              .add("attributes", _MAP)))
    .add("vpcEndpointId", _S)
)

ENVELOPE_SCHEMA = T.StructType().add("Records", T.ArrayType(RECORD_SCHEMA))

RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]
OUTPUT_COLUMNS = ["timestamp", *RECORD_FIELDS, "date"]


def _prune(struct: T.StructType, paths: list[list[str]]) -> T.StructType:
    kept = []
    for f in struct.fields:
        subs = [p[1:] for p in paths if p[0] == f.name]
        if not subs:
            continue
        if any(not s for s in subs) or not isinstance(f.dataType, T.StructType):
            kept.append(f)
        else:
            kept.append(T.StructField(f.name, _prune(f.dataType, subs), f.nullable))
    return T.StructType(kept)


def record_schema(fields: list[str] | None = None) -> T.StructType:
    """The record schema, or only the given dotted paths of it (plus
    ``eventTime``, which every output row needs), in declared order.

    Parsing only what a query reads roughly halves the cost of the JSON
    reader; the values of the kept fields are the same either way.
    """
    if fields is None:
        return RECORD_SCHEMA
    return _prune(RECORD_SCHEMA, [p.split(".") for p in {*fields, "eventTime"}])


def envelope_records(body: Column, fields: list[str] | None = None) -> Column:
    """The ``Records`` array of an envelope held as JSON text.

    Invalid JSON, or a missing, null or non-array ``Records``, gives null;
    unknown fields are ignored; a field of the wrong type becomes null
    without losing the rest of its record.
    """
    schema = T.StructType().add("Records", T.ArrayType(record_schema(fields)))
    return parse_json(body, schema)["Records"]


def flatten_records(df: DataFrame, records: str | Column = "Records",
                    keep: list[str] | None = None, position: str | None = None,
                    fields: list[str] | None = None) -> DataFrame:
    """One row per element of the records array: ``timestamp``, the 23
    record fields (or those named in ``fields``) and ``date``, after any
    ``keep`` columns.

    ``position`` names an optional 0-based index of the record in its file,
    for callers that need a deterministic order of copies.
    """
    keep = keep or []
    rec = F.col(records) if isinstance(records, str) else records
    # For an inner explode, Spark first filters by the array's size, and would
    # parse each text once more for that.
    place = position or "_place"
    exploded = df.select(*keep, F.posexplode_outer(rec).alias(place, "_record")).where(F.col(place).isNotNull())
    keep = [*keep, place] if position else keep
    ts = parse_event_time(F.col("_record.eventTime"))
    return exploded.select(
        *keep,
        ts.alias("timestamp"),
        *[F.col("_record")[f.name].alias(f.name) for f in record_schema(fields).fields],
    ).withColumn("date", utc_date(F.col("timestamp")))


def flatten_bodies(lines: DataFrame, body: str = "body", keep: list[str] | None = None,
                   position: str | None = None, fields: list[str] | None = None) -> DataFrame:
    """Flatten envelopes held as text in column ``body`` (each parsed once),
    reading only ``fields`` (dotted record paths) when given."""
    keep = keep or []
    parsed = lines.select(*keep, envelope_records(F.col(body), fields).alias("_records"))
    return flatten_records(parsed, "_records", keep=keep, position=position, fields=fields)


def unparsed_reason(body: Column) -> Column:
    """Why an envelope yields no records, or null when it yields some.

    'invalid_json' when the text is not a complete JSON object;
    'no_records' when ``Records`` is missing, null or not an array;
    'empty_records' when it is an empty array.
    """
    records = envelope_records(body, [])
    whole = parse_json(body, T.StructType().add("Records", T.StringType()))
    return (F.when(F.json_object_keys(body).isNull() | whole.isNull(), F.lit("invalid_json"))
            .when(records.isNull(), F.lit("no_records"))
            .when(F.size(records) == 0, F.lit("empty_records")))


_PATH = (r"^AuditLogs/(\d{12})/Trail/([^/]+)/(\d{4})/(\d{2})/(\d{2})/(.+)$")


def path_fields(path: Column) -> list[Column]:
    """Account, zone, delivery date and file name from an object path of the
    form ``AuditLogs/<account>/Trail/<zone>/<yyyy>/<mm>/<dd>/<file>``.

    A path that does not match gives empty strings and a null date; a
    matching path with an impossible date gives a null date.
    """
    pattern = "(?s)" + _PATH

    def part(i: int) -> Column:
        return F.regexp_extract(path, pattern, i)

    date_text = F.concat_ws("-", part(3), part(4), part(5))
    return [
        part(1).alias("path_account"),
        part(2).alias("path_zone"),
        F.when(path.rlike(pattern), F.try_to_date(date_text, "yyyy-MM-dd")).alias("path_date"),
        part(6).alias("file_name"),
    ]
