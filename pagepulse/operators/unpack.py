"""Unpack messages into records, with quarantine of bad messages.

``assess`` parses every message once into an array of line objects, the
records and context in them and a quarantine reason. Every later step reads
those columns; good records
are selected by gating the exploded arrays on ``reason IS NULL`` instead of
a filter, so the optimizer cannot push a filter below the parse and
evaluate it twice. No step here shuffles: a message is unpacked where it is
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions import envelope as env
from pagepulse.functions.paths import at_keys, json_null
from pagepulse.functions.values import as_long, as_subtree_json, as_text

OBJECTS = "_objects"
RECORDS = "_records"


def assess(messages: DataFrame, message: str = "message") -> DataFrame:
    """Add ``reason`` (null for a good message), the parsed line objects and their records and context."""
    parsed = messages.withColumn("_parsed", env.parsed_lines(F.col(message)))
    with_lines = parsed.withColumns(
        {OBJECTS: env.line_objects(F.col("_parsed")), RECORDS: env.line_records(F.col("_parsed"))}
    )
    return with_lines.withColumn(
        "reason", env.bad_reason(F.col(message), F.col("_parsed"), F.col(RECORDS))
    ).drop("_parsed")


def good(column: Column) -> Column:
    """An array column, emptied (null) for bad messages."""
    return F.when(F.col("reason").isNull(), column)


def quarantine(assessed: DataFrame, keys: list[str], message: str = "message") -> DataFrame:
    """Bad messages with their reason.

    Selected through a generator rather than a filter, so the condition is
    not pushed below the parse and evaluated twice.
    """
    bad = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct(F.col("reason").alias("reason"), F.col(message).alias("message"))),
    )
    return assessed.select(*keys, F.inline(bad))


def lines(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per kept line of a good message: line_no and the object's JSON."""
    return assessed.select(
        *keys, F.posexplode(good(F.col(OBJECTS))).alias("line_no", "_obj")
    ).select(*keys, "line_no", F.to_json("_obj").alias("record_json"))


def _tagged(kind: str, pos_name: str) -> Column:
    """Occurrences of one kind as structs (kind, index within the kind, body)."""

    def tag(v: Column, i: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), i.alias(pos_name), v.alias("body"))

    return F.transform(env.occurrences(F.col(RECORDS), kind), tag)


def routed(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per transaction, span or error occurrence, in message order.

    kind_pos counts occurrences of the same kind; one line holds at most one
    of each kind, so line order decides it.
    """
    per_kind = [_tagged(k, "kind_pos") for k in env.RECORD_KINDS]
    return assessed.select(*keys, F.inline(good(F.concat(*per_kind)))).select(
        *keys,
        "kind",
        "kind_pos",
        F.when(~F.is_variant_null("body"), F.to_json("body")).alias("body_json"),
    )


def contexts(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """The context of each good message (empty messages included)."""
    return assessed.select(
        *keys, F.inline(good(F.array(env.context(F.col(RECORDS)))))
    ).select(
        *keys,
        _nullable_json(F.col("metadata")).alias("metadata_json"),
        F.when(~F.is_variant_null("extra"), F.to_json("extra")).alias("extra_json"),
        F.col("log_time"),
    )


def _records_of(assessed: DataFrame, keys: list[str], kind: str) -> DataFrame:
    """(keys..., ctx struct, pos, body variant) for each occurrence of a kind.

    A first generator gives one row per good message with its context and its
    records, and a second one explodes the records, so the context is worked
    out once per message however many records it has. Every column a later
    filter can name is a generator output, so no filter is pushed down into
    the per-message parse.
    """
    message = F.struct(env.context(F.col(RECORDS)).alias("ctx"), env.occurrences(F.col(RECORDS), kind).alias("_bodies"))
    return assessed.select(*keys, F.inline(good(F.array(message)))).select(
        *keys, "ctx", F.posexplode("_bodies").alias("pos", "body")
    )


def _nullable_json(v: Column) -> Column:
    return F.when(~F.is_variant_null(v), F.to_json(v))


def nested_transactions(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """One nested event per transaction: context, processor tag and body."""
    return _records_of(assessed, keys, "transaction").select(
        *keys,
        "pos",
        F.col("ctx.log_time").alias("log_time"),
        _nullable_json(F.col("ctx.metadata")).alias("metadata_json"),
        _nullable_json(F.col("ctx.extra")).alias("extra_json"),
        F.lit("transaction").alias("processor_event"),
        _nullable_json(F.col("body")).alias("transaction_json"),
    )


def event_documents(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """Each transaction as the document {metadata, extra, processor, logTime, transaction}."""
    return _records_of(assessed, keys, "transaction").select(
        *keys,
        "pos",
        transaction_document(F.col("ctx"), F.col("body")).alias("doc"),
    )


def _log_time_variant(ctx: Column) -> Column:
    return F.coalesce(ctx["log_time"].cast("variant"), json_null())


def transaction_document(ctx: Column, body: Column) -> Column:
    """The nested transaction event as one variant object."""
    return F.to_variant_object(
        F.create_map(
            F.lit("metadata"), ctx["metadata"],
            F.lit("extra"), ctx["extra"],
            F.lit("processor"), F.parse_json(F.lit('{"event":"transaction"}')),
            F.lit("logTime"), _log_time_variant(ctx),
            F.lit("transaction"), body,
        )
    )


def merged_record(ctx: Column, body: Column, kind: str) -> Column:
    """A span or error with the context merged over its own keys."""
    own = F.map_filter(
        F.try_variant_get(body, "$", "map<string,variant>"),
        lambda k, _: ~k.isin("metadata", "extra", "logTime", "processor"),
    )
    tagged = F.create_map(
        F.lit("metadata"), ctx["metadata"],
        F.lit("extra"), ctx["extra"],
        F.lit("logTime"), _log_time_variant(ctx),
        F.lit("processor"), F.parse_json(F.lit(f'{{"event":"{kind}"}}')),
    )
    return F.to_variant_object(F.map_concat(own, tagged))


def exploded_records(assessed: DataFrame, keys: list[str], kind: str) -> DataFrame:
    """One event per non-null span or error, context merged in."""
    return (
        _records_of(assessed, keys, kind)
        .where(~F.is_variant_null("body"))
        .select(*keys, "pos", F.to_json(merged_record(F.col("ctx"), F.col("body"), kind)).alias("event_json"))
    )


def all_events(assessed: DataFrame, keys: list[str], with_rejects: bool = False) -> DataFrame:
    """Transactions, spans and errors as (keys, kind, pos, event_json).

    ``with_rejects`` adds one row of kind ``rejected`` per bad message, with
    ``reason`` and ``message`` set, so a single pass over the parsed
    messages can feed both the event tables and the quarantine.
    """
    per_kind = [_tagged(k, "pos") for k in env.RECORD_KINDS]
    items = good(F.concat(*per_kind))
    if with_rejects:
        rejected = F.array(
            F.struct(F.lit("rejected").alias("kind"), F.lit(0).alias("pos"), F.lit(None).cast("variant").alias("body"))
        )
        items = F.when(F.col("reason").isNull(), F.concat(*per_kind)).otherwise(rejected)
    extra_cols = ["reason", "message"] if with_rejects else []
    message = F.struct(env.context(F.col(RECORDS)).alias("ctx"), items.alias("_items"))
    messages = assessed.select(*keys, *extra_cols, F.inline(F.array(message)))
    exploded = messages.select(*keys, *extra_cols, "ctx", F.inline("_items"))
    kind = F.col("kind")
    doc = (
        F.when(kind == "transaction", transaction_document(F.col("ctx"), F.col("body")))
        .when(kind == "span", merged_record(F.col("ctx"), F.col("body"), "span"))
        .when(kind == "error", merged_record(F.col("ctx"), F.col("body"), "error"))
    )
    keep = (kind == "transaction") | ~F.coalesce(F.is_variant_null("body"), F.lit(False))
    out = exploded.where(keep).select(*keys, "kind", "pos", F.to_json(doc).alias("event_json"), *extra_cols)
    return out


def page_records(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """Every transaction and non-null span and error, with the page and session it belongs to.

    One row per record: keys, kind, pos, sessionId, pageId, logTime, recordType
    (``type``), recordName (``name``) and duration, for errors the exception's
    type and message, and for calls the HTTP status code (0 when missing).
    """
    per_kind = [_tagged(k, "pos") for k in env.RECORD_KINDS]
    message = F.struct(env.context(F.col(RECORDS)).alias("ctx"), F.concat(*per_kind).alias("_items"))
    exploded = assessed.select(*keys, F.inline(good(F.array(message)))).select(*keys, "ctx", F.inline("_items"))
    extra, body = F.col("ctx.extra"), F.col("body")
    keep = (F.col("kind") == "transaction") | ~F.coalesce(F.is_variant_null(body), F.lit(False))
    return exploded.where(keep).select(
        *keys,
        "kind",
        "pos",
        as_text(at_keys(extra, ["session", "id"])).alias("sessionId"),
        as_text(at_keys(extra, ["currentPage", "id"])).alias("pageId"),
        F.col("ctx.log_time").alias("logTime"),
        as_text(env.member(body, "type")).alias("recordType"),
        as_long(env.member(body, "duration")).alias("duration"),
        as_text(env.member(body, "name")).alias("recordName"),
        as_text(at_keys(body, ["exception", "type"])).alias("errorType"),
        as_text(at_keys(body, ["exception", "message"])).alias("errorMessage"),
        as_long(at_keys(body, ["context", "http", "status_code"])).alias("statusCode"),
    )


FLAT_COLUMNS = ["transactionType", "sessionId", "pageId", "pageUrl", "duration", "logTime"]


def flat_with_rejects(assessed: DataFrame, keys: list[str], details: bool = False, ids: bool = False) -> DataFrame:
    """``flat_transactions`` and one row per bad message, told apart by ``reason``.

    ``ids`` adds transactionId, the name that the browser gave the transaction.
    Bad messages have ``reason`` and ``message`` set, so one pass over the
    parsed messages can feed both a table and its quarantine.
    """
    bad = F.col("reason").isNotNull()
    bodies = F.when(bad, F.array(F.lit(None).cast("variant"))).otherwise(env.occurrences(F.col(RECORDS), "transaction"))
    message = F.struct(env.context(F.col(RECORDS)).alias("ctx"), bodies.alias("_bodies"))
    kept = [*keys, "reason", "message"]
    messages = assessed.withColumn("message", F.when(bad, F.col("message"))).select(*kept, F.inline(F.array(message)))
    return _flat(messages.select(*kept, "ctx", F.posexplode("_bodies").alias("pos", "body")), kept, details, ids)


def flat_transactions(assessed: DataFrame, keys: list[str], details: bool = False) -> DataFrame:
    """One typed row per transaction of a good message.

    ``details`` adds browserTime (transaction.session as a long) and
    page_json (extra.currentPage as JSON text), which alerts report.
    """
    return _flat(_records_of(assessed, keys, "transaction"), keys, details)


def _flat(records: DataFrame, keys: list[str], details: bool, ids: bool = False) -> DataFrame:
    extra = F.col("ctx.extra")
    body = F.col("body")
    cols = [
        *keys,
        "pos",
        as_text(env.member(body, "type")).alias("transactionType"),
        as_text(at_keys(extra, ["session", "id"])).alias("sessionId"),
        as_text(at_keys(extra, ["currentPage", "id"])).alias("pageId"),
        as_text(at_keys(extra, ["currentPage", "url"])).alias("pageUrl"),
        as_long(env.member(body, "duration")).alias("duration"),
        F.col("ctx.log_time").alias("logTime"),
    ]
    if ids:
        cols.append(as_text(env.member(body, "id")).alias("transactionId"))
    if details:
        cols += [
            as_long(env.member(body, "session")).alias("browserTime"),
            as_subtree_json(at_keys(extra, ["currentPage"])).alias("page_json"),
        ]
    return records.select(*cols)
