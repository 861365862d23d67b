"""Operators over topic messages: decoding, quality, resends and late arrivals.

Messages are keyed by (partition, offset). Per-partition sequential logic
(what came earlier in the partition) is never evaluated with a window over
a whole partition, since one topic partition may hold a large share of all
messages. Instead offsets are cut into fixed-size blocks: a block is
processed by one task, and what earlier blocks contribute is a small
per-block summary combined with a prefix over block numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import messages as msg

# Offsets per block for per-partition running computations.
OFFSET_BLOCK = 1 << 20


def decode_positions(
    messages: DataFrame, keep_key: bool = True, fields: list[str] | tuple[str, ...] = tuple(schemas.POSITION_COLUMNS)
) -> DataFrame:
    """One typed position row per message, with ``partition`` and ``offset`` when ``keep_key``.

    Name the ``fields`` that are needed where not all are: the others are then not parsed.
    The fields come out of a generator, since the optimizer would parse a message again for
    every condition that a later filter has on them.
    """
    key = ["partition", "offset"] if keep_key else []
    return messages.select(*key, F.inline_outer(F.array(msg.decoded("value", fields))))


def decoded_field(value: str, field: str) -> Column:
    """One typed field of a message."""
    return msg.decoded(value, [field])[field]


def maybe_latest(messages: DataFrame, n: int) -> DataFrame:
    """The messages that can be among the ``n`` with the greatest decoded ``t``, found without decoding all.

    The number behind ``"t":`` in the text is ``t`` itself wherever that key stands once and nothing
    is escaped. The ``n`` greatest of these numbers are decoded; the least of them is the cut-off.
    Unusual texts stay in, and all do if fewer than ``n`` of the decoded messages have a time.
    """
    text = F.col("value").cast("string")
    number = F.regexp_extract(text, r'"t"\s*:\s*([-+.\w]+)', 1).try_cast("double")
    likely = messages.orderBy(number.desc_nulls_last()).limit(n)
    found = decode_positions(likely, fields=["t"]).agg(F.min("t").alias("cut"), F.count("t").alias("n")).first()
    if not n or found["n"] < n:
        return messages
    key = F.lit('"t"')
    unusual = text.contains("\\") | (F.position(key, text, F.position(key, text) + 1) > 0)
    return messages.where(unusual | (number >= F.lit(found["cut"])))


def encode_positions(positions: DataFrame) -> DataFrame:
    """One JSON message value per position row, repeats included, no filter."""
    return positions.select(msg.encode_value().alias("value"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its quality status (see ``functions.messages.status``)."""
    parsed = messages.select("*", msg.parse("value").alias("_p"))
    return parsed.select(*messages.columns, msg.status("value", "_p").alias("status"), "_p")


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).select("partition", "offset", "status")


def message_quality_report(messages: DataFrame) -> DataFrame:
    """Messages per status, for the statuses that occur."""
    return classify_messages(messages).groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def split_by_quality(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded ok messages as position rows, other messages with value and status).

    Both come from one classification; persist ``messages`` upstream when
    both outputs are written from a costly source.
    """
    c = classify_messages(messages)
    good = c.where(F.col("status") == "ok").select(*msg.decoded_columns("value", "_p"))
    bad = c.where(F.col("status") != "ok").select("partition", "offset", "value", "status")
    return good, bad


def write_quarantine(messages: DataFrame, raw_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write usable messages as position rows, and the rest with status to quarantine; a rerun replaces both."""
    good, bad = split_by_quality(messages)
    good.write.mode("overwrite").format(fmt).save(raw_path)
    bad.write.mode("overwrite").format(fmt).save(quarantine_path)


def dedup_resent_messages(messages: DataFrame) -> DataFrame:
    """Messages kept after dropping byte-identical resends within a partition.

    Per (partition, value) only the lowest offset survives; this is a plain
    grouped minimum, combined on the map side, so a value repeated many
    times (empty values, for one) is reduced before it is shuffled.
    Messages with a null value are always kept.
    """
    firsts = (
        messages.where(F.col("value").isNotNull())
        .groupBy("partition", "value")
        .agg(F.min("offset").alias("offset"))
        .select("partition", "offset")
    )
    nulls = messages.where(F.col("value").isNull()).select("partition", "offset")
    return firsts.unionByName(nulls)


def late_message_report(messages: DataFrame, lag: float = 30.0, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose decoded ``t`` is at least ``lag`` below the greatest earlier ``t`` of the partition.

    The running maximum over offsets is computed in blocks of ``block``
    offsets: each block's maximum ``t`` is aggregated, a prefix maximum over
    the (few) block numbers of each partition gives what earlier blocks had
    delivered, and a window inside each block adds the rest.
    """
    decoded = decode_positions(messages, fields=["t"]).where(F.col("t").isNotNull() & ~F.isnan("t"))
    rows = decoded.withColumn("block", F.floor(F.col("offset") / block))
    per_block = rows.groupBy("partition", "block").agg(F.max("t").alias("block_max"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("partition", "block", F.max("block_max").over(earlier).alias("before_block"))
    inside = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("t").over(inside), F.col("before_block"))
    judged = rows.join(prefix, ["partition", "block"]).select("partition", "offset", "t", seen.alias("seen"))
    return judged.where(F.col("seen") - F.col("t") >= lag).select(
        "partition", "offset", "t", (F.col("seen") - F.col("t")).alias("lateness")
    )


def raw_positions(messages: DataFrame) -> DataFrame:
    """The raw store's rows: every message decoded, without partition and offset."""
    return decode_positions(messages, keep_key=False)


# Reference SQL (DuckDB dialect) stating what the message operators return.
MESSAGE_FIELDS_SQL = """
WITH m AS (SELECT "partition", "offset", value, try(decode(value)) AS txt FROM position_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                     THEN txt::JSON END AS js FROM m),
k AS (SELECT *, json_type(js, '$.name') AS k_name, json_type(js, '$.dn') AS k_dn,
             json_type(js, '$.orig') AS k_orig, json_type(js, '$.dest') AS k_dest, json_type(js, '$.t') AS k_t,
             json_type(js, '$.link') AS k_link, json_type(js, '$.x') AS k_x, json_type(js, '$.s') AS k_s,
             json_type(js, '$.v') AS k_v FROM j),
f AS (SELECT *,
        k_dn IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(js, '$.dn')::VARCHAR AS INTEGER) IS NOT NULL AS dn_int
      FROM k)
SELECT *,
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
       WHEN js IS NULL THEN 'malformed'
       WHEN (k_name IS NOT NULL AND k_name NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
         OR (k_dn IS NOT NULL AND k_dn <> 'NULL' AND NOT dn_int)
         OR (k_orig IS NOT NULL AND k_orig NOT IN ('NULL', 'VARCHAR'))
         OR (k_dest IS NOT NULL AND k_dest NOT IN ('NULL', 'VARCHAR'))
         OR (k_link IS NOT NULL AND k_link NOT IN ('NULL', 'VARCHAR'))
         OR (k_t IS NOT NULL AND k_t NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
         OR (k_x IS NOT NULL AND k_x NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
         OR (k_s IS NOT NULL AND k_s NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
         OR (k_v IS NOT NULL AND k_v NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) THEN 'type'
       WHEN k_t IS NULL OR k_t = 'NULL' OR k_link IS NULL OR k_link = 'NULL' THEN 'missing'
       ELSE 'ok' END AS status,
  CASE WHEN k_name = 'VARCHAR' THEN json_extract_string(js, '$.name')
       WHEN k_name IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(js, '$.name')::VARCHAR END AS d_name,
  CASE WHEN dn_int THEN json_extract(js, '$.dn')::VARCHAR::INTEGER END AS d_dn,
  CASE WHEN k_orig = 'VARCHAR' THEN json_extract_string(js, '$.orig') END AS d_orig,
  CASE WHEN k_dest = 'VARCHAR' THEN json_extract_string(js, '$.dest') END AS d_dest,
  CASE WHEN k_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(js, '$.t')::DOUBLE END AS d_t,
  CASE WHEN k_link = 'VARCHAR' THEN json_extract_string(js, '$.link') END AS d_link,
  CASE WHEN k_x IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(js, '$.x')::DOUBLE END AS d_x,
  CASE WHEN k_s IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(js, '$.s')::DOUBLE END AS d_s,
  CASE WHEN k_v IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(js, '$.v')::DOUBLE END AS d_v
FROM f
"""

DECODE_POSITIONS_SQL = f"""
SELECT "partition", "offset", d_name AS name, d_dn AS dn, d_orig AS orig, d_dest AS dest, d_t AS t,
       d_link AS link, d_x AS x, d_s AS s, d_v AS v
FROM ({MESSAGE_FIELDS_SQL}) d
"""

QUARANTINE_BAD_MESSAGES_SQL = f'SELECT "partition", "offset", status FROM ({MESSAGE_FIELDS_SQL}) d'

MESSAGE_QUALITY_REPORT_SQL = f"SELECT status, count(*) AS messages FROM ({MESSAGE_FIELDS_SQL}) d GROUP BY status"

DEDUP_RESENT_MESSAGES_SQL = """
SELECT "partition", min("offset") AS "offset" FROM position_messages WHERE value IS NOT NULL GROUP BY "partition", value
UNION ALL
SELECT "partition", "offset" FROM position_messages WHERE value IS NULL
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH d AS (SELECT "partition", "offset", CASE WHEN NOT isnan(d_t) THEN d_t END AS t FROM ({MESSAGE_FIELDS_SQL}) x),
s AS (SELECT *, max(t) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM d WHERE t IS NOT NULL)
SELECT "partition", "offset", t, seen - t AS lateness FROM s WHERE seen - t >= 30
"""
