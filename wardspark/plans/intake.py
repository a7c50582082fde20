"""Intake tickets: parse, quarantine, keep each ticket once, score and monitor.

Ticket bodies are JSON text typed in by kiosks, phones and ambulance radios.
Parsing goes through Spark's VARIANT type (``try_parse_json``), so a field's
JSON type is checked exactly (an integer age is not ``57.0`` or ``"57"``)
without a Python parser.  Everything here is a batch plan over a DataFrame of
raw tickets; the streaming jobs in ``wardspark.streaming`` apply the same
column expressions to each micro-batch, so a streamed result equals a batch
run over the same rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import elapsed_seconds, risk_band
from wardspark.plans.admission import fit_forest, p_admit, visit_frame
from wardspark.plans.curation import CURRENT_VISITS_SQL
from wardspark.plans.features import ENC_SPLIT_SQL, ENCOUNTER_FEATURES_CTE_SQL, with_time_split
from wardspark.sources.tables import Tables

# Ticket fields: (name, Spark type, JSON kind, required).
TICKET_FIELDS = (
    ("sent_at", "timestamp_ntz", "timestamp", True),
    ("site", "string", "string", True),
    ("arrival", "string", "string", True),
    ("age", "int", "integer", True),
    ("esi", "int", "level", True),
    ("spo2", "double", "number", True),
    ("hr", "double", "number", True),
    ("temp_c", "double", "number", True),
    ("wbc", "double", "number", True),
    ("sbp", "double", "number", False),
    ("lactate", "double", "number", False),
    ("troponin", "double", "number", False),
)
OPTIONAL_FIELDS = tuple(n for n, _, _, req in TICKET_FIELDS if not req)

VALID_TICKET_COLUMNS = ("ticket_id", "received_at", "channel",
                        *[n for n, _, _, _ in TICKET_FIELDS])
QUARANTINE_COLUMNS = ("ticket_id", "received_at", "channel", "body", "reason")

# Variant type names of JSON integers and of JSON numbers in general.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _field_ok(t: Column, value: Column, kind: str) -> Column:
    """Whether a present field of variant type ``t`` and typed ``value`` is well formed."""
    if kind == "integer":
        return t.isin(*_INTEGER_TYPES) & value.isNotNull()
    if kind == "number":
        return _is_number(t)
    if kind in ("level", "timestamp"):
        return (t == "STRING") & value.isNotNull()
    return t == "STRING"


#: A date and a time of day.  Tickets carry the site's local clock, so a time with an offset is not accepted.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?$"


def _field_value(v: Column, name: str, spark_type: str, kind: str) -> Column:
    text = F.try_variant_get(v, f"$.{name}", "string")
    if kind == "timestamp":
        return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))
    if kind == "level":
        return F.when(text.isin(*P.ESI_LEVELS), text.cast("int"))
    if kind == "integer":
        x = F.try_variant_get(v, f"$.{name}", "bigint")
        return F.when(x.between(*_INT32), x.cast("int"))
    return F.try_variant_get(v, f"$.{name}", spark_type)


def parse_tickets(raw: DataFrame) -> DataFrame:
    """Raw tickets with their typed fields and a rejection ``reason`` (null when valid).

    The first failing check names the reason: not JSON, not an object, or the
    first required field (in declared order) that is missing or mistyped.
    Optional fields may be absent or null; when present they must be numbers.
    Each body is parsed once into a VARIANT column, and each field's type and
    value are extracted once; the checks read those columns.
    """
    names = [n for n, _, _, _ in TICKET_FIELDS]
    v = F.col("_v")
    with_v = raw.withColumn("_v", F.try_parse_json(F.col("body")))
    typed = with_v.select(
        *raw.columns, F.schema_of_variant(v).alias("_t"),
        *[F.schema_of_variant(F.try_variant_get(v, f"$.{n}", "variant")).alias(f"_t_{n}")
          for n in names],
        *[_field_value(v, n, st, kind).alias(n) for n, st, kind, _ in TICKET_FIELDS])
    reason = F.when(F.col("_t").isNull(), F.lit("invalid_json")) \
        .when(~F.col("_t").startswith("OBJECT"), F.lit("not_an_object"))
    for name, _, kind, required in TICKET_FIELDS:
        t = F.col(f"_t_{name}")
        ok = _field_ok(t, F.col(name), kind)
        if required:
            reason = reason.when(t.isNull() | (t == "VOID"), F.lit(f"missing_{name}")) \
                .when(~ok, F.lit(f"bad_{name}"))
        else:
            reason = reason.when(t.isNotNull() & (t != "VOID") & ~ok, F.lit(f"bad_{name}"))
    return typed.select(*raw.columns, reason.alias("reason"), *names)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*VALID_TICKET_COLUMNS)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


# Copy order of a ticket: the earliest arrival wins, then channel and body.
TICKET_COPY_ORDER = ("received_at", "channel", "body")


def first_copies(tickets: DataFrame) -> DataFrame:
    """One row per ticket_id: the copy received first (ties by channel, then body).

    A partial (map-side) minimum per ticket, so a much-resent ticket never
    concentrates in one task.
    """
    rest = [c for c in tickets.columns if c not in ("ticket_id", *TICKET_COPY_ORDER)]
    packed = F.struct(*[F.col(c) for c in (*TICKET_COPY_ORDER, *rest)])
    best = tickets.groupBy("ticket_id").agg(F.min(packed).alias("_v"))
    return best.select("ticket_id", *[F.col("_v")[c].alias(c) for c in tickets.columns
                                      if c != "ticket_id"]).select(*tickets.columns)


def valid_tickets(raw: DataFrame) -> DataFrame:
    """Valid tickets, one row per ticket_id from its earliest copy."""
    parsed = parse_tickets(raw)
    firsts = first_copies(parsed.where(F.col("reason").isNull())
                          .select(*VALID_TICKET_COLUMNS, "body"))
    return firsts.select(*VALID_TICKET_COLUMNS)


def parse_ticket_batch(spark: SparkSession, root: str) -> DataFrame:
    """The valid, once-per-ticket rows of the whole tickets table (batch run)."""
    return valid_tickets(Tables(spark, root).tickets)


def ticket_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Job: every rejected intake body (copies included) with its raw text and reason."""
    return quarantine_rows(parse_tickets(Tables(spark, root).tickets))


# --- scoring ----------------------------------------------------------------

def ticket_model_frame(tickets: DataFrame, seasons: DataFrame,
                       defaults: dict = P.TICKET_DEFAULTS) -> DataFrame:
    """Admission-model inputs for tickets; fields tickets lack take fixed values.

    The season comes from the date of ``sent_at`` (a one-row-per-day
    dimension, broadcast).
    """
    days = F.broadcast(seasons.select(F.col("day").alias("_day"), "season"))
    framed = tickets.withColumn("_day", F.to_date("sent_at")).join(days, "_day", "left").drop("_day")
    return framed.withColumns({
        "esi_n": F.col("esi"),
        "hour": F.lit(defaults["hour"]),
        "rush": F.lit(defaults["rush"]),
        "sbp": F.coalesce(F.col("sbp"), F.lit(defaults["sbp"])),
        "lactate_f": F.coalesce(F.col("lactate"), F.lit(defaults["lactate_f"])),
        "troponin_f": F.coalesce(F.col("troponin"), F.lit(defaults["troponin_f"])),
    })


def score_ticket_rows(model: PipelineModel, tickets: DataFrame, seasons: DataFrame) -> DataFrame:
    """ticket_id, admission probability and its band (from the unrounded value)."""
    out = model.transform(ticket_model_frame(tickets, seasons))
    p = p_admit(out)
    return out.select("ticket_id", p.alias("p_admit"), risk_band(p).alias("band"))


def admission_forest(spark: SparkSession, root: str) -> PipelineModel:
    """The class-balanced admission forest fitted on the training visits."""
    model, _ = fit_forest(visit_frame(spark, root))
    return model


def score_tickets_batch(spark: SparkSession, root: str, model: PipelineModel | None = None) -> DataFrame:
    """Job: score every valid ticket of a finished batch with the admission forest."""
    t = Tables(spark, root)
    model = model or admission_forest(spark, root)
    scored = score_ticket_rows(model, valid_tickets(t.tickets), t.day_seasons)
    return scored.withColumn("high", F.col("band") == "high")


# --- serving check ----------------------------------------------------------

SHIFT_FIELDS = (("spo2", "spo2"), ("lactate", "lactate_f"), ("troponin", "troponin_f"))


LEVEL_COLUMNS = ("site", "arrival")


def serving_report(tickets: DataFrame, train: DataFrame) -> DataFrame:
    """Missing-field shares, unseen category levels and null-rate shifts.

    The training side is one aggregate pass: its row count, null counts and
    the set of levels of each categorical column (bounded by the declared
    levels).  Those few values enter the ticket-side plan as literals, so the
    training visits are read once and nothing is joined.
    """
    base = train.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"null_{name}") for name, c in SHIFT_FIELDS],
                     *[F.collect_set(c).alias(f"levels_{c}") for c in LEVEL_COLUMNS]).first()
    train_share = {name: (base[f"null_{name}"] / base["n"] if base["n"] else None)
                   for name, _ in SHIFT_FIELDS}
    tk = tickets.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"null_{c}")
                       for c in {*OPTIONAL_FIELDS, *[t for t, _ in SHIFT_FIELDS]}])
    missing = tk.select(F.inline(F.array(*[
        F.struct(F.lit("missing_field").alias("kind"), F.lit(c).alias("name"),
                 F.try_divide(F.col(f"null_{c}"), F.col("n")).cast("double").alias("value"))
        for c in OPTIONAL_FIELDS])))
    shift = tk.select(F.inline(F.array(*[
        F.struct(F.lit("null_shift").alias("kind"), F.lit(name).alias("name"),
                 (F.try_divide(F.col(f"null_{name}"), F.col("n")).cast("double")
                  - F.lit(train_share[name]).cast("double")).alias("value"))
        for name, _ in SHIFT_FIELDS])))
    unseen_level = F.lit(False)
    for c in LEVEL_COLUMNS:
        known = list(base[f"levels_{c}"])
        unseen_level = unseen_level | ((F.col("column") == c) & ~F.col("level").isin(*known))
    levels = tickets.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in LEVEL_COLUMNS])))
    unseen = levels.where(F.col("level").isNotNull() & unseen_level).groupBy("column", "level") \
        .count().select(F.lit("unseen_level").alias("kind"),
                        F.concat_ws("=", "column", "level").alias("name"),
                        F.col("count").cast("double").alias("value"))
    return missing.unionByName(unseen).unionByName(shift)


def serving_check(spark: SparkSession, root: str) -> DataFrame:
    """Job: compare valid incoming tickets with the training visits."""
    from wardspark.plans.features import encounter_frame

    train = with_time_split(encounter_frame(spark, root)).where(F.col("split") == "train")
    return serving_report(parse_ticket_batch(spark, root), train)


# --- fifteen-minute volume --------------------------------------------------

WINDOW_MINUTES = 15


def window_start(ts: str | Column, minutes: int = WINDOW_MINUTES) -> Column:
    """``ts`` floored to a multiple of ``minutes`` (wall clock)."""
    return F.window(ts, f"{minutes} minutes").start


def ticket_windows(tickets: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Tickets per site and send-time window, ambulance count and longest delay."""
    return tickets.groupBy("site", window_start("sent_at", minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("arrival") == "ambulance").alias("ambulance"),
        F.max(elapsed_seconds("sent_at", "received_at")).alias("max_delay_s"))


# --- reference SQL (DuckDB) -------------------------------------------------

_J = "CASE WHEN json_valid(body) THEN CAST(body AS JSON) END"
_INT_T = "('UBIGINT', 'BIGINT')"
_NUM_T = "('UBIGINT', 'BIGINT', 'DOUBLE')"

VALID_TICKETS_CTE_SQL = f"""
parsed AS (SELECT *, {_J} AS j FROM tickets),
typed AS (
  SELECT ticket_id, received_at, channel, body,
    j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.sent_at') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(j, '$.sent_at'), '\\d{{4}}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d(:\\d\\d([.]\\d{{1,6}})?)?')
    AND TRY_CAST(json_extract_string(j, '$.sent_at') AS TIMESTAMP) IS NOT NULL
    AND json_type(j, '$.site') = 'VARCHAR' AND json_type(j, '$.arrival') = 'VARCHAR'
    AND json_type(j, '$.age') IN {_INT_T}
    AND TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) IS NOT NULL
    AND json_type(j, '$.esi') = 'VARCHAR'
    AND json_extract_string(j, '$.esi') IN ('1', '2', '3', '4', '5')
    AND json_type(j, '$.spo2') IN {_NUM_T} AND json_type(j, '$.hr') IN {_NUM_T}
    AND json_type(j, '$.temp_c') IN {_NUM_T} AND json_type(j, '$.wbc') IN {_NUM_T}
    AND coalesce(json_type(j, '$.sbp'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(j, '$.lactate'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(j, '$.troponin'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AS ok,
    CAST(json_extract_string(j, '$.sent_at') AS TIMESTAMP) AS sent_at,
    json_extract_string(j, '$.site') AS site,
    json_extract_string(j, '$.arrival') AS arrival,
    CAST(json_extract_string(j, '$.age') AS INTEGER) AS age,
    CAST(json_extract_string(j, '$.esi') AS INTEGER) AS esi,
    CAST(json_extract_string(j, '$.spo2') AS DOUBLE) AS spo2,
    CAST(json_extract_string(j, '$.hr') AS DOUBLE) AS hr,
    CAST(json_extract_string(j, '$.temp_c') AS DOUBLE) AS temp_c,
    CAST(json_extract_string(j, '$.wbc') AS DOUBLE) AS wbc,
    CAST(json_extract_string(j, '$.sbp') AS DOUBLE) AS sbp,
    CAST(json_extract_string(j, '$.lactate') AS DOUBLE) AS lactate,
    CAST(json_extract_string(j, '$.troponin') AS DOUBLE) AS troponin
  FROM parsed),
valid_tickets AS (
  SELECT * EXCLUDE (ok, body, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id
                                 ORDER BY received_at, channel, body) AS _rn
    FROM typed WHERE ok)
  WHERE _rn = 1)
"""

PARSE_TICKET_STREAM_SQL = f"WITH {VALID_TICKETS_CTE_SQL} SELECT * FROM valid_tickets"

TICKET_QUARANTINE_IDS_SQL = f"""WITH {VALID_TICKETS_CTE_SQL}
SELECT ticket_id, received_at, channel, body FROM typed WHERE NOT ok
"""

TICKET_VOLUME_WINDOWS_SQL = f"""WITH {VALID_TICKETS_CTE_SQL}
SELECT site, time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start,
       count(*) AS tickets, count(*) FILTER (WHERE arrival = 'ambulance') AS ambulance,
       max(CAST(floor(epoch_us(received_at - sent_at) / 1e6) AS BIGINT)) AS max_delay_s
FROM valid_tickets GROUP BY ALL
"""

SERVING_CHECK_SQL = f"""WITH {VALID_TICKETS_CTE_SQL}, {CURRENT_VISITS_SQL}, {ENCOUNTER_FEATURES_CTE_SQL},
{ENC_SPLIT_SQL},
train AS (SELECT * FROM enc_split WHERE split = 'train'),
tk AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE sbp IS NULL) AS null_sbp,
              count(*) FILTER (WHERE lactate IS NULL) AS null_lactate,
              count(*) FILTER (WHERE troponin IS NULL) AS null_troponin,
              count(*) FILTER (WHERE spo2 IS NULL) AS null_spo2
       FROM valid_tickets),
tr AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE spo2 IS NULL) AS null_spo2,
              count(*) FILTER (WHERE lactate_f IS NULL) AS null_lactate,
              count(*) FILTER (WHERE troponin_f IS NULL) AS null_troponin
       FROM train),
tk_levels AS (SELECT 'site' AS col, site AS level FROM valid_tickets
              UNION ALL SELECT 'arrival', arrival FROM valid_tickets),
tr_levels AS (SELECT DISTINCT 'site' AS col, site AS level FROM train
              UNION SELECT DISTINCT 'arrival', arrival FROM train)
SELECT 'missing_field' AS kind, 'sbp' AS name, null_sbp / n AS value FROM tk
UNION ALL SELECT 'missing_field', 'lactate', null_lactate / n FROM tk
UNION ALL SELECT 'missing_field', 'troponin', null_troponin / n FROM tk
UNION ALL
SELECT 'unseen_level', k.col || '=' || k.level, CAST(count(*) AS DOUBLE)
FROM tk_levels k ANTI JOIN tr_levels r ON k.col = r.col AND k.level = r.level
WHERE k.level IS NOT NULL
GROUP BY k.col, k.level
UNION ALL SELECT 'null_shift', 'spo2', tk.null_spo2 / tk.n - tr.null_spo2 / tr.n FROM tk, tr
UNION ALL SELECT 'null_shift', 'lactate', tk.null_lactate / tk.n - tr.null_lactate / tr.n FROM tk, tr
UNION ALL SELECT 'null_shift', 'troponin', tk.null_troponin / tk.n - tr.null_troponin / tr.n FROM tk, tr
"""
