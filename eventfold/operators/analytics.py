"""Analytics on the canonical event table: estimates, visits, identities.

* ``approx_daily_visitors`` / ``approx_arrival_delay_quantiles``: sketches
  (HyperLogLog++, Greenwald-Khanna) merged map-side, so no group is ever
  gathered whole.
* ``sessionize_events``: 30-minute inactivity sessions per device.  A device
  can hold a large share of all events (crawlers), so rows are windowed per
  (device, hour) and only small per-hour summaries are windowed per device.
  ``build_session_table`` summarises the sessions.
* ``attribute_form_submits``: the marketing touch behind each form submission, as a
  backward as-of join without pairs.
* ``stitch_user_identities``: connected components of the device/user graph
  by alternating star contractions.
* ``build_user_table``: one row per person, from one summary per user and device.
* ``suggest_event_rules`` and ``detect_volume_anomalies``: rule proposals
  learned from classified rows, and robust day-level volume outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.functions.patterns import relation_schema
from eventfold.operators.components import connected_components
from eventfold.sources.sinks import utc_date

MICROS_PER_HOUR = 3_600_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per (UTC day, app id); groups are exact."""
    rows = events.where(F.col("derived_tstamp").isNotNull() & F.col("domain_userid").isNotNull())
    return (rows.groupBy(utc_date(F.col("derived_tstamp")).alias("event_date"), "app_id")
                .agg(F.approx_count_distinct("domain_userid", rsd).cast("double").alias("visitors_estimate")))


def approx_arrival_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row counts and approximate p50/p95/p99 arrival delays (seconds) per relation."""
    delay = (F.unix_micros(F.col("collector_tstamp")) - F.unix_micros(F.col("derived_tstamp"))) / F.lit(1e6)
    rows = events.where(F.col("collector_tstamp").isNotNull() & F.col("derived_tstamp").isNotNull())
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("source_relation").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("source_relation", "rows",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p95"),
                      F.col("_q")[2].cast("double").alias("p99"))


def sessionize_events(events: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Session and event index per device: a gap over 30 minutes starts a new session.

    Rows are ordered per device by (derived_tstamp, event_id NULL last), and keep
    the ``carried`` columns.  They are numbered within each (device, hour).  One
    summary per such hour, windowed over the device's hours, tells how many
    sessions and rows came before it; only summaries are ever windowed per whole
    device.
    """
    ts = F.unix_micros(F.col("derived_tstamp"))
    rows = (events.where(F.col("domain_userid").isNotNull() & F.col("derived_tstamp").isNotNull())
                  .select("event_id", "domain_userid", *carried, ts.alias("_t"),
                          F.floor(ts / F.lit(MICROS_PER_HOUR)).alias("_hour")))
    in_hour = Window.partitionBy("domain_userid", "_hour").orderBy("_t", F.col("event_id").asc_nulls_last())
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    local = (rows.withColumn("_pos", F.row_number().over(in_hour))
                 .withColumn("_start", F.coalesce(F.col("_t") - F.lag("_t").over(in_hour) > SESSION_GAP_MICROS, F.lit(False)))
                 .withColumn("_starts", F.count_if("_start").over(so_far))
                 .withColumn("_last_start", F.max(F.when(F.col("_start"), F.col("_pos"))).over(so_far)))

    hours = local.groupBy(F.col("domain_userid").alias("_device"), F.col("_hour").alias("_h")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.max("_starts").alias("_inner"), F.max("_last_start").alias("_inner_start"))
    by_hour = Window.partitionBy("_device").orderBy("_h")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.lag("_last").over(by_hour)
    hours = (hours.withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                  .withColumn("_opens", previous.isNull() | (F.col("_first") - previous > SESSION_GAP_MICROS))
                  .withColumn("_sessions", F.sum(F.col("_opens").cast("int") + F.col("_inner")).over(by_hour) - F.col("_inner")))
    # places of the session starts among all rows of the device
    opened = F.when(F.col("_opens"), F.col("_rows_before") + 1)
    hours = hours.withColumn("_open_start", F.coalesce(opened, F.max(
        F.coalesce(F.col("_rows_before") + F.col("_inner_start"), opened)).over(before)))
    # Spark takes the few columns of a wide table for far smaller than they are and would collect the summaries
    # in the driver to broadcast them; the hint has both sides merged where they lie
    out = local.join(hours.hint("merge"), (F.col("domain_userid") == F.col("_device")) & (F.col("_hour") == F.col("_h")))
    start = F.coalesce(F.col("_rows_before") + F.col("_last_start"), F.col("_open_start"))
    return out.select(
        "event_id", "domain_userid", (F.col("_sessions") + F.col("_starts")).cast("int").alias("session_index"),
        (F.col("_rows_before") + F.col("_pos") - start + 1).cast("int").alias("event_index"), *carried)


def build_session_table(events: DataFrame) -> DataFrame:
    """One row per visit: its time span, volume, first and last page, campaign and user.

    First and last values are taken by event index as aggregates that merge, so a
    visit of any length is summarised where its events lie before they are shuffled.
    """
    rows = sessionize_events(events, ("derived_tstamp", "event", "page_urlpath", "mkt_source", "mkt_medium",
                                      "mkt_campaign", "user_id"))
    at = F.col("event_index")
    is_view = F.col("event") == "page_view"
    page_at = F.when(is_view & F.col("page_urlpath").isNotNull(), at)
    campaign = F.min_by(F.struct("mkt_source", "mkt_medium", "mkt_campaign"), F.when(F.col("mkt_source").isNotNull(), at))
    return rows.groupBy("domain_userid", "session_index").agg(
        F.min("derived_tstamp").alias("started_at"), F.max("derived_tstamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.count_if(is_view).alias("page_views"),
        F.min_by("page_urlpath", page_at).alias("landing_page"), F.max_by("page_urlpath", page_at).alias("exit_page"),
        campaign.alias("_campaign"),
        F.max_by("user_id", F.when(F.col("user_id").isNotNull(), at)).alias("user_id"),
    ).select("domain_userid", "session_index", "started_at", "ended_at", "events", "page_views", "landing_page",
             "exit_page", "_campaign.*", "user_id")


def attribute_form_submits(events: DataFrame, hours: int = 720) -> DataFrame:
    """Each form submission with the last marketing touch on its device, up to ``hours`` before it.

    Touches and submissions are stacked and read in order of time, so no two are
    ever paired.  A device's rows are split by hour; the latest touch of earlier
    hours comes from one summary per hour.  Among touches at one time, that with the
    largest event id counts (NULL lowest).
    """
    touch = F.struct(F.col("derived_tstamp").alias("touched_at"), F.col("event_id").alias("touch_event_id"),
                     "mkt_source", "mkt_medium", "mkt_campaign")
    submitted = F.coalesce(F.col("event_name") == "form_submit", F.lit(False))
    placed = F.col("domain_userid").isNotNull() & F.col("derived_tstamp").isNotNull()
    touched = placed & F.col("mkt_source").isNotNull()
    rows = events.where(submitted | touched).select(
        "event_id", "domain_userid", F.col("derived_tstamp").alias("submitted_at"), submitted.alias("_submitted"),
        placed.alias("_placed"), F.when(touched, touch).alias("_touch"),
        F.floor(F.unix_micros("derived_tstamp") / F.lit(MICROS_PER_HOUR)).alias("_hour"))
    result = ["event_id", "domain_userid", "submitted_at", "touch_event_id", "touched_at", "mkt_source", "mkt_medium",
              "mkt_campaign"]
    in_order = rows.where("_placed")
    # rows of the same time see each other's touches
    in_hour = Window.partitionBy("domain_userid", "_hour").orderBy("submitted_at").rangeBetween(Window.unboundedPreceding, 0)
    submits = in_order.withColumn("_near", F.max("_touch").over(in_hour)).where("_submitted")
    by_hour = Window.partitionBy("_device").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (in_order.groupBy(F.col("domain_userid").alias("_device"), F.col("_hour").alias("_h"))
                       .agg(F.max("_touch").alias("_latest")).withColumn("_far", F.max("_latest").over(by_hour)))
    found = submits.join(earlier.hint("merge"), (F.col("domain_userid") == F.col("_device")) & (F.col("_hour") == F.col("_h")), "left")
    last = F.coalesce("_near", "_far")
    in_time = F.unix_micros("submitted_at") - F.unix_micros(last["touched_at"]) <= hours * MICROS_PER_HOUR
    credited = found.withColumn("_last", F.when(in_time, last)).select("event_id", "domain_userid", "submitted_at", "_last.*")
    nowhere = rows.where("_submitted and not _placed").withColumn("_last", F.lit(None).cast(rows.schema["_touch"].dataType))
    return credited.select(*result).unionByName(
        nowhere.select("event_id", "domain_userid", "submitted_at", "_last.*").select(*result))


def stitch_user_identities(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Identity (smallest user id) and device count of each device's connected component.

    Nodes are device ids and user ids (as stored); every row holding both links them.
    """
    dev = F.concat(F.lit("d:"), F.col("domain_userid"))
    usr = F.concat(F.lit("u:"), F.col("user_id"))
    links = events.select(dev.alias("a"), usr.alias("b")).dropna().distinct()
    devices = events.where(F.col("domain_userid").isNotNull()).select(dev.alias("device")).distinct()
    components = connected_components(links)
    nodes = (components.where(F.col("node").startswith("u:")).withColumn("device", F.lit(None).cast("string"))
                       .unionByName(devices.join(components, F.col("device") == F.col("node"), "left"))
                       .withColumn("component", F.coalesce("component", "device")))
    found = nodes.groupBy("component").agg(
        F.min(F.when(F.col("device").isNull(), F.expr("substring(node, 3)"))).alias("identity"),
        F.count("device").alias("component_devices"))
    return (nodes.where(F.col("device").isNotNull()).join(found, "component")
                 .select(F.expr("substring(device, 3)").alias("domain_userid"), "identity", "component_devices"))


def build_user_table(events: DataFrame) -> DataFrame:
    """One row per person: ids, devices, volume, time span, apps and first campaign.

    A person is a connected group of user and device ids; a row that holds both links
    them.  Events are first summed up per (user id, device), before any shuffle, so
    that only these summaries are joined with the groups and a busy device is no burden.
    """
    device, user = F.concat(F.lit("d:"), F.col("domain_userid")), F.concat(F.lit("u:"), F.col("user_id"))
    touched = F.col("mkt_source").isNotNull() & F.col("derived_tstamp").isNotNull()
    touch = F.struct("derived_tstamp", "event_id", "mkt_source", "mkt_medium", "mkt_campaign")
    pairs = events.where(device.isNotNull() | user.isNotNull()).groupBy("user_id", "domain_userid").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event") == "page_view").alias("page_views"),
        F.min("derived_tstamp").alias("first_seen"), F.max("derived_tstamp").alias("last_seen"),
        F.collect_set("app_id").alias("app_ids"), F.min(F.when(touched, touch)).alias("_touch"))
    visits = sessionize_events(events).groupBy("domain_userid").agg(F.max("session_index").alias("sessions"))
    people = connected_components(events.select(device.alias("a"), user.alias("b")).dropna().distinct())
    rows = pairs.unionByName(visits, allowMissingColumns=True).withColumn("_id", F.coalesce(device, user))
    persons = rows.join(people.hint("merge"), F.col("_id") == F.col("node"), "left").groupBy(F.coalesce("component", "_id")).agg(
        F.min("user_id").alias("user_id"), F.min("domain_userid").alias("domain_userid"),
        F.count_distinct("user_id").alias("user_ids"), F.count_distinct("domain_userid").alias("devices"),
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("app_ids")))).alias("app_ids"), F.min("_touch").alias("_touch"))
    return persons.select(
        "user_id", "domain_userid", "user_ids", "devices", "events", "page_views", "sessions", "first_seen", "last_seen",
        "app_ids", *[F.col("_touch")[c].alias(f"first_{c}") for c in ("mkt_source", "mkt_medium", "mkt_campaign")])


def normalized_name(name) -> F.Column:
    """Event-name key: surrounding white space removed, lower case, inner runs of
    spaces, dashes and dots as one underscore."""
    trimmed = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    return F.regexp_replace(trimmed, r"[\s\-\.]+", "_")


def suggest_event_rules(events: DataFrame, matched: DataFrame, min_support: int = 1) -> DataFrame:
    """Proposed event names for relations no rule covers.

    Learned part: for every normalised original name seen on classified rows
    (whose relation has a winning rule), the rule event it most often became.
    Unclassified relations' rows take the learned name of their normalised
    name, else the normalised name itself.  One row per (relation,
    normalised name) with the proposal, its basis, support and a candidate
    EXACT rule keyed on the relation.
    """
    covered = matched.select("source_relation", F.col("source_pattern").isNotNull().alias("_covered"))
    rows = events.join(F.broadcast(covered), "source_relation", "left").withColumn(
        "_norm", normalized_name(F.col("original_event_name")))
    learned = (rows.where(F.col("_covered") & F.col("_norm").isNotNull() & F.col("event_name").isNotNull())
                   .groupBy("_norm", "event_name").agg(F.count(F.lit(1)).alias("_n")))
    best = Window.partitionBy("_norm").orderBy(F.desc("_n"), "event_name")
    learned = (learned.withColumn("_r", F.row_number().over(best)).where("_r = 1")
                      .select("_norm", F.col("event_name").alias("_learned"), F.col("_n").alias("_learned_support")))
    todo = (rows.where(~F.coalesce(F.col("_covered"), F.lit(False)))
                .groupBy("source_relation", "_norm").agg(F.count(F.lit(1)).alias("rows")))
    out = todo.join(learned, "_norm", "left")
    suggestion = F.coalesce(F.col("_learned"), F.col("_norm"))
    return (out.where(F.col("rows") >= min_support).select(
        "source_relation",
        F.col("_norm").alias("normalized_name"),
        suggestion.alias("suggested_event"),
        F.when(F.col("_learned").isNotNull(), F.lit("learned")).when(F.col("_norm").isNotNull(), F.lit("name"))
         .otherwise(F.lit("none")).alias("basis"),
        F.col("rows").cast("bigint"),
        F.coalesce(F.col("_learned_support"), F.lit(0)).cast("bigint").alias("learned_support"),
        F.col("source_relation").alias("candidate_pattern"),
        F.lit("EXACT").alias("candidate_pattern_type")))


def detect_volume_anomalies(events: DataFrame, window_days: int = 28, threshold: float = 3.5) -> DataFrame:
    """Day-level event volume per source schema against its trailing median.

    Every day between a schema's first and last usual event day is scored,
    empty days included.  Stray dates, such as a wrong device clock gives, don't
    stretch the calendar, but stay in the result: they are under a week of event
    days with over ``window_days`` days to any others, and hold at most ten events
    or stand over a year apart.  score = (count - median) / scale over the trailing
    ``window_days`` days, where scale is 1.4826 * MAD but at least the
    Poisson noise sqrt(max(median, 1)), so sparse series are not flagged for
    single events.  A day is flagged when |score| exceeds the threshold and
    at least a week of history exists.
    """
    daily = (events.where(F.col("derived_tstamp").isNotNull())
                   .groupBy(relation_schema(F.col("source_relation")).alias("source_schema"),
                            utc_date(F.col("derived_tstamp")).alias("event_date"))
                   .agg(F.count(F.lit(1)).alias("events")))
    by_date = Window.partitionBy("source_schema").orderBy("event_date")
    apart = F.datediff("event_date", F.lag("event_date").over(by_date)) > window_days
    stretches = (daily.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
                      .withColumn("_stretch", F.sum("_apart").over(by_date))
                      .groupBy("source_schema", "_stretch")
                      .agg(F.sum("events").alias("_n"), F.count(F.lit(1)).alias("_days"),
                           F.min("event_date").alias("_first"), F.max("event_date").alias("_last")))
    in_order = Window.partitionBy("source_schema").orderBy("_stretch")
    gap = F.least(F.datediff("_first", F.lag("_last").over(in_order)), F.datediff(F.lead("_first").over(in_order), "_last"))
    stray = F.col("_gap").isNotNull() & (F.col("_days") < 7) & ((F.col("_n") <= 10) | (F.col("_gap") > 366))
    spans = (stretches.withColumn("_gap", gap).where(~stray)
                      .groupBy("source_schema").agg(F.min("_first").alias("_lo"), F.max("_last").alias("_hi")))
    calendar = spans.select("source_schema", F.explode(F.sequence("_lo", "_hi")).alias("event_date"))
    filled = calendar.join(daily, ["source_schema", "event_date"], "full").fillna(0, ["events"])
    w = Window.partitionBy("source_schema").orderBy(F.unix_date("event_date")).rangeBetween(-window_days, -1)
    with_hist = filled.withColumn("_hist", F.collect_list("events").over(w))
    median = F.expr("get(array_sort(_hist), cast(floor((size(_hist) - 1) / 2) as int))")
    scored = with_hist.withColumn("expected", median.cast("double"))
    mad = F.expr("get(array_sort(transform(_hist, x -> abs(x - expected))), "
                 "cast(floor((size(_hist) - 1) / 2) as int))")
    scored = scored.withColumn("_mad", mad.cast("double"))
    scale = F.greatest(F.lit(1.4826) * F.col("_mad"), F.sqrt(F.greatest(F.col("expected"), F.lit(1.0))))
    scored = scored.withColumn("score", (F.col("events") - F.col("expected")) / scale)
    flagged = F.when(F.size("_hist") < 7, F.lit(False)).otherwise(F.abs(F.col("score")) > F.lit(threshold))
    return scored.select("source_schema", "event_date", F.col("events").cast("bigint"), "expected", "score",
                         flagged.alias("is_anomaly"))
