"""Event times, calendar periods and time coverage.

Linking records to the period calendar never shuffles them: the calendar's overlapping periods are cut into
disjoint segments, two for each period at most, and every record looks up the one that holds it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType, DateType

from cohortlens import presets as P
from cohortlens.functions.text import strip_text

DATE_PATTERNS = ((r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"), (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"))
TIMESTAMP_TEXT_PATTERNS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def parse_date_text(c: Column) -> Column:
    """A date from stripped text in yyyy-MM-dd or yyyy/MM/dd form; anything else is NULL."""
    s = strip_text(c.cast("string"))
    out = None
    for pattern, fmt in DATE_PATTERNS:
        parsed = F.to_date(F.try_to_timestamp(s, F.lit(fmt)))
        out = F.when(s.rlike(pattern), parsed) if out is None else out.when(s.rlike(pattern), parsed)
    return out


def parse_timestamp_text(c: Column) -> Column:
    """A zone-less timestamp from text in one of the accepted layouts; numbers are not times."""
    s = strip_text(c.cast("string"))
    out = None
    for pattern, fmt in TIMESTAMP_TEXT_PATTERNS:
        parsed = F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
        out = F.when(s.rlike(pattern), parsed) if out is None else out.when(s.rlike(pattern), parsed)
    return out


# --- event time -----------------------------------------------------------------------------------

def event_time_base(primary: str = "delivery_time", secondary: str = "delivery_time_1") -> Column:
    return F.coalesce(_c(primary), _c(secondary))


def event_time_final(primary: str = "delivery_time") -> Column:
    return _c(primary)


# --- calendar -------------------------------------------------------------------------------------

def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows with parsed bounds: ordinal, period_name, start, end (dates or NULL), usable."""
    start = parse_date_text(_c("start_date"))
    end = parse_date_text(_c("end_date"))
    return calendar.select(
        _c("ordinal").cast("long").alias("ordinal"), _c("period_name"),
        start.alias("start"), end.alias("end"),
    ).withColumn("usable", F.col("start").isNotNull() & F.col("end").isNotNull())


def valid_periods(calendar: DataFrame) -> DataFrame:
    """The usable calendar rows that don't end before they start."""
    return parse_calendar(calendar).filter(F.col("usable") & (F.col("start") <= F.col("end"))).drop("usable")


def cut_spans(spans: DataFrame, value: Column) -> DataFrame:
    """Overlapping spans cut at each other's bounds: ``low``, ``until`` (not included) and ``value`` of the last one there.

    ``spans`` has ordinal, low and until. Parts that no span covers come too, with NULL. There are two rows for each
    span at most. Only for side tables such as a calendar, as every span meets every part.
    """
    bounds = spans.select(F.explode(F.array("low", "until")).alias("low")).distinct().withColumn(
        "until", F.lead("low").over(Window.orderBy("low"))).filter(F.col("until").isNotNull())
    over = spans.select("ordinal", F.col("low").alias("_low"), F.col("until").alias("_until"), value.alias("_value"))
    return bounds.join(F.broadcast(over), (F.col("_low") <= F.col("low")) & (F.col("low") < F.col("_until")), "left").groupBy(
        "low", "until").agg(F.max_by("_value", "ordinal").alias("value"))


def _half_days(t: Column) -> Column:
    """Midnights as even numbers and the times up to the next midnight as the odd number between."""
    day = F.to_date(t)
    return 2 * F.unix_date(day) + (t != day.cast("timestamp_ntz")).cast("int")


def period_segments(calendar: DataFrame, end_of_day: bool = False) -> DataFrame:
    """Disjoint stretches of time, in half days, each with the last calendar row that holds it.

    Bounds are midnights, so a period's last day belongs to it at 00:00 only, or as a whole with ``end_of_day``.
    """
    spans = valid_periods(calendar).withColumns(
        {"low": 2 * F.unix_date("start"), "until": 2 * F.unix_date("end") + (2 if end_of_day else 1)})
    return cut_spans(spans, F.struct("period_name", "start", "end")).filter(F.col("value").isNotNull())


def link_periods(df: DataFrame, calendar: DataFrame, time_col: str, out_col: str, lineage_col: str | None = None,
                 end_of_day: bool = False) -> DataFrame:
    """Left point-in-interval link: start 00:00 <= time <= end 00:00; the last calendar row wins.

    With ``end_of_day`` a period lasts through its last day. Row count never changes, as segments are disjoint. A NULL time or no match gives NULL. The records, which may be
    a stream, stay in place: the broadcast segments number twice the calendar's rows at most, however long the periods.
    """
    keep = [_c(c) for c in df.columns if c not in (out_col, lineage_col)]
    rule = F.concat(F.lit("calendar:"), "value.period_name", F.lit(":"), F.col("value.start").cast("string"), F.lit("..."),
                    F.col("value.end").cast("string"))
    segments = F.broadcast(period_segments(calendar, end_of_day).select(
        F.col("low").alias("_low"), F.col("until").alias("_until"), F.col("value.period_name").alias("_period"), rule.alias("_rule")))
    placed = df.withColumn("_at", _half_days(_c(time_col)))
    linked = placed.join(segments, (F.col("_low") <= F.col("_at")) & (F.col("_at") < F.col("_until")), "left")
    extra = [F.col("_period").alias(out_col)]
    if lineage_col:
        extra.append(F.coalesce("_rule", F.lit("no_period_matched")).alias(lineage_col))
    return linked.select(*keep, *extra)


def calendar_link_audit(calendar: DataFrame, df: DataFrame, time_col: str = "delivery_time") -> DataFrame:
    """Per calendar row: whether it is usable, the records it takes or loses to later rows, and its overlaps.

    ``assigned_whole_day`` counts the records it would take if periods lasted through their last day.
    ``unlinked`` (records with a time that no period takes) is the same on every row. Records are counted by
    day first, so only those counts meet the calendar.
    """
    t = _c(time_col)
    times = df.filter(t.isNotNull()).groupBy(
        F.to_date(t).alias("day"), (t == F.to_date(t).cast("timestamp_ntz")).alias("midnight")).agg(F.count(F.lit(1)).alias("n"))
    spans = valid_periods(calendar)
    within = F.col("midnight") | (F.col("day") < F.col("end"))
    same_time = Window.partitionBy("day", "midnight")
    hits = (times.join(F.broadcast(spans), (F.col("start") <= F.col("day")) & (F.col("day") <= F.col("end")))
            .withColumn("_within", within)
            .withColumn("_taker", F.max(F.when(F.col("_within"), F.col("ordinal"))).over(same_time))
            .withColumn("_day_taker", F.max("ordinal").over(same_time)))
    counts = hits.groupBy("ordinal").agg(*[
        F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in (
            ("assigned", F.col("_within") & (F.col("ordinal") == F.col("_taker"))),
            ("overruled", F.col("_within") & (F.col("ordinal") < F.col("_taker"))),
            ("assigned_whole_day", F.col("ordinal") == F.col("_day_taker")))])
    others = spans.select(F.struct("ordinal", "period_name").alias("_other"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    overlaps = (spans.join(F.broadcast(others), (F.col("ordinal") != F.col("_other.ordinal")) & (F.col("_start") <= F.col("end"))
                           & (F.col("start") <= F.col("_end")))
                .groupBy("ordinal").agg(F.sort_array(F.collect_set("_other")).alias("_others")))
    total = times.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_times")).crossJoin(
        counts.agg(F.coalesce(F.sum("assigned"), F.lit(0)).alias("_linked")))
    status = (F.when(~F.col("usable"), F.lit("unparsed")).when(F.col("end") < F.col("start"), F.lit("inverted"))
              .otherwise(F.lit("valid")))
    return (parse_calendar(calendar).join(counts, "ordinal", "left").join(overlaps, "ordinal", "left")
            .crossJoin(F.broadcast(total)).select(
                "ordinal", "period_name", status.alias("status"),
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("assigned", "overruled", "assigned_whole_day")],
                F.coalesce(F.array_join("_others.period_name", "; "), F.lit("")).alias("overlaps"),
                (F.col("_times") - F.col("_linked")).cast("long").alias("unlinked")).orderBy("ordinal"))


def calendar_timeline(calendar: DataFrame, df: DataFrame, time_col: str = "delivery_time",
                      first: dt.date = dt.date(1, 1, 1), last: dt.date = dt.date(9999, 12, 31)) -> DataFrame:
    """All days from ``first`` to ``last`` as successive runs of one governing period or none, with their births.

    A period governs each of its days, the last one included; of several the last calendar row does. ``births`` are
    the records whose time falls on the run's days. Records are counted by day first, so only those counts meet the runs.
    """
    whole = df.sparkSession.createDataFrame([(-1, None, first, last)], "ordinal long, period_name string, start date, end date")
    spans = valid_periods(calendar).unionByName(whole).select(
        "ordinal", F.greatest("start", F.lit(first.isoformat()).cast("date")).alias("start"), F.least("end", F.lit(last.isoformat()).cast("date")).alias("end"), "period_name").filter(
        F.col("start") <= F.col("end")).withColumns({"low": F.unix_date("start"), "until": F.unix_date("end") + 1})
    parts = cut_spans(spans, F.struct("ordinal", "period_name"))
    in_time = Window.orderBy("low")
    begins = ~F.col("value.ordinal").eqNullSafe(F.lag("value.ordinal").over(in_time))
    runs = (parts.withColumn("_run", F.sum(F.coalesce(begins, F.lit(True)).cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("_run").agg(F.first("value.period_name").alias("period_name"), F.min("low").alias("_low"), F.max("until").alias("_until")))
    days = df.filter(_c(time_col).isNotNull()).groupBy(F.unix_date(F.to_date(_c(time_col))).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    births = days.join(F.broadcast(runs), (F.col("_low") <= F.col("_day")) & (F.col("_day") < F.col("_until"))).groupBy("_run").agg(
        F.sum("_n").alias("births"))
    return runs.join(births, "_run", "left").select(
        (F.col("_run") - 1).cast("long").alias("ordinal"), "period_name", F.date_from_unix_date("_low").alias("first_day"),
        F.date_from_unix_date(F.col("_until") - 1).alias("last_day"), F.coalesce("births", F.lit(0)).cast("long").alias("births")).orderBy("ordinal")


def calendar_status(calendar: DataFrame, linked: DataFrame, period_col: str) -> DataFrame:
    """Per calendar row: parsed bounds, usability and how many records were linked to it."""
    assigned = linked.groupBy(_c(period_col).alias("period_name")).agg(F.count(F.lit(1)).alias("assigned"))
    return (parse_calendar(calendar).join(assigned, "period_name", "left")
            .select("ordinal", "period_name", "start", "end", "usable",
                    F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"))
            .orderBy("ordinal"))


def calendar_summary(status: DataFrame) -> DataFrame:
    """Three status rows: usable periods, records assigned, and a warning when nothing is usable."""
    agg = status.agg(F.count_if("usable").alias("usable_periods"), F.sum("assigned").alias("assigned_rows"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("usable_periods").alias("item"), F.col("usable_periods").cast("string").alias("value")),
        F.struct(F.lit("records_assigned").alias("item"), F.col("assigned_rows").cast("string").alias("value")),
        F.struct(F.lit("warning").alias("item"),
                 F.when(F.col("usable_periods") == 0, F.lit("no usable period in calendar")).otherwise(F.lit("none")).alias("value")),
    )).alias("s")).select("s.*")


# --- cut-points -----------------------------------------------------------------------------------

def cutpoint_period(time_col: str = "delivery_time", cuts: Sequence[dt.date] = (P.PRE_POLICY_LAST_DAY, P.STRICT_POLICY_LAST_DAY),
                    labels: Sequence[str] = P.CUTPOINT_LABELS) -> Column:
    """Day-truncated time against ascending last-day cut-points; outer periods are open-ended."""
    d = F.to_date(_c(time_col))
    out = None
    for cut, label in zip(cuts, labels):
        out = F.when(d <= F.lit(cut), F.lit(label)) if out is None else out.when(d <= F.lit(cut), F.lit(label))
    return out.when(d.isNotNull(), F.lit(labels[len(cuts)]))


def period_reconciliation(df: DataFrame, stored_col: str, recomputed_col: str,
                          alias: dict[str, str] | None = None) -> DataFrame:
    """Counts of stored and recomputed periods side by side, and the overall mismatch count."""
    alias = P.PERIOD_ALIAS if alias is None else alias
    stored = _c(stored_col)
    if alias:
        mapping = F.create_map(*[F.lit(x) for kv in alias.items() for x in kv])
        stored_aliased = F.coalesce(F.try_element_at(mapping, stored), stored)
    else:
        stored_aliased = stored
    base = df.select(stored.alias("_s"), stored_aliased.alias("_sa"), _c(recomputed_col).alias("_r"))
    sides = base.select(F.explode(F.array(
        F.struct(F.col("_s").alias("period"), F.lit(1).alias("st"), F.lit(0).alias("rc")),
        F.struct(F.col("_r").alias("period"), F.lit(0).alias("st"), F.lit(1).alias("rc")))).alias("x")).select("x.*")
    counts = (sides.filter(F.col("period").isNotNull()).groupBy("period")
              .agg(F.sum("st").cast("long").alias("stored_count"), F.sum("rc").cast("long").alias("recomputed_count")))
    mism = base.agg(F.count_if(F.col("_sa").isNotNull() & F.col("_r").isNotNull() & (F.col("_sa") != F.col("_r")))
                    .alias("mismatches"))
    return counts.crossJoin(F.broadcast(mism)).orderBy("period")


# --- counts over time -----------------------------------------------------------------------------

def monthly_counts(df: DataFrame, time_col: str = "delivery_time", keep_missing: bool = True) -> DataFrame:
    """Rows per yyyy-MM month, ascending; optionally one NULL-month row counting NULL times."""
    out = df.groupBy(F.date_format(_c(time_col), "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("count"))
    if not keep_missing:
        out = out.filter(F.col("month").isNotNull())
    return out.orderBy(F.col("month").asc_nulls_last())


def yearly_counts(df: DataFrame, time_col: str = "delivery_time", years: Iterable[int] = P.COUNT_YEARS) -> DataFrame:
    """Zero-filled rows per listed year; other years and NULL are not shown."""
    spark = df.sparkSession
    years = [int(y) for y in years]
    domain = spark.createDataFrame([(y,) for y in years], "year bigint")
    counts = (df.select(F.year(_c(time_col)).cast("long").alias("year")).filter(F.col("year").isin(years))
              .groupBy("year").agg(F.count(F.lit(1)).alias("count")))
    return (F.broadcast(domain).join(counts, "year", "left")
            .select("year", F.coalesce("count", F.lit(0)).cast("long").alias("count")).orderBy("year"))


def temporal_columns(df: DataFrame) -> list[str]:
    """Timestamp-typed columns, or columns whose upper-cased name has DATE or TIME, except FLAG_*."""
    out = []
    for f in df.schema.fields:
        up = f.name.upper()
        if up.startswith("FLAG_"):
            continue
        if isinstance(f.dataType, (TimestampNTZType, TimestampType, DateType)) or "DATE" in up or "TIME" in up:
            out.append(f.name)
    return out


def temporal_coverage(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per time column: parsed count, missing count, min and max, all from one aggregate."""
    columns = list(columns) if columns is not None else temporal_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    parsed = {}
    for name in columns:
        dtp = types[name]
        if isinstance(dtp, (TimestampNTZType, TimestampType)):
            parsed[name] = _c(name).cast("timestamp_ntz")
        elif isinstance(dtp, DateType):
            parsed[name] = _c(name).cast("timestamp_ntz")
        elif isinstance(dtp, StringType):
            parsed[name] = parse_timestamp_text(_c(name))
        else:
            parsed[name] = F.lit(None).cast("timestamp_ntz")
    if not columns:
        spark = df.sparkSession
        return spark.createDataFrame([], "column string, parsed bigint, missing bigint, min timestamp_ntz, max timestamp_ntz")
    aggs = []
    for i, name in enumerate(columns):
        p = parsed[name]
        aggs += [F.count(p).alias(f"p{i}"), F.count_if(p.isNull()).alias(f"m{i}"), F.min(p).alias(f"lo{i}"),
                 F.max(p).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column"), F.col(f"p{i}").cast("long").alias("parsed"),
                              F.col(f"m{i}").cast("long").alias("missing"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max")) for i, name in enumerate(columns)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def study_window_check(df: DataFrame, time_col: str, start: dt.datetime = P.WINDOW_START,
                       end: dt.datetime = P.WINDOW_END) -> DataFrame:
    """One row: rows, NULL times, earliest, latest, whether all lie in the window and match its months."""
    t = _c(time_col)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(t.isNull()).alias("missing_times"),
                 F.min(t).alias("earliest"), F.max(t).alias("latest"),
                 F.count_if((t < F.lit(start)) | (t > F.lit(end))).alias("_outside"))
    lo_month = F.lit(start.strftime("%Y-%m"))
    hi_month = F.lit(end.strftime("%Y-%m"))
    ok = (F.col("rows") > 0) & (F.col("missing_times") == 0)
    return agg.select(
        F.col("rows").cast("long").alias("rows"), F.col("missing_times").cast("long").alias("missing_times"),
        F.col("earliest").cast("timestamp_ntz").alias("earliest"), F.col("latest").cast("timestamp_ntz").alias("latest"),
        F.coalesce(ok & (F.col("_outside") == 0), F.lit(False)).alias("within_window"),
        F.coalesce(ok & (F.date_format("earliest", "yyyy-MM") == lo_month) & (F.date_format("latest", "yyyy-MM") == hi_month),
                   F.lit(False)).alias("matches_window"),
    )
