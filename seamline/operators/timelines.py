"""Machine state timelines built from sensor readings in timestamp order.

Readings can be heavily skewed toward one machine, so no window partition holds a machine's full history.
Each machine-day is processed independently, and a second window then merges results across days using
one or two summary rows per day.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seamline.cluster.scratch import written
from seamline.cluster.session import setting
from seamline.functions.dates import (
    calendar_date,
    interval_to_seconds,
    midnight,
    seconds_between,
)
from seamline.functions.measures import has_alert, is_active

ONE_DAY = dt.timedelta(days=1)

# Date comes first because Spark sorts fastest when key prefixes differ, and IDs usually share a prefix.
_MACHINE_DAY_KEY = ("date", "equipment_id")


def find_downtime_episodes(sensors: DataFrame) -> DataFrame:
    """Group each machine's consecutive timestamps with no active reading into episodes, with their resume times."""
    return _sessionize_downtime(
        _aggregate_by_timestamp(sensors, is_up=is_active(), had_alert=has_alert())
    ).drop("was_up_before")


def find_runs_between_maintenance(sensors: DataFrame) -> DataFrame:
    """Return each machine's runs between maintenance periods, with floored ``run_hours`` and an ``ended`` flag.

    An open run is measured up to the machine's last timestamp.
    """
    # On a day without maintenance, a run can only start at the first timestamp or be cut off at the last.
    states_df = _aggregate_by_timestamp(
        sensors, shorten_quiet_days=True, is_up=_in_maintenance()
    )
    episodes_df = _sessionize_downtime(states_df.withColumn("had_alert", F.lit(False)))
    run_seconds = seconds_between(
        F.col("started_at"), F.coalesce("resumed_at", "last_down_at")
    )
    runs_df = episodes_df.filter("was_up_before").select(
        "equipment_id",
        F.floor(run_seconds / 3600).alias("run_hours"),
        F.col("resumed_at").isNotNull().alias("ended"),
    )
    # With this many groups, collect_set falls back to sort-based aggregation; using it from the start saves memory.
    with setting(
        sensors.sparkSession, "spark.sql.execution.useObjectHashAggregateExec", "false"
    ):
        return written(runs_df)


def compute_time_weighted_utilization(
    sensors: DataFrame, max_state_duration: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Compute daily utilization per machine, weighted by elapsed time instead of reading count.

    Each state is carried forward to the next timestamp, capped at ``max_state_duration`` (at most one day).
    Time past midnight counts toward the next date, and a machine's last timestamp has zero duration.
    """
    if max_state_duration > ONE_DAY:
        raise ValueError("A state cannot be held for more than a day")
    ts = F.col("timestamp")
    next_ts = F.col("following")
    zero_interval = F.lit(dt.timedelta(0))

    def get_state_duration(start: Column) -> Column:
        return F.least(
            F.coalesce(next_ts - start, zero_interval), F.lit(max_state_duration)
        )

    daily_df = (
        _aggregate_by_timestamp(sensors, is_up=is_active())
        .withColumn(
            "following",
            F.lead(ts).over(Window.partitionBy(*_MACHINE_DAY_KEY).orderBy(ts)),
        )
        .withColumn("held", get_state_duration(ts))
        .groupBy(*_MACHINE_DAY_KEY)
        .agg(
            F.sum("held").alias("covered"),
            F.sum(F.when(F.col("is_up"), F.col("held")).otherwise(zero_interval)).alias(
                "active"
            ),
            F.min(ts).alias("first_at"),
            F.max(ts).alias("last_at"),
            F.bool_or(next_ts.isNull() & F.col("is_up")).alias("ends_up"),
        )
    )

    def build_allocation(
        date: Column, tail: Column, covered: Column, active: Column
    ) -> Column:
        active_tail = F.when(F.col("ends_up"), tail).otherwise(zero_interval)
        return F.struct(
            date.alias("date"),
            (covered + tail).alias("covered"),
            (active + active_tail).alias("active"),
        )

    # The tail is the duration of a day's last state, split at midnight between two dates.
    next_date = F.date_add("date", 1)
    same_day_tail = F.least("tail", midnight(next_date) - F.col("last_at"))
    allocations = F.array(
        build_allocation(
            F.col("date"), same_day_tail, F.col("covered"), F.col("active")
        ),
        build_allocation(
            next_date, F.col("tail") - same_day_tail, zero_interval, zero_interval
        ),
    )
    return (
        daily_df.withColumn(
            "following",
            F.lead("first_at").over(Window.partitionBy("equipment_id").orderBy("date")),
        )
        .withColumn("tail", get_state_duration(F.col("last_at")))
        .select("equipment_id", F.inline(allocations))
        .filter(F.col("covered") > zero_interval)
        .groupBy("equipment_id", "date")
        .agg(
            interval_to_seconds(F.sum("covered")).alias("covered_seconds"),
            interval_to_seconds(F.sum("active")).alias("active_seconds"),
        )
        .withColumn(
            "utilization", 100 * F.col("active_seconds") / F.col("covered_seconds")
        )
    )


def silence_gaps(
    sensors: DataFrame, gap_threshold: dt.timedelta = ONE_DAY
) -> DataFrame:
    """Find gaps in each machine's readings longer than ``gap_threshold`` (at least one day).

    These gaps always cross a date boundary, so only each day's first and last readings are needed. The gap
    after a machine's last reading is measured to the latest reading of any machine, and has a null end.
    """
    if gap_threshold < ONE_DAY:
        raise ValueError("Only silences of a day or more can be found")
    by_machine_day = sensors.groupBy("equipment_id", calendar_date().alias("date"))
    daily_df = written(
        by_machine_day.agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("silent_from"),
        )
    )
    next_ts = F.lead("first_at").over(
        Window.partitionBy("equipment_id").orderBy("date")
    )
    latest_ts = daily_df.agg(F.max("silent_from")).scalar()
    return (
        daily_df.select("equipment_id", "silent_from", next_ts.alias("silent_until"))
        .withColumn(
            "silent_seconds",
            seconds_between(
                F.col("silent_from"), F.coalesce("silent_until", latest_ts)
            ),
        )
        .filter(F.col("silent_seconds") > gap_threshold.total_seconds())
    )


def maintenance_delays(
    sensors: DataFrame, max_delay: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Match each alert to the machine's next maintenance reading, or null if there is none within ``max_delay``."""
    flags = {"is_alert": has_alert(), "in_maintenance": _in_maintenance()}
    states_df = written(
        _aggregate_by_timestamp(
            sensors.filter(has_alert() | _in_maintenance()), **flags
        )
    )
    events_df = states_df.withColumn(
        "serviced_at", F.when(F.col("in_maintenance"), F.col("timestamp"))
    )

    # A running minimum in descending time order finds the next maintenance in one pass.
    rest_of_day_window = Window.partitionBy(*_MACHINE_DAY_KEY).orderBy(
        F.desc("timestamp")
    )
    later_days_window = _preceding_rows(
        Window.partitionBy("equipment_id").orderBy(F.desc("date"))
    )
    alerts_df = events_df.withColumn(
        "same_day", F.min("serviced_at").over(rest_of_day_window)
    ).filter("is_alert")
    later_maintenance_df = (
        events_df.groupBy(*_MACHINE_DAY_KEY)
        .agg(
            F.min("serviced_at").alias("first_service"),
            F.bool_or("is_alert").alias("any_alert"),
        )
        .withColumn("later_day", F.min("first_service").over(later_days_window))
        .filter("any_alert")
    )
    next_maintenance_ts = F.coalesce("same_day", "later_day")
    delay = seconds_between(F.col("timestamp"), next_maintenance_ts)
    is_within_max_delay = delay <= max_delay.total_seconds()
    return alerts_df.join(later_maintenance_df, list(_MACHINE_DAY_KEY)).select(
        "equipment_id",
        F.col("timestamp").alias("alert_at"),
        F.when(is_within_max_delay, next_maintenance_ts).alias("maintenance_at"),
        F.when(is_within_max_delay, delay).alias("delay_seconds"),
    )


def _sessionize_downtime(states_df: DataFrame) -> DataFrame:
    """Group each machine's consecutive timestamps where ``is_up`` is false into episodes (gaps and islands)."""
    is_up, ts = F.col("is_up"), F.col("timestamp")
    day_window = Window.partitionBy(*_MACHINE_DAY_KEY).orderBy(ts)
    # A segment is zero or more consecutive down rows within a day, plus the up row that closes it, if any.
    segment_cols = {
        "piece_no": F.count_if(is_up).over(_preceding_rows(day_window)),
        "was_up": F.lag(is_up, 1, False).over(day_window),
    }
    segments_df = (
        states_df.withColumns(segment_cols)
        .filter(~(is_up & F.col("was_up")))
        .groupBy(*_MACHINE_DAY_KEY, "piece_no")
        .agg(
            F.min(F.when(~is_up, ts)).alias("started_at"),
            F.max(F.when(~is_up, ts)).alias("last_down_at"),
            F.max(F.when(is_up, ts)).alias("resumed_at"),
            F.count_if(~is_up).alias("instants"),
            F.bool_or(~is_up & F.col("had_alert")).alias("had_alert"),
        )
    )
    # Only a day's first segment and an open segment can merge across days; the rest stay partitioned by date.
    is_self_contained = (F.col("piece_no") > 0) & F.col("resumed_at").isNotNull()
    prior_segments_window = _preceding_rows(
        Window.partitionBy("equipment_id", "whole_on").orderBy("date", "piece_no")
    )
    return (
        segments_df.withColumn("whole_on", F.when(is_self_contained, F.col("date")))
        .withColumn("episode_no", F.count("resumed_at").over(prior_segments_window))
        .groupBy("equipment_id", "whole_on", "episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_down_at").alias("last_down_at"),
            F.max("resumed_at").alias("resumed_at"),
            F.sum("instants").alias("instants"),
            seconds_between(F.min("started_at"), F.max("resumed_at")).alias(
                "down_seconds"
            ),
            F.bool_or("had_alert").alias("had_alert"),
        )
        .filter(F.col("instants") > 0)
        .withColumn(
            "was_up_before", F.col("whole_on").isNotNull() | (F.col("episode_no") > 0)
        )
        .drop("whole_on", "episode_no")
    )


def _in_maintenance() -> Column:
    return F.col("status").eqNullSafe("maintenance")


def _aggregate_by_timestamp(
    sensors: DataFrame, shorten_quiet_days: bool = False, **flags: Column
) -> DataFrame:
    """Return one row per machine and timestamp, with its ``date`` and each flag OR-ed across its readings.

    With ``shorten_quiet_days``, a machine-day with no flag set keeps only its first and last timestamps. In this
    mode each task shuffles one row per machine-day, holding its distinct times. Duplicates are still combined
    map-side, and downstream per-day windows need no second shuffle.
    """
    if not shorten_quiet_days:
        flag_aggs = [F.bool_or(flag).alias(name) for name, flag in flags.items()]
        return (
            sensors.groupBy("equipment_id", "timestamp")
            .agg(*flag_aggs)
            .withColumn("date", calendar_date())
        )
    day_start = midnight(F.col("date"))
    time = F.col("time")
    times = F.col("times")
    # collect_set drops nulls, so a null timestamp is encoded as a zero offset on a null date.
    time_of_day = F.coalesce(F.col("timestamp") - day_start, F.lit(dt.timedelta(0)))
    times_by_flag = {name: F.col(f"{name}_times") for name in flags}
    daily_df = (
        sensors.withColumn("date", calendar_date())
        .withColumns({"time": time_of_day, **flags})
        .groupBy(*_MACHINE_DAY_KEY)
        .agg(
            F.collect_set(time).alias("times"),
            *(
                F.collect_set(F.when(F.col(name), time)).alias(f"{name}_times")
                for name in flags
            ),
        )
    )
    has_no_flags = F.size(F.concat(*times_by_flag.values())) == 0
    boundary_times = F.array(F.array_min(times), F.array_max(times))
    daily_df = daily_df.withColumn(
        "times", F.when(has_no_flags, F.array_distinct(boundary_times)).otherwise(times)
    )
    for name, flagged_times in times_by_flag.items():
        # Split each row in two: the times where this flag is set and the times where it is not.
        matching_times = F.when(
            F.col(name), F.array_intersect(times, flagged_times)
        ).otherwise(F.array_except(times, flagged_times))
        daily_df = daily_df.withColumn(
            name, F.explode(F.lit([True, False]))
        ).withColumn("times", matching_times)
    states_df = daily_df.withColumn("time", F.explode(times))
    return states_df.select(
        "equipment_id", (day_start + time).alias("timestamp"), *flags, "date"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
