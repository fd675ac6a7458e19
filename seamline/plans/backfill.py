"""Resumable backfill that runs the range refresh over the full history, one month at a time."""

import calendar
import datetime as dt
import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.dates import date_literal, month_start
from seamline.operators.scans import is_partitioned_by_month
from seamline.plans.refresh import range_batch, validate_and_load
from seamline.sources import tables
from seamline.sources.literals import create_literal_df
from seamline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backfill:
    """A single backfill run that resumes using only the progress table.

    A month is marked complete only after it is written. If a run stops in between, the month stays pending
    and the next run overwrites its dates, so no date is lost or duplicated.
    """

    warehouse: Warehouse
    logs: DataFrame
    sensors: DataFrame
    weather: DataFrame | None
    run_at: dt.datetime

    def run(self) -> Table:
        """Backfill all pending months."""
        for month in self.months():
            log.info("Backfilled %s", month.strftime("%Y-%m"))
        return self.warehouse.table(tables.BACKFILL_METRICS)

    def months(self) -> Iterator[dt.date]:
        """Process pending months, oldest first, yielding each after it is written but before it is marked complete."""
        table = self.warehouse.table(tables.BACKFILL_METRICS)
        progress = self.warehouse.table(tables.BACKFILL_PROGRESS)
        completed_months, last_run_no = (
            progress.read()
            .agg(F.collect_set("finished_month"), F.max("run_no"))
            .first()
        )
        run_no = (last_run_no or 0) + 1

        def record_progress(month: dt.date | None) -> None:
            progress.append_rows(
                create_literal_df(
                    self.warehouse.spark, [(month, run_no)], progress.spec.schema
                )
            )

        # A row with a null month marks the start of a run, so run numbers are never reused.
        record_progress(None)
        log_months = (
            self.logs.select("date")
            .distinct()
            .agg(F.collect_set(month_start("date")))
            .first()[0]
        )
        for month, batch in self._batches(
            sorted(set(log_months) - set(completed_months))
        ):
            validate_and_load(
                self.warehouse,
                table,
                batch.withColumn("run_no", F.lit(run_no)),
                self.run_at,
            )
            yield month
            record_progress(month)

    def _batches(self, months: list[dt.date]) -> Iterator[tuple[dt.date, DataFrame]]:
        """Yield each month with its metrics, scanning the readings only once overall.

        Partitioned readings are read one month at a time. Flat files would need a full scan per month,
        so all months are precomputed together and persisted for this run and any run that resumes it.
        """
        if is_partitioned_by_month(self.sensors):
            yield from ((month, self._compute(month, month)) for month in months)
        elif months:
            precomputed = self.warehouse.table(tables.BACKFILL_PRECOMPUTED)
            computed_months = (
                precomputed.read().agg(F.collect_set(month_start("date"))).first()[0]
            )
            if missing_months := [
                month for month in months if month not in computed_months
            ]:
                precomputed.replace_dates(
                    self._compute(missing_months[0], missing_months[-1])
                )
            yield from (
                (
                    month,
                    precomputed.read().filter(
                        month_start("date") == date_literal(month)
                    ),
                )
                for month in months
            )

    def _compute(self, first_month: dt.date, last_month: dt.date) -> DataFrame:
        last_day = last_month.replace(
            day=calendar.monthrange(last_month.year, last_month.month)[1]
        )
        return range_batch(self.logs, self.sensors, self.weather, first_month, last_day)
