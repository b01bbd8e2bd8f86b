"""Calendar arithmetic as built-in date expressions: calendar rows, working-day
deadlines and ageing (elapsed parts, calendar tenor, buckets)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def calendar_columns(day: Column) -> list[Column]:
    """Calendar attributes of a date column: parts, period bounds, comparison dates.

    Weeks for week_start/week_end start on Monday; the previous Friday, Saturday and Sunday
    are those of the previous Sunday-first week.
    """
    weekday = F.weekday(day) + 1  # Monday 1 .. Sunday 7
    week_start = F.date_sub(day, F.weekday(day))
    month_start = F.trunc(day, "month")
    quarter_start = F.trunc(day, "quarter")
    year_start = F.trunc(day, "year")
    sunday_week_start = F.date_sub(day, F.dayofweek(day) - 1)
    return [
        day.alias("day"), F.year(day).alias("year"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"), weekday.alias("weekday"), F.dayofyear(day).alias("day_of_year"),
        F.quarter(day).alias("quarter"), week_start.alias("week_start"), F.date_add(week_start, 6).alias("week_end"),
        month_start.alias("month_start"), F.last_day(day).alias("month_end"), quarter_start.alias("quarter_start"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end"), year_start.alias("year_start"),
        F.add_months(month_start, -1).alias("prev_month_start"), F.date_sub(month_start, 1).alias("prev_month_end"),
        F.add_months(quarter_start, -3).alias("prev_quarter_start"),
        F.date_sub(quarter_start, 1).alias("prev_quarter_end"), F.date_sub(year_start, 1).alias("prev_year_end"),
        (day == month_start).alias("is_month_start"), (day == F.last_day(day)).alias("is_month_end"),
        F.date_sub(sunday_week_start, 2).alias("prev_friday"), F.date_sub(sunday_week_start, 1).alias("prev_saturday"),
        F.date_sub(sunday_week_start, 7).alias("prev_sunday"), F.add_months(day, -12).alias("same_day_last_year"),
    ]


def calendar_table(bounds: DataFrame, start: str, end: str) -> DataFrame:
    """One row per day from `start` to `end` (both included) of each bounds row; a reversed
    range gives no rows."""
    days = bounds.select(F.explode(F.when(F.col(start) <= F.col(end),
                                          F.sequence(F.col(start), F.col(end)))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def add_working_days(ts: Column, n: int) -> Column:
    """Move a (wall-clock) timestamp forward day by day, counting only days that land on
    Monday to Friday, until n are counted; the time of day is kept. No holidays."""
    d = F.to_date(ts)
    horizon = F.sequence(F.date_add(d, 1), F.date_add(d, n + 2 * (n // 5) + 3))
    target = F.element_at(F.filter(horizon, lambda x: F.weekday(x) < 5), n)
    return F.timestamp_add("DAY", F.datediff(target, d), ts)


def period_between(start_date: Column, end_date: Column) -> tuple[Column, Column, Column]:
    """Whole calendar years, months and days from start_date to end_date (end >= start)."""
    months = ((F.year(end_date) * 12 + F.month(end_date)) - (F.year(start_date) * 12 + F.month(start_date))
              - F.when(F.dayofmonth(end_date) < F.dayofmonth(start_date), 1).otherwise(0))
    days = F.datediff(end_date, F.add_months(start_date, months))
    return F.floor(months / 12), months % 12, days
