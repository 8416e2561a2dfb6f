"""Calendar periods and high-water marks for incremental loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from portalworks.frames import with_columns, summarise
from portalworks.functions.dates import parse_timestamp
from portalworks.functions.sql import literal, quoted

# Folder name format for each cadence; a week is named after its last day.
PERIOD_PATTERNS = {"weekly": "%Y%m%d", "monthly": "%Y%m", "yearly": "%Y"}


def period_end(cadence: str, period_name: str) -> str:
    """Build an expression for the last day of a named period; null if the cadence or name is invalid."""
    date_exprs = {
        key: f"CAST({parse_timestamp(period_name, pattern)} AS DATE)"
        for key, pattern in PERIOD_PATTERNS.items()
    }
    return f"""CASE {cadence}
        WHEN 'weekly' THEN {date_exprs["weekly"]}
        WHEN 'monthly' THEN last_day({date_exprs["monthly"]})
        WHEN 'yearly' THEN last_day(add_months({date_exprs["yearly"]}, 11)) END"""


def period_begin(cadence: str, end_date: str) -> str:
    """Build an expression for the first day of the period that ends on ``end_date``."""
    return f"""CASE {cadence}
        WHEN 'daily' THEN {end_date}
        WHEN 'weekly' THEN date_sub({end_date}, 6)
        WHEN 'monthly' THEN trunc({end_date}, 'MONTH')
        WHEN 'yearly' THEN trunc({end_date}, 'YEAR') END"""


def list_completed_periods(series_df: DataFrame, as_of: date) -> DataFrame:
    """Expand each row into the periods that follow ``loaded_until`` and end before ``as_of``.

    The input needs ``cadence`` (daily, weekly, monthly or yearly) and ``loaded_until``, the last day
    of the latest loaded period. The output replaces the latter with ``period_begin`` and ``period_end``.
    """
    as_of_expr = literal(as_of)
    period_count = f"""CAST(CASE cadence
        WHEN 'daily' THEN datediff({as_of_expr}, loaded_until) - 1
        WHEN 'weekly' THEN (datediff({as_of_expr}, loaded_until) - 1) DIV 7
        WHEN 'monthly' THEN (year({as_of_expr}) - year(loaded_until)) * 12 + month({as_of_expr}) - month(loaded_until) - 1
        WHEN 'yearly' THEN year({as_of_expr}) - year(loaded_until) - 1 END AS INT)"""
    periods_df = with_columns(
        series_df.selectExpr(
            "*",
            f"explode(IF({period_count} > 0, sequence(1, {period_count}), NULL)) AS _step",
        ),
        period_end="""CASE cadence
            WHEN 'daily' THEN date_add(loaded_until, _step)
            WHEN 'weekly' THEN date_add(loaded_until, 7 * _step)
            WHEN 'monthly' THEN last_day(add_months(loaded_until, _step))
            WHEN 'yearly' THEN make_date(year(loaded_until) + _step, 12, 31) END""",
    )
    other_columns = (
        quoted(name) for name in series_df.columns if name != "loaded_until"
    )
    return periods_df.selectExpr(
        *other_columns,
        f"{period_begin('cadence', 'period_end')} AS period_begin",
        "period_end",
    )


def last_completed_month(as_of: date) -> str:
    """Return the latest month that ended before ``as_of``, formatted as yyyyMM."""
    return f"{as_of.replace(day=1) - timedelta(days=1):%Y%m}"


def high_water_mark(df: DataFrame, expr: str, default: object = None) -> object:
    """Return the maximum value of an expression, or ``default`` if there is none."""
    max_value = summarise(df, mark=f"max({expr})").first().mark
    return default if max_value is None else max_value


def list_delivery_dates(feed_df: DataFrame, date_column: str) -> list[date]:
    """Return a feed's distinct delivery dates, oldest first. The calendar bounds how many are collected."""
    dates_df = feed_df.selectExpr(quoted(date_column)).dropna().distinct()
    return sorted(delivery_date for (delivery_date,) in dates_df.collect())


def filter_by_delivery_date(
    feed_df: DataFrame, date_column: str, delivery_date: date | None
) -> DataFrame:
    return feed_df.filter(f"{quoted(date_column)} = {literal(delivery_date)}")


def filter_expired_folders(
    folders_df: DataFrame, name_column: str, as_of: date, retention_days: int
) -> DataFrame:
    """Return the folders named yyyy-MM-dd that are older than ``retention_days``, adding ``age_days``."""
    is_date = f"{quoted(name_column)} RLIKE " + literal(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
    age_expr = f"CASE WHEN {is_date} THEN datediff({literal(as_of)}, try_cast({quoted(name_column)} AS DATE)) END"
    return with_columns(folders_df, age_days=age_expr).filter(
        f"age_days > {retention_days}"
    )
