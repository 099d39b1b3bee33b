"""Business-rule column expressions.

Every function returns a ``Column`` built from Spark's built-in functions, so
the rules stay inside whole-stage code generation.  Money is ``decimal(19,4)``
and all arithmetic is exact decimal arithmetic; nothing passes through doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
RATING = "decimal(2,1)"
MEAN_RATING = "decimal(4,2)"

# Open end and status values of row versions.
FAR_FUTURE = dt.datetime(9999, 12, 31)
CURRENT = "Current"
EXPIRED = "Expired"

# Product style codes and their labels; any other code, or none, is "Unavailable".
STYLE_LABELS = {"w": "Women", "m": "Men", "u": "Universal"}
UNAVAILABLE = "Unavailable"
STYLE_DOMAIN = ("Women", "Men", "Universal", "Unavailable")

# Trend markers of the yearly associate comparison.
TREND_UP, TREND_DOWN, TREND_SAME, TREND_FIRST = "+", "-", "=", "N/A"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (no time zone is ever applied)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def name_key(c: Column | str) -> Column:
    """Comparison key of a name or code: ignores case and trailing blanks, keeps accents."""
    return F.lower(F.rtrim(col(c)))


def style_label(code: Column | str) -> Column:
    """Style code to label, ignoring case and trailing blanks."""
    k = name_key(code)
    expr = F.when(k == "w", F.lit(STYLE_LABELS["w"]))
    expr = expr.when(k == "m", F.lit(STYLE_LABELS["m"])).when(k == "u", F.lit(STYLE_LABELS["u"]))
    return expr.otherwise(F.lit(UNAVAILABLE))


def fiscal_year(d: Column | str, start_month: int = 6) -> Column:
    """Fiscal year named for the calendar year it starts in."""
    d = col(d)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def fiscal_quarter(d: Column | str, start_month: int = 6) -> Column:
    """Quarter of the fiscal year: the start month and the two after it are quarter 1."""
    months_in = F.pmod(F.month(col(d)) - F.lit(start_month), F.lit(12))
    return (F.floor(months_in / 3) + 1).cast("int")


def strategy_cycle(d: Column | str, start: dt.date, years: int = 3) -> Column:
    """Blocks of ``years`` calendar years counted from the year of ``start``, from 1.

    The year difference is the number of new years crossed, so December 31 and
    the following January 1 lie one year apart.
    """
    return (F.floor((F.year(col(d)) - F.lit(start.year)) / years) + 1).cast("int")


def days_on_market(sell_start: Column | str, sell_end: Column | str, as_of: Column) -> Column:
    """Midnights crossed from sell start to sell end, or to ``as_of`` while on sale."""
    return F.datediff(F.coalesce(F.to_date(col(sell_end)), F.to_date(as_of)), F.to_date(col(sell_start)))


def trend(change: Column | str) -> Column:
    change = col(change)
    return (
        F.when(change.isNull(), F.lit(TREND_FIRST))
        .when(change > 0, F.lit(TREND_UP))
        .when(change < 0, F.lit(TREND_DOWN))
        .otherwise(F.lit(TREND_SAME))
    )


def ratio_ten_thousandths(num: str, den: str) -> Column:
    """``num / den`` truncated toward zero to 4 places, as a count of 1/10000 units.

    ``num`` and ``den`` name decimal columns.  Null when ``den`` is null or 0.
    ``div`` on decimals is exact integral division, so no intermediate
    rounding happens (200/300 gives 6666, -250/500 gives -5000).
    """
    return F.expr(f"CASE WHEN `{den}` IS NULL OR `{den}` = 0 THEN CAST(NULL AS BIGINT) "
                  f"ELSE (`{num}` * 10000) div `{den}` END")


def percent_text_from_ten_thousandths(q: Column | str) -> Column:
    """1/10000 units written as a percentage with two decimals: 6666 -> '66.66%'."""
    q = col(q)
    pct = (q.cast("decimal(20,0)") / F.lit(100)).cast("decimal(22,2)")
    return F.when(q.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.format_number(pct, 2), F.lit("%")))


def percent_text(rate: Column | str) -> Column:
    """A rate with at most four decimals written as a percentage: 0.0150 -> '1.50%'."""
    rate = col(rate)
    pct = (rate * 100).cast("decimal(24,2)")
    return F.when(rate.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.format_number(pct, 2), F.lit("%")))


def mean_rating(sum_tenths: str, count: str) -> Column:
    """Mean of ratings given as their sum in tenths and their count, rounded half up to 2 places.

    ``sum_tenths`` and ``count`` name bigint columns.  Exact integer division
    keeps the result right for any number of ratings:
    hundredths = (20*|S| + c) div (2*c), signed like S; null without ratings.
    """
    s, c = f"`{sum_tenths}`", f"`{count}`"
    hundredths = f"((abs({s}) * 20 + {c}) div (2 * {c}))"
    return F.expr(
        f"CASE WHEN {c} IS NULL OR {c} = 0 THEN CAST(NULL AS {MEAN_RATING}) "
        f"ELSE CAST(CAST(CASE WHEN {s} < 0 THEN -{hundredths} ELSE {hundredths} END AS DECIMAL(20,0)) / 100 "
        f"AS {MEAN_RATING}) END"
    )


def rating_tenths(rating: Column | str) -> Column:
    """A ``decimal(2,1)`` rating as a whole number of tenths."""
    return (col(rating) * 10).cast("bigint")


def round_money(c: Column | str) -> Column:
    """Round half up to 4 places and store as money."""
    return F.round(col(c), 4).cast(MONEY)


def line_gross_discount(unit_price: Column | str, discount: Column | str, qty: Column | str) -> Column:
    """(unit price x discount rate, rounded half up to 4 places) x quantity, exact."""
    return F.round(col(unit_price) * col(discount), 4) * col(qty)


def line_profit(line_total: Column | str, qty: Column | str, standard_cost: Column | str) -> Column:
    """Line total minus quantity x standard cost, exact."""
    return col(line_total) - col(qty) * col(standard_cost)


def fits_integer(text: Column) -> Column:
    """Text is an optionally signed integer that fits a bigint."""
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()


def fits_rating(text: Column) -> Column:
    """Text is a decimal number with a point as separator that fits decimal(2,1) exactly."""
    exact = text.try_cast("decimal(38,18)")
    narrowed = text.try_cast(RATING)
    return (
        text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
        & narrowed.isNotNull()
        & exact.isNotNull()
        & (exact == narrowed.cast("decimal(38,18)"))
    )
