"""Display text for charts and tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_funnel_caption(pct_col: str, count_col: str) -> Column:
    """Format an integer percentage (rounded half to even) above a count such as 'n=1,234'."""
    return F.expr(
        rf"concat(bigint(bround({pct_col})), '%\n\nn=', format_number({count_col}, 0))"
    )


def format_week_title(week_end_col: str) -> Column:
    """A title like 'week ending 06-Aug-2023'."""
    return F.expr(f"'week ending ' || date_format({week_end_col}, 'dd-MMM-yyyy')")


def odds_text(odds_col: str) -> Column:
    """Format odds to one decimal place. Null odds mean that no records were present and are shown as 'inf'."""
    return F.expr(f"coalesce(format_number({odds_col}, 1), 'inf')")


def format_p_value(p_value_col: str) -> Column:
    """Format a p-value to two significant digits without trailing zeros, such as '0.00012' or '3e-07'."""
    return F.expr(
        rf"regexp_replace(format_string('%.2g', {p_value_col}), r'(?:\.0+|(\.\d*[1-9])0+)(?=e|$)', '$1')"
    )
