"""Column expressions: sale-time parsing, price cleaning and calendar labels."""

from tillcraft.functions.calendar import (
    day_name,
    day_type,
    half_year,
    month_label,
    quarter_label,
    season,
)
from tillcraft.functions.parsing import parse_price, parse_sale_time, strip_ws

__all__ = [
    "day_name", "day_type", "half_year", "month_label", "quarter_label", "season",
    "parse_price", "parse_sale_time", "strip_ws",
]
