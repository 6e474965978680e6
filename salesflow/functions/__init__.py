"""Column expressions built only from Spark's built-in functions."""

from salesflow.functions.money import display_money, line_total, money_text, parse_money_text
from salesflow.functions.text import key_text, normalized_category, serving_key
from salesflow.functions.times import (
    clock_or_na,
    date_key,
    date_of_key,
    month_name,
    parse_event_time,
    parse_serving_time,
    serving_time_text,
    utc_date,
    weekday_name,
    year_month_of_key,
)

__all__ = [
    "clock_or_na",
    "date_key",
    "date_of_key",
    "display_money",
    "key_text",
    "line_total",
    "money_text",
    "month_name",
    "normalized_category",
    "parse_event_time",
    "parse_money_text",
    "parse_serving_time",
    "serving_key",
    "serving_time_text",
    "utc_date",
    "weekday_name",
    "year_month_of_key",
]
