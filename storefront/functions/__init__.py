"""Column expressions shared by the jobs; all built-in, so they stay in generated code."""

from storefront.functions.times import parse_event_time, utc_date, utc_hour, delay_hours
from storefront.functions.draws import uniform01, uniform_int, pick

__all__ = [
    "parse_event_time", "utc_date", "utc_hour", "delay_hours",
    
    "uniform01", "uniform_int", "pick",
]
