"""Column expressions built from Spark's own functions (no Python UDFs)."""
from queuelens.functions.times import (
    ISO_INSTANT,
    micros_between,
    minutes_between,
    parse_instant,
    report_date,
    report_time,
    shift,
    time_in_queue_text,
)

__all__ = [
    "ISO_INSTANT",
    "micros_between",
    "minutes_between",
    "parse_instant",
    "report_date",
    "report_time",
    "shift",
    "time_in_queue_text",
]
