"""Line rules for the raw text feeds.

Both feeds split a line at every single space; empty tokens count, so doubled or
leading spaces shift later tokens, and tabs do not split.

CPU line ``<epoch seconds> <host> <core> <usage>``: good when there are at least
four tokens and token 3 is a number once surrounding spaces, tabs and carriage
returns are removed. Token 0 never makes a line bad; it becomes ``event_time``
only when it is an optionally negative run of digits.

Traffic line ``<local ISO time> <channel> <bytes>``: *untimed-good* when there are
at least three tokens and token 2 is an optionally signed run of digits within the
signed 64-bit range (no white space allowed). *Timed-good* additionally needs token
0 to be ``yyyy-MM-ddTHH:mm`` with optional ``:ss`` and optional ``.`` plus up to nine
digits, naming a real date and time; it is read at a fixed offset (``+08:00`` by
default) and cut to whole seconds.

All rules are plain JVM column expressions, so parsing stays inside whole-stage
code generation and runs wherever the scan runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token 3 of a CPU line after trimming: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent; or NaN; or signed Infinity.
# Patterns end in \z, the very end of the token: a Java ``$`` would also accept a
# token that ends in a carriage return.
CPU_NUMBER_PATTERN = r"^[ \t\r]*([+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)[ \t\r]*\z"
CPU_EPOCH_PATTERN = r"^-?[0-9]+\z"
TRAFFIC_BYTES_PATTERN = r"^[+-]?[0-9]+\z"
TRAFFIC_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"
DEFAULT_LOCAL_OFFSET = "+08:00"

# The last whole second that a microsecond timestamp can hold, either side of 1970.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def tokens(line: Column | str = "line") -> Column:
    """Split at every single space, keeping empty and trailing tokens."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def _tok(toks: Column, i: int) -> Column:
    # get() gives null past the end instead of raising under ANSI mode.
    return F.get(toks, i)


def _rlike(c: Column, pattern: str) -> Column:
    return F.coalesce(c.rlike(pattern), F.lit(False))


# ---------------------------------------------------------------- CPU lines


def cpu_line_fields(line: Column | str = "line") -> dict[str, Column]:
    """Columns of the CPU line rule: ``good``, ``reason`` and typed fields.

    ``reason`` is null for good lines, else the first failing check:
    ``empty``, ``missing_token`` or ``bad_usage``.
    """
    c = F.col(line) if isinstance(line, str) else line
    toks = tokens(c)
    n = F.size(toks)
    usage_tok = _tok(toks, 3)
    usage_ok = _rlike(usage_tok, CPU_NUMBER_PATTERN)
    good = (n >= 4) & usage_ok
    reason = (
        F.when(c == "", F.lit("empty"))
        .when(n < 4, F.lit("missing_token"))
        .when(~usage_ok, F.lit("bad_usage"))
    )
    trimmed = F.regexp_replace(usage_tok, r"^[ \t\r]+|[ \t\r]+$", "")
    usage = F.when(good, trimmed.try_cast("double"))
    epoch_tok = _tok(toks, 0)
    epoch = F.when(_rlike(epoch_tok, CPU_EPOCH_PATTERN), epoch_tok.try_cast("long"))
    event_time = F.when(epoch.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch))
    return {
        "good": good,
        "reason": reason,
        "event_time": event_time,
        "host": _tok(toks, 1),
        "cpu": _tok(toks, 2),
        "usage": usage,
    }


# ------------------------------------------------------------ traffic lines


def traffic_line_fields(line: Column | str = "line", offset: str = DEFAULT_LOCAL_OFFSET) -> dict[str, Column]:
    """Columns of the traffic line rules.

    ``untimed_good`` and ``timed_good`` are booleans; ``reason`` is null for
    timed-good lines, else ``empty``, ``missing_token``, ``bad_bytes`` or
    ``bad_time``. ``event_time`` is null where the timed rule fails.
    """
    c = F.col(line) if isinstance(line, str) else line
    toks = tokens(c)
    n = F.size(toks)
    bytes_tok = _tok(toks, 2)
    bytes_val = F.when(_rlike(bytes_tok, TRAFFIC_BYTES_PATTERN), bytes_tok.try_cast("long"))
    untimed_good = (n >= 3) & bytes_val.isNotNull()
    time_tok = _tok(toks, 0)
    # A cast needs seconds and costs far less than parsing by a format.
    seconds = F.when(F.length(time_tok) > 16, F.substring(time_tok, 17, 3)).otherwise(":00")
    whole_seconds = F.when(
        _rlike(time_tok, TRAFFIC_TIME_PATTERN),
        F.concat(F.substring(time_tok, 1, 16), seconds, F.lit(offset)).try_cast("timestamp"),
    )
    timed_good = untimed_good & whole_seconds.isNotNull()
    reason = (
        F.when(c == "", F.lit("empty"))
        .when(n < 3, F.lit("missing_token"))
        .when(~untimed_good, F.lit("bad_bytes"))
        .when(~timed_good, F.lit("bad_time"))
    )
    return {
        "untimed_good": untimed_good,
        "timed_good": timed_good,
        "reason": reason,
        "event_time": F.when(timed_good, whole_seconds),
        "channel": _tok(toks, 1),
        "bytes": F.when(untimed_good, bytes_val),
    }
