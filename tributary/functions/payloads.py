"""Column expressions for message payloads: UTF-8 and base64 decoding.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never fails a task on bad input; bad input becomes null and
callers route it to an error output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 (RFC 4648 section 4): groups of four from the 64-letter alphabet,
# with '=' padding only in the final group.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# The text the message log stores when a message carries no payload.
ABSENT_PAYLOAD_TEXT = "None found"


def utf8_text(data: Column) -> Column:
    """Bytes read as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def is_strict_base64(text: Column) -> Column:
    return text.rlike(STRICT_BASE64)


def base64_bytes(text: Column) -> Column:
    """Standard base64 text decoded to bytes; null unless the text is strict base64."""
    return F.when(is_strict_base64(text), F.try_to_binary(text, F.lit("base64")))


def decode_payloads(
    data: Column,
    base64: bool = False,
    default: str | None = ABSENT_PAYLOAD_TEXT,
) -> Column:
    """Raw (binary) or base64 (string) payloads to UTF-8 text.

    An absent payload gives ``default``; an empty one stays ''. A payload that is not
    valid base64 or UTF-8 gives null, which callers treat as a reject.
    """
    raw = base64_bytes(data) if base64 else data
    text = utf8_text(raw)
    if default is None:
        return text
    return F.when(data.isNull(), F.lit(default)).otherwise(text)


def payload_problem(data: Column, max_chars: int | None = None) -> Column:
    """Why a base64 text payload cannot be logged, or null when it can.

    An absent payload is fine (it is logged as the absent-payload text).
    """
    raw = base64_bytes(data)
    text = utf8_text(raw)
    reason = (
        F.when(data.isNull(), F.lit(None))
        .when(~is_strict_base64(data), F.lit("payload is not standard base64"))
        .when(text.isNull(), F.lit("decoded payload is not valid UTF-8"))
    )
    if max_chars is not None:
        reason = reason.when(
            F.char_length(text) > max_chars,
            F.lit(f"decoded payload is longer than {max_chars} characters"),
        )
    return reason.cast("string")
