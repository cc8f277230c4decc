"""Strict JSON parsing of change messages.

Spark's JSON readers accept single quotes, trailing text after the object and other lenient
forms, so strict RFC 8259 parsing runs in a vectorized pandas function. Numbers are kept as
written (``1.50`` stays ``1.50``).
"""

from __future__ import annotations

import decimal
import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


class _Number(str):
    """A JSON number as written."""


def _json(v) -> str:
    """A parsed value as compact JSON, numbers as written."""
    if isinstance(v, _Number):
        return v
    if isinstance(v, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _text(v):
    """JSON value as text: strings and numbers as written, null as None, others as JSON.

    A surrogate without its pair is not a character and becomes U+FFFD.
    """
    if v is None:
        return None
    text = v if isinstance(v, str) else _json(v)
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def parse_object(text: str | None):
    """The JSON object in ``text``, or None when it is not exactly one strict JSON object.

    Values nested too deeply to read are malformed too.
    """
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def change_fields(text: str | None) -> tuple:
    """``(ok, table, type, data)`` of one message; all but ``ok`` are None if it is malformed."""
    obj = parse_object(text)
    if obj is None:
        return False, None, None, None
    data = obj.get("data")
    try:
        return True, _text(obj.get("table")), _text(obj.get("type")), (
            {_text(k): _text(v) for k, v in data.items()} if isinstance(data, dict) else None)
    except RecursionError:
        return False, None, None, None


@F.pandas_udf(CHANGE_TYPE)
def parse_change(values: pd.Series) -> pd.DataFrame:
    """Strictly parse change messages: ``ok``, the ``table`` and ``type`` texts and ``data``."""
    return pd.DataFrame([change_fields(text) for text in values], columns=["ok", "table", "type", "data"])


def number_in_data(name: str):
    """A function of message texts: the number called ``name`` in ``data`` as written, else null.

    A number in quotes is a string, not a number.
    """
    @F.pandas_udf(T.StringType())
    def number(values: pd.Series) -> pd.Series:
        found = ((parse_object(text) or {}).get("data") for text in values)
        numbers = (data.get(name) if isinstance(data, dict) else None for data in found)
        return pd.Series([str(n) if isinstance(n, _Number) else None for n in numbers], dtype="object")

    return number


CENT = decimal.Decimal("0.01")
EXACT = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP)
MOST_CENTS = decimal.Decimal(10) ** 36


def amount_of(data, quantity: str, price: str) -> decimal.Decimal | None:
    """``quantity`` times ``price`` to the cent, half up; None unless both are numbers and the result fits 38 digits."""
    factors = [data.get(name) if isinstance(data, dict) else None for name in (quantity, price)]
    if not all(isinstance(f, _Number) for f in factors):
        return None
    try:
        amount = EXACT.quantize(EXACT.multiply(*map(decimal.Decimal, factors)), CENT)
    except decimal.DecimalException:
        return None
    return amount if abs(amount) < MOST_CENTS else None


def amount_in_data(quantity: str, price: str):
    """A function of message texts: the exact amount that two numbers in ``data`` give, else null."""
    @F.pandas_udf(T.DecimalType(38, 2))
    def amount(values: pd.Series) -> pd.Series:
        found = ((parse_object(text) or {}).get("data") for text in values)
        return pd.Series([amount_of(data, quantity, price) for data in found], dtype="object")

    return amount
