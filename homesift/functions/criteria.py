"""Read the six search criteria out of a model reply's JSON text.

The JSON must be exactly one object under RFC 8259: double-quoted strings, no trailing
comma, no NaN or Infinity, nothing after the closing brace. Spark's JSON reader is more
forgiving on each of these points, so this one check runs as a vectorised (Arrow-batched)
pandas UDF around the standard-library parser; everything around it stays in Spark.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

CRITERIA_KEYS = ("budget", "state", "city", "beds", "baths", "sqft")

CRITERIA_TYPE = StructType([
    StructField("status", StringType()),
    StructField("budget", LongType()),
    StructField("state", StringType()),
    StructField("city", StringType()),
    StructField("beds", IntegerType()),
    StructField("baths", DoubleType()),
    StructField("sqft", IntegerType()),
    StructField("present_keys", ArrayType(StringType())),
])

_NUMBER_TEXT = re.compile(r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?")
_INT_RANGE = {"budget": (-(2**63), 2**63 - 1), "beds": (-(2**31), 2**31 - 1),
              "sqft": (-(2**31), 2**31 - 1)}


class _Invalid(Exception):
    pass


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _whole(digits: str) -> int | float:
    """A whole number; one too large for any criterion, or for a double, reads as infinite."""
    return int(digits) if len(digits) <= 300 else math.copysign(math.inf, -1 if digits[0] == "-" else 1)


def _number(value):
    """A JSON number, or a string holding one, as a Python number; anything else is invalid."""
    if isinstance(value, bool):
        raise _Invalid
    if isinstance(value, (int, float)):
        return value
    if isinstance(value, str) and _NUMBER_TEXT.fullmatch(value):
        return float(value) if any(c in value for c in ".eE") else _whole(value)
    raise _Invalid


def _integral(key, value):
    if value is None:
        return None
    number = _number(value)
    if isinstance(number, float):
        if not math.isfinite(number) or number != int(number):
            raise _Invalid
        number = int(number)
    low, high = _INT_RANGE[key]
    if not low <= number <= high:
        raise _Invalid
    return number


def _real(value):
    if value is None:
        return None
    number = float(_number(value))
    if not math.isfinite(number):
        raise _Invalid
    return number


def _text(value):
    if isinstance(value, str):
        # Half of a surrogate pair is legal in JSON but no character.
        return value.encode("utf-8", "replace").decode()
    if value is None:
        return value
    raise _Invalid


def read_criteria(text: str | None) -> dict | None:
    """Criteria of one JSON text: a dict with ``status`` and the six typed values."""
    if text is None:
        return None
    empty = {"status": None, "present_keys": []}
    try:
        obj = json.loads(text, parse_constant=_reject_constant, parse_int=_whole)
    except (ValueError, RecursionError):
        return {**empty, "status": "invalid_json"}
    if not isinstance(obj, dict):
        return {**empty, "status": "invalid_json"}
    try:
        values = {
            "budget": _integral("budget", obj.get("budget")),
            "state": _text(obj.get("state")),
            "city": _text(obj.get("city")),
            "beds": _integral("beds", obj.get("beds")),
            "baths": _real(obj.get("baths")),
            "sqft": _integral("sqft", obj.get("sqft")),
        }
    except _Invalid:
        return {**empty, "status": "invalid_value"}
    return {"status": "ok", **values, "present_keys": sorted(k for k in CRITERIA_KEYS if k in obj)}


@F.pandas_udf(CRITERIA_TYPE)
def _criteria_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [read_criteria(t) if isinstance(t, str) else None for t in texts]
    rows = [r if r is not None else {} for r in rows]
    out = pd.DataFrame(index=range(len(rows)))
    for name in ("status", "state", "city"):
        out[name] = pd.Series([r.get(name) for r in rows], dtype="string")
    for name in ("budget", "beds", "sqft"):
        out[name] = pd.Series([r.get(name) for r in rows], dtype="Int64")
    out["baths"] = pd.Series([r.get("baths") for r in rows], dtype="Float64")
    out["present_keys"] = pd.Series([r.get("present_keys", []) for r in rows], dtype=object)
    return out[[f.name for f in CRITERIA_TYPE.fields]]


def criteria_from_json(json_text: Column) -> Column:
    """``struct<status, budget, state, city, beds, baths, sqft, present_keys>`` of JSON text.

    status is 'ok', 'invalid_json' or 'invalid_value'; NULL text gives a NULL status.
    """
    return _criteria_udf(json_text)
