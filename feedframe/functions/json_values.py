"""JSON values compared by meaning: member order, spacing, escapes and number formats don't count.

Spark's own readers give up on repeated member names and keep the format of numbers, so
whole batches of texts go through Python's JSON reader instead.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from decimal import Decimal
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON number")


@lru_cache(100_000)
def _number(text: str) -> int | float | str:
    """One form for each value. What a float can't hold exactly is written out as text."""
    exact = Decimal(text)
    if abs(exact.adjusted()) < 400 and exact == exact.to_integral_value():
        return int(exact)
    near = float(text)
    if Decimal(repr(near)) == exact:
        return near
    sign, digits, exponent = exact.as_tuple()
    plain = "".join(map(str, digits)).rstrip("0")
    return f"\0{'-' * sign}{plain or 0}e{exponent + len(digits) - len(plain) if plain else 0}"


def read_json(value: bytes | str | None, number: Callable[[str], object] | None = None) -> object:
    """The value of a text that is exactly one JSON value; ``ValueError`` for any other, null included.

    Of a repeated member the last counts. ``number`` makes something else of each number's text.
    """
    if value is None:
        raise ValueError("no text")
    text = value if isinstance(value, str) else bytes(value).decode("utf-8")
    try:
        return json.loads(text, parse_float=number or _number, parse_int=number, parse_constant=_refuse)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def valid_text(text: str) -> str:
    """The text with a ``?`` for each half of a surrogate pair, which JSON escapes can hold but UTF-8 can't."""
    return text.encode("utf-8", "replace").decode()


def canonical(value: object) -> str:
    """Text that is equal for equal values of ``read_json``."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"))


def json_digest(value: Column) -> Column:
    """A digest under which payloads are equal when they are equal as JSON values.

    Payloads that aren't one JSON value are compared by their bytes. Null stays null.
    """
    return _json_digest(value)


@F.pandas_udf(T.StringType())
def _json_digest(values: pd.Series) -> pd.Series:
    return values.map(_digest)


#: Digests by the payloads' bytes, as most payloads repeat for hours. Emptied when full.
_digests: dict[bytes, str] = {}
_MOST_DIGESTS = 100_000


def _digest(value: bytes | None) -> str | None:
    if value is None:
        return None
    own = hashlib.sha256(value)
    if own.digest() not in _digests:
        if len(_digests) >= _MOST_DIGESTS:
            _digests.clear()
        try:
            found = "j" + hashlib.sha256(canonical(read_json(value)).encode()).hexdigest()
        except ValueError:
            found = "b" + own.hexdigest()
        _digests[own.digest()] = found
    return _digests[own.digest()]
