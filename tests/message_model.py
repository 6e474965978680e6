"""A plain-Python model of the transaction message format, record by record.

Used only by the tests as an independent, brute-force statement of what
decoding must produce; it shares no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
)
INT32 = (-(2**31), 2**31 - 1)


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def _money(v, precision):
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return None
    try:
        q = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** (precision - 2) else None


def _str(v):
    return v if isinstance(v, str) else None


def parse_time(v):
    if not isinstance(v, str):
        return None
    m = _ISO.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        t = t.replace(microsecond=int(frac[1:].ljust(6, "0")))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def decode(value: bytes | None) -> dict:
    """Decoded fields of one payload, or {'is_corrupt': True}."""
    if value is None:
        return {"is_corrupt": True}
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return {"is_corrupt": True}
    if not isinstance(obj, dict):
        return {"is_corrupt": True}
    products = obj.get("products")
    items = None
    if isinstance(products, list):
        items = []
        for e in products:
            if e is None:
                items.append(None)
            elif isinstance(e, dict):
                items.append(
                    (_int(e.get("product_id")), _int(e.get("quantity")), _money(e.get("unit_price"), 10))
                )
            else:
                items = None
                break
    return {
        "is_corrupt": False,
        "transaction_id": _str(obj.get("transaction_id")),
        "event_time": parse_time(obj.get("timestamp_utc")),
        "store_id": _int(obj.get("store_id")),
        "customer_id": _str(obj.get("customer_id")),
        "products": items,
        "total_amount": _money(obj.get("total_amount"), 18),
    }
