"""A plain-Python statement of the feed rules, for checking the Spark plans row by row.

The text's first complete JSON value counts and the rest is ignored; the last
of duplicate members wins; single quotes, bare words and NaN do not parse.
Numbers keep their source text so keys can be compared as text.
"""

from __future__ import annotations

import json
from decimal import Decimal

JSON_SPACE = " \t\n\r"


class Num(str):
    """A JSON number, kept as its source text."""


def _no_constant(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(object_pairs_hook=dict, parse_float=Num, parse_int=Num,
                           parse_constant=_no_constant)


def parse(text):
    """(True, value) for parsable text, (False, None) otherwise."""
    if text is None:
        return False, None
    try:
        value, _ = DECODER.raw_decode(text.lstrip(JSON_SPACE))
    except ValueError:
        return False, None
    return True, value


def admission(text):
    ok, v = parse(text)
    if not ok:
        return "unparsable", None
    if not isinstance(v, dict):
        return "not_object", None
    if not (isinstance(v.get("op"), str) and not isinstance(v.get("op"), Num) and v["op"] == "utx"):
        return "wrong_op", None
    x = v.get("x")
    if not isinstance(x, dict) or "hash" not in x:
        return "no_hash", None
    return "admitted", key_text(x["hash"])


def number_text(text: str) -> str:
    """A JSON number as the feed's producers print it: whole numbers as integers,
    others as a double in Java's ``Double.toString`` form (``12.5``, ``1.0E7``)."""
    if not any(c in text for c in ".eE"):
        return str(int(text))
    d = float(text)
    if d == 0 or 1e-3 <= abs(d) < 1e7:
        return repr(d)
    sign, digits, exp = Decimal(repr(d)).as_tuple()
    power = len(digits) + exp - 1
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
    tail = "".join(map(str, digits[1:])) or "0"
    return f"{'-' if sign else ''}{digits[0]}.{tail}E{power}"


def key_text(h) -> str:
    if h is None:
        return "null"
    if h is True:
        return "true"
    if h is False:
        return "false"
    if isinstance(h, (dict, list)):
        return ""
    if isinstance(h, Num):
        return number_text(h)
    return str(h)


def enrichment(text):
    """(enriched, tx_hash, tx_time, total_inputs, total_outputs, root) for one record."""
    ok, v = parse(text)
    if not ok or not isinstance(v, dict) or not isinstance(v.get("x"), dict):
        return False, None, None, None, None, None
    x = v["x"]
    h = x.get("hash")
    tx_hash = h if isinstance(h, str) and not isinstance(h, Num) else None
    t = x.get("time")
    tx_time = None
    if isinstance(t, Num):
        whole = int(Decimal(t))
        tx_time = whole if -2**63 <= whole < 2**63 else None
    ins = len(x["inputs"]) if isinstance(x.get("inputs"), list) else 0
    outs = len(x["out"]) if isinstance(x.get("out"), list) else 0
    root = dict(v)
    root.update(tx_hash=tx_hash, tx_time=tx_time, total_inputs=ins, total_outputs=outs)
    return True, tx_hash, tx_time, ins, outs, root


def plain(v):
    """A parsed value with numbers as Decimals, for comparing JSON values."""
    if isinstance(v, Num):
        return Decimal(v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, list):
        return [plain(e) for e in v]
    return {k: plain(e) for k, e in v.items()}


# Space separators, line and paragraph separators and the ASCII control spaces,
# without the no-break spaces U+00A0, U+2007 and U+202F.
BLANK_CHARS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                  "\u2008\u2009\u200a\u2028\u2029\u205f\u3000")


def blank(text) -> bool:
    """Null, or only white space as above."""
    if text is None:
        return True
    return all(c in BLANK_CHARS for c in text)
