"""Date and money parsing against a plain-Python reading of the same rules, on generated text."""

import datetime as dt
import random
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from emporium.functions import parse_date, parse_money


def _python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    month, day, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _python_money(text, keep_point=True):
    if text is None:
        return None
    stripped = re.sub(r"[$,\s]" if keep_point else r"[$.,\s]", "", text)
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?" if keep_point else r"[0-9]+", stripped):
        return None
    try:
        value = Decimal(stripped).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e8") else None


def _date_texts(rng, n):
    out = []
    for _ in range(n):
        kind = rng.random()
        m, d, y = rng.randint(0, 14), rng.randint(0, 33), rng.randint(1, 2999)
        if kind < 0.5:
            out.append(f"{m}/{d}/{y:04d}")
        elif kind < 0.65:
            out.append(f"{m:02d}/{d:02d}/{y:04d}")
        elif kind < 0.75:
            out.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif kind < 0.85:
            out.append(rng.choice(["", " ", "soon", "N/A", "0/0/0000", f" {m}/{d}/{y:04d}", f"{m}/{d}/{y}0"]))
        else:
            out.append(None)
    return out


def _money_texts(rng, n):
    out = []
    for _ in range(n):
        units = rng.randint(0, 10 ** rng.randint(1, 9))
        cents = rng.randint(0, 99)
        body = f"{units:,}" if rng.random() < 0.5 else str(units)
        kind = rng.random()
        if kind < 0.5:
            out.append(f"${body}.{cents:02d}" + rng.choice(["", " ", "  "]))
        elif kind < 0.65:
            out.append(f"${body}" + rng.choice(["", ".5", ".", ".123"]))
        elif kind < 0.8:
            out.append(rng.choice(["tbd", "TBD", "n/a", "", "$--", "-$5.00", "$1.2.3", "unknown"]))
        elif kind < 0.9:
            out.append(f" $ {body}.{cents:02d}")
        else:
            out.append(None)
    return out


def test_dates_match_the_python_reading(spark):
    texts = _date_texts(random.Random(11), 4000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    want = [_python_date(t) for t in texts]
    mismatches = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not mismatches, mismatches[:10]


def test_money_matches_the_python_reading(spark):
    texts = _money_texts(random.Random(12), 4000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for keep_point in (True, False):
        got = [r[0] for r in df.select(parse_money(F.col("t"), keep_point)).collect()]
        want = [_python_money(t, keep_point) for t in texts]
        mismatches = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
        assert not mismatches, (keep_point, mismatches[:10])
