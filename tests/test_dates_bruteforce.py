"""Mixed-format date parsing against a plain-Python statement of the rules,
over generated spellings of random dates and near misses."""

import calendar
import datetime as dt
import random
import re

from pyspark.sql import functions as F

from shopstar.functions import parse_mixed_date
from shopstar.rules import MISSING_TOKENS

FULL = {name.lower(): i for i, name in enumerate(calendar.month_name) if name}
ABBR = {name.lower(): i for i, name in enumerate(calendar.month_abbr) if name}


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def rules_in_python(s):
    if s is None or s in MISSING_TOKENS:
        return None
    t = s.strip()
    n = r"([0-9]{1,2})"
    rules = [
        (rf"{n}/{n}/([0-9]{{4}})", lambda g: _date(g[2], g[0], g[1])),
        (rf"([0-9]{{4}})-{n}-{n}", lambda g: _date(g[0], g[1], g[2])),
        (rf"[^\W\d_]+, ([^\W\d_]+) {n}, ([0-9]{{4}})", lambda g: FULL.get(g[0].lower()) and _date(g[2], FULL[g[0].lower()], g[1])),
        (rf"{n}/{n}/([0-9]{{4}})", lambda g: _date(g[2], g[1], g[0])),
        (rf"([0-9]{{4}})/{n}/{n}", lambda g: _date(g[0], g[1], g[2])),
        (r"([0-9]{4})([0-9]{2})([0-9]{2})", lambda g: _date(g[0], g[1], g[2])),
        (rf"{n}-{n}-([0-9]{{4}})", lambda g: _date(g[2], g[0], g[1])),
        (rf"([^\W\d_]+) {n}, ([0-9]{{4}})", lambda g: FULL.get(g[0].lower()) and _date(g[2], FULL[g[0].lower()], g[1])),
        (rf"([^\W\d_]+) {n}, ([0-9]{{4}})", lambda g: ABBR.get(g[0].lower()) and _date(g[2], ABBR[g[0].lower()], g[1])),
        (rf"{n} ([^\W\d_]+) ([0-9]{{4}})", lambda g: FULL.get(g[1].lower()) and _date(g[2], FULL[g[1].lower()], g[0])),
        (rf"{n} ([^\W\d_]+) ([0-9]{{4}})", lambda g: ABBR.get(g[1].lower()) and _date(g[2], ABBR[g[1].lower()], g[0])),
        (r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", lambda g: _date(g[0], g[1], g[2])),
    ]
    for pattern, build in rules:
        m = re.fullmatch(pattern, t)
        if m:
            value = build(m.groups())
            if value:
                return value
    return None


def spellings(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randint(1000, 2999), rng.randint(1, 13), rng.randint(1, 32)
        mm, dd = (f"{m:02d}", f"{d:02d}") if rng.random() < 0.5 else (str(m), str(d))
        mon = calendar.month_name[(m - 1) % 12 + 1]
        abbr = calendar.month_abbr[(m - 1) % 12 + 1]
        mon = rng.choice([mon, mon.lower(), mon.upper()])
        wd = rng.choice(["Monday", "Friday", "Sunday"])
        hh, mi = rng.randint(0, 25), rng.randint(0, 61)
        out.append(rng.choice([
            f"{mm}/{dd}/{y}", f"{y}-{mm}-{dd}", f"{wd}, {mon} {dd}, {y}", f"{dd}/{mm}/{y}", f"{y}/{mm}/{dd}",
            f"{y}{m:02d}{d:02d}", f"{mm}-{dd}-{y}", f"{mon} {dd}, {y}", f"{abbr} {dd}, {y}", f"{dd} {mon} {y}",
            f"{dd} {abbr} {y}", f"{y}-{m:02d}-{d:02d}T{hh:02d}:{mi:02d}:00", f"  {mm}/{dd}/{y}\t",
            f"{mm}/{dd}/{y % 100:02d}", f"{y}-{mm}-{dd} ", f"{mm}.{dd}.{y}", f"{y}{m:02d}{d:02d}0", str(rng.randint(0, 99999)),
        ]))
    return out


def test_parse_matches_plain_python_rules(spark):
    values = spellings(random.Random(20260915), 4000) + ["", "NULL", "n/a", None, "TBD", "0000-00-00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_mixed_date(F.col("v"))).collect()]
    mismatches = [(v, g, rules_in_python(v)) for v, g in zip(values, got) if g != rules_in_python(v)]
    assert not mismatches, mismatches[:10]
    assert sum(g is not None for g in got) > len(values) // 3
