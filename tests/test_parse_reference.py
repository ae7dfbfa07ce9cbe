"""The line parser against a plain Python statement of the same rules, on the odd-rows table."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal

from basketflow.plans import event_log
from basketflow.sources import event_log as ev
from tests.conftest import data_dir

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
PRICE = re.compile(r"[0-9]+(\.[0-9]+)?")


def split_line(line: str):
    lone = (len(line) - len(line.rstrip("\\"))) % 2 == 1
    body = line[:-1] if lone else line
    raw, cur, i = [], [], 0
    while i < len(body):
        if body[i] == "\\" and i + 1 < len(body):
            cur.append(body[i : i + 2])
            i += 2
        elif body[i] == ",":
            raw.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(body[i])
            i += 1
    raw.append("".join(cur))
    fields = [None if r == "\\N" else re.sub(r"\\(.)", r"\1", r, flags=re.S) for r in raw]
    return lone, fields


def parse(line: str):
    lone, f = split_line(line)

    def get(k):
        return f[k] if k < len(f) else None

    p, t = get(1), get(2)
    price = None
    if p is not None and PRICE.fullmatch(p):
        whole, _, frac = p.partition(".")
        price = (Decimal(int(whole) * 100 + int((frac + "00")[:2])) / 100).quantize(Decimal("0.01"))
    when = None
    if t is not None and TIME.fullmatch(t):
        try:
            when = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            when = None
    if lone or len(f) != 5:
        reason = "field_count"
    elif price is None:
        reason = "bad_price"
    elif when is None:
        reason = "bad_date"
    else:
        reason = None
    return (get(0), price, when, get(3), get(4), reason)


def landing(path: str):
    parts = path.split("/")
    if len(parts) >= 5 and re.fullmatch(r"[0-9]{4}", parts[-4]) and re.fullmatch(r"[0-9]{2}", parts[-3]) and re.fullmatch(r"[0-9]{2}", parts[-2]):
        return f"{parts[-4]}-{parts[-3]}-{parts[-2]}"
    if len(parts) >= 2 and parts[-2].startswith("date_tag="):
        return parts[-2][len("date_tag=") :]
    return None


def test_read_purchases_matches_python(spark):
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "event_lines.parquet"))
    rows = lines.collect()
    want = Counter(parse(r["value"])[:5] + (landing(r["file_path"]), parse(r["value"])[5]) for r in rows if r["value"] != "")
    got = Counter(tuple(r) for r in ev.read_purchases(lines).collect())
    assert got == want


def test_parse_rule_differences_flags_the_right_lines(spark):
    d = data_dir("odd")
    lines = spark.read.parquet(os.path.join(d, "event_lines.parquet")).collect()
    want = Counter()
    for r in lines:
        v = r["value"]
        if v == "":
            continue
        strict = parse(v)
        stripped = parse(v.replace("\\,", ""))
        fields = [n for n, a, b in zip(ev.PURCHASE_COLUMNS, strict[:5], stripped[:5]) if a != b]
        if fields or strict[5] is not None or stripped[5] is not None:
            want[(v, r["file_path"], tuple(fields))] += 1
    got = Counter(
        (r["value"], r["file_path"], tuple(r["differing_fields"]))
        for r in event_log.parse_rule_differences(spark, d).collect()
    )
    assert got == want
