"""Plain-Python versions of the fetch-log jobs, used as brute-force checks.

They read the whole fetch log into memory, which is fine for test data only.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

import pandas as pd

PREFIXES = [f"{d}*" for d in range(10)]
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
FIELDS = ("FREQ", "REPORTER", "PARTNER", "PRODUCTCODE", "INDICATOR", "DATATYPE", "TIME_PERIOD",
          "DATASOURCE", "NOMENCODE")


def load(data_dir):
    df = pd.read_parquet(f"{data_dir}/fetch_log.parquet")
    return [r._asdict() for r in df.itertuples(index=False)]


def latest(rows):
    best = {}
    for r in rows:
        k = (r["fetched_at"], r["request_id"])
        if r["url"] not in best or k > (best[r["url"]]["fetched_at"], best[r["url"]]["request_id"]):
            best[r["url"]] = r
    return list(best.values())


def matrix(body):
    if body is None or body == "":
        return None
    try:
        a = json.loads(body)
    except ValueError:
        return None
    if not isinstance(a, list) or not a or not all(isinstance(r, list) for r in a):
        return None
    if not all(c is None or isinstance(c, str) for r in a for c in r):
        return None
    return a


def census_cells(rows):
    out = []
    for r in rows:
        if r["source"] != "census" or r["status"] != 200:
            continue
        a = matrix(r["body"])
        if a is None:
            continue
        header = a[0][:-1]
        for i, row in enumerate(a[1:], start=1):
            cells = row[:-1]
            for j, field in enumerate(header):
                out.append((r["request_id"], i, field, cells[j] if j < len(cells) else None))
    return out


def census_parts(url):
    m = re.search(r"/(imports|exports)/([A-Za-z]+)\?", url)
    q = dict(p.split("=", 1) for p in url.split("?", 1)[1].split("&"))
    prefix = q.get("I_COMMODITY", q.get("E_COMMODITY"))
    return {"imports": "import", "exports": "export"}[m.group(1)], m.group(2), int(q["YEAR"]), int(q["MONTH"]), prefix


def months(rows, first=2020, last=2025):
    ok = {}
    for r in latest([x for x in rows if x["source"] == "census"]):
        flow, level, year, month, prefix = census_parts(r["url"])
        key = (flow, level, year, month)
        ok.setdefault(key, set())
        if r["status"] == 200 and matrix(r["body"]) is not None and prefix in PREFIXES:
            ok[key].add(prefix)
    accepted = {k: len(v) == 10 for k, v in ok.items()}
    out = {}
    for (flow, level, year, month), acc in accepted.items():
        good_years = {k[2] for k, a in accepted.items() if a and k[:2] == (flow, level) and first <= k[2] <= last}
        stop = next((y for y in range(first, last + 1) if y not in good_years), last + 1)
        out[(flow, level, year, month)] = (len(ok[(flow, level, year, month)]), acc, acc and first <= year <= last and year < stop)
    return out


def census_landed(rows, fields):
    m = months(rows)
    out = []
    for r in latest([x for x in rows if x["source"] == "census"]):
        flow, level, year, month, _ = census_parts(r["url"])
        a = matrix(r["body"])
        if r["status"] != 200 or a is None or not m[(flow, level, year, month)][2]:
            continue
        header = a[0][:-1]
        for row in a[1:]:
            cells = row[:-1]
            rec = {"flow": flow, "level": level}
            for f in fields:
                j = header.index(f) if f in header else None
                rec[f] = cells[j] if j is not None and j < len(cells) else None
            out.append(rec)
    return out


def _local(tag):
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def sdmx_state(body):
    """(state, observations) with state None when accepted."""
    if body is None or body == "":
        return "empty_body", []
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed", []
    if _local(root.tag) != "GenericData":
        return "malformed", []
    obs = []
    for ds in _children(root, "DataSet"):
        for s in _children(ds, "Series"):
            keys = {}
            for sk in _children(s, "SeriesKey"):
                for v in _children(sk, "Value"):
                    keys.setdefault(v.get("id"), v.get("value"))
            for o in _children(s, "Obs"):
                dims = {}
                for d in _children(o, "ObsDimension"):
                    dims.setdefault(d.get("id"), d.get("value"))
                attrs, has = {}, False
                for a in _children(o, "Attributes"):
                    has = True
                    for v in _children(a, "Value"):
                        attrs.setdefault(v.get("id"), v.get("value"))
                vals = _children(o, "ObsValue")
                value = vals[0].get("value") if vals else None
                merged = {**keys, **dims, **attrs}
                obs.append((merged, has, value))
    if not all(h for _, h, _ in obs):
        return "missing_attributes", obs
    if not all(v is not None and DECIMAL.match(v) for _, _, v in obs):
        return "non_numeric_value", obs
    return None, obs


def observations(rows):
    out = []
    for r in rows:
        if r["source"] not in ("wits", "trains") or r["status"] != 200:
            continue
        state, obs = sdmx_state(r["body"])
        if state is None:
            for i, (m, _, v) in enumerate(obs, start=1):
                out.append((r["request_id"], i, *[m.get(f) for f in FIELDS], float(v)))
    return out


def codes(body):
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, TypeError):
        return None
    out = []
    for el in root.iter():
        if _local(el.tag) == "Code":
            names = _children(el, "Name")
            lang = None
            if names:
                lang = next((v for k, v in names[0].attrib.items() if k.endswith("lang")), None)
            out.append((el.get("id"), names[0].text if names else None, lang))
    return out


def rejects(rows):
    out = {}
    m = months(rows)
    for r in latest([x for x in rows if x["source"] == "census"]):
        key = census_parts(r["url"])[:4]
        if r["status"] != 200:
            reason = "http_status"
        elif r["body"] is None or r["body"] == "":
            reason = "empty_body"
        elif matrix(r["body"]) is None:
            reason = "malformed"
        elif not m[key][1]:
            reason = "incomplete_month"
        elif not m[key][2]:
            reason = "after_empty_year"
        else:
            continue
        out[r["url"]] = ("census", r["request_id"], r["status"], reason)
    for src in ("wits", "trains"):
        for r in latest([x for x in rows if x["source"] == src]):
            reason = "http_status" if r["status"] != 200 else sdmx_state(r["body"])[0]
            if reason:
                out[r["url"]] = (src, r["request_id"], r["status"], reason)
    return out
