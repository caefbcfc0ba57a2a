"""A plain-Python model of the landing import, written from the load rules.

It reads the bucket tables into memory and applies every rule line by line,
so it only suits the small test tables; the Spark jobs are compared with it.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal, InvalidOperation

import duckdb

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
COLUMNS = {"departments": ["id", "name"], "jobs": ["id", "title"],
           "hired_employees": ["id", "name", "datetime", "department_id", "job_id"]}
INTS = {"departments": ["id"], "jobs": ["id"], "hired_employees": ["id", "department_id", "job_id"]}
UNIQUE = {"departments": "name", "jobs": "title", "hired_employees": None}


def load_bucket(folder: str):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id, path, size_bytes, modified_at FROM "
                        f"read_parquet('{folder}/landing_files.parquet')").fetchall()
    lines = con.execute(f"SELECT file_id, line_no, line FROM "
                        f"read_parquet('{folder}/landing_lines.parquet')").fetchall()
    return files, lines


def table_of(path: str) -> str:
    return path.split("/")[-1].replace(".csv", "")


def split_fields(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [unquote(f) for f in fields]


def unquote(field: str) -> str:
    """A field that starts with a quote loses it and the next lone one, if there is one."""
    if not field.startswith('"'):
        return field
    text, at = "", 1
    while at < len(field):
        if field[at] != '"':
            text += field[at]
        elif field[at + 1:at + 2] == '"':
            text += '"'
            at += 1
        else:
            return text + field[at + 1:]
        at += 1
    return field


def clean(line: str, line_no: int) -> str:
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def is_blank(text: str) -> bool:
    return text.strip() == ""


def to_int32(text: str | None):
    """(value, ok) for a nullable text."""
    if text is None:
        return None, True
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None, False
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None, False
    if d != d.to_integral_value() or not (-2147483648 <= d <= 2147483647):
        return None, False
    return int(d), True


def data_lines(files, lines, tables=tuple(COLUMNS)):
    """[(path, line_no, table, modified_at, raw, text)] for routed data lines."""
    meta = {fid: (path, mod) for fid, path, _, mod in files if path.endswith(".csv")}
    out = []
    for fid, line_no, line in lines:
        if fid not in meta:
            continue
        path, mod = meta[fid]
        table = table_of(path)
        if table not in tables:
            continue
        text = clean(line, line_no)
        if is_blank(text):
            continue
        out.append((path, line_no, table, mod, line, text))
    return out


def checked(files, lines, tables=tuple(COLUMNS)):
    """Per data line: dict with table, path, line_no, values, reason (checks 1-3)."""
    rows = []
    for path, line_no, table, mod, raw, text in data_lines(files, lines, tables):
        fields = split_fields(text)
        cols = COLUMNS[table]
        vals = {}
        for i, c in enumerate(cols):
            f = fields[i] if i < len(fields) else None
            vals[c] = None if f is None or f in NA else f
        reason = None
        if len(fields) > len(cols):
            reason = "too_many_fields"
        typed = dict(vals)
        bad = False
        for c in INTS[table]:
            v, ok = to_int32(vals[c])
            typed[c] = v
            bad = bad or not ok
        if reason is None and bad:
            reason = "bad_type"
        if bad:
            for c in INTS[table]:
                typed[c] = None
        if reason is None and typed["id"] is None:
            reason = "null_key"
        rows.append(dict(table=table, file=path, line_no=line_no, modified_at=mod, line=raw,
                         values=typed, reason=reason, field_count=len(fields)))
    return rows


def import_tables(files, lines, order=("file", "line_no")):
    """(tables, rejects) after all five checks, earlier by `order`."""
    rows = checked(files, lines)

    def key(r):
        return tuple(r[k] for k in order)

    tables, rejects = {t: [] for t in COLUMNS}, []
    for table in COLUMNS:
        mine = sorted((r for r in rows if r["table"] == table), key=key)
        seen_ids, seen_values = set(), set()
        for r in mine:
            reason = r["reason"]
            if reason is None and r["values"]["id"] in seen_ids:
                reason = "duplicate_key"
            if reason is None:
                seen_ids.add(r["values"]["id"])
                u = UNIQUE[table]
                if u and r["values"][u] is not None:
                    if r["values"][u] in seen_values:
                        reason = "duplicate_value"
                    else:
                        seen_values.add(r["values"][u])
            if reason is None:
                tables[table].append((r["file"], r["line_no"], r["values"]))
            else:
                rejects.append((r["file"], r["line_no"], table, reason, r["line"]))
    return tables, rejects


def load_report(files, lines):
    tables, _ = import_tables(files, lines)
    read = {}
    for path, *_ in data_lines(files, lines):
        read[path] = read.get(path, 0) + 1
    loaded = {}
    for rows in tables.values():
        for path, _, _ in rows:
            loaded[path] = loaded.get(path, 0) + 1
    out = []
    for _, path, _, _ in files:
        if not path.endswith(".csv"):
            continue
        t = table_of(path)
        if t not in COLUMNS:
            out.append((path, t, "unknown_table", 0, 0, 0))
            continue
        r, l_ = read.get(path, 0), loaded.get(path, 0)
        status = "loaded" if l_ == r else ("failed" if l_ == 0 else "partial")
        out.append((path, t, status, r, l_, math.ceil(r / 1000)))
    return out
