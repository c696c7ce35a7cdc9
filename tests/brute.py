"""Plain-Python versions of the CSV dialect and header checks, for comparison."""


def parse_csv(text, sep):
    """Records of a text as lists of values (None for empty), blank lines skipped."""
    recs, fields, cur = [], [], []
    state = "start"
    i, n = 0, len(text)

    def end_record():
        nonlocal fields
        recs.append(fields)
        fields = []

    while i < n:
        c = text[i]
        if state == "start":
            cur = []
            if c == '"':
                state = "quoted"
            elif c == sep:
                fields.append("")
            elif c in "\r\n":
                if fields:
                    fields.append("")
                    end_record()
                if c == "\r" and i + 1 < n and text[i + 1] == "\n":
                    i += 1
            else:
                cur.append(c)
                state = "field"
            i += 1
        elif state == "field":
            if c == sep:
                fields.append("".join(cur))
                state = "start"
            elif c in "\r\n":
                fields.append("".join(cur))
                end_record()
                state = "start"
                if c == "\r" and i + 1 < n and text[i + 1] == "\n":
                    i += 1
            else:
                cur.append(c)
            i += 1
        else:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                state = "field"
            else:
                cur.append(c)
            i += 1
    if state in ("field", "quoted"):
        fields.append("".join(cur))
        end_record()
    elif fields:
        fields.append("")
        end_record()
    return [[None if f == "" else f for f in r] for r in recs]


def customer_records(body: bytes, key: str, columns):
    """(rejected reason, [(record_no, values by name)]) of one object body."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid utf-8", []
    if text.startswith("﻿"):
        text = text[1:]
    sep = ";" if key.startswith("partner_feed/") else ","
    recs = parse_csv(text, sep)
    if not recs:
        return "no header", []
    names = [None if f is None else f.strip(" ").lower() for f in recs[0]]
    if "customerid" not in names:
        return "no customerid column", []
    out = []
    for no, rec in enumerate(recs[1:], 1):
        if len(rec) != len(names):
            continue
        out.append((no, tuple(rec[names.index(c)] if c in names else None for c in columns)))
    return None, out
