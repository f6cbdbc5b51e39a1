"""Plain-Python statements of the rules, row by row, to check the Spark plans against."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pyarrow.parquet as pq

UTC = dt.timezone.utc
FIELDS = ("transactionId", "fromAccountId", "toAccountId", "amount", "transactionDate", "transactionType")
NUMERIC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
EPOCH_MS = re.compile(r"^-?\d{1,13}$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$")


class Num(str):
    """The text of a JSON number."""


def _single_to_double(text):
    out, i, quote = [], 0, None
    while i < len(text):
        ch = text[i]
        if quote is None:
            if ch in "\"'":
                quote = ch
                out.append('"')
            else:
                out.append(ch)
        elif ch == "\\":
            out.append(text[i : i + 2])
            i += 1
        elif ch == quote:
            quote = None
            out.append('"')
        elif ch == '"':
            out.append('\\"')
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def _bad_constant(name):
    raise ValueError(name)


def load_object(value, lenient=True):
    """The dict a message holds, or None when it is not exactly one JSON object."""
    if value is None:
        return None
    attempts = [value] + ([_single_to_double(value)] if lenient and "'" in value else [])
    for text in attempts:
        try:
            obj = json.loads(text, parse_float=Num, parse_int=Num, parse_constant=_bad_constant)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def parse_amount(v):
    """(amount, bad) for a field value."""
    if v is None:
        return None, False
    if isinstance(v, str) and NUMERIC.match(v):
        try:
            d = Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, True
        if abs(d) >= Decimal("100000000"):
            return None, True
        return d, False
    return None, True


def parse_date(v):
    if v is None or isinstance(v, bool) or not isinstance(v, str):
        return None
    if EPOCH_MS.match(v):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(v))
    m = ISO.match(v)
    if not m:
        return None
    date, hm, sec, zone = m.groups()
    sec = sec or ":00"
    if "." in sec:
        whole, frac = sec.split(".")
        sec = whole + "." + (frac + "000000")[:6]
    zone = "+00:00" if zone in (None, "Z") else (zone if ":" in zone or len(zone) == 3 else zone[:3] + ":" + zone[3:])
    if len(zone) == 3:
        zone += ":00"
    try:
        return dt.datetime.fromisoformat(f"{date}T{hm}{sec}{zone}").astimezone(UTC)
    except ValueError:
        return None


def parse_value(value):
    """The six typed fields and `corrupt`, as the lenient consumer reads a message."""
    obj = load_object(value)
    if obj is None:
        return dict.fromkeys(FIELDS) | {"corrupt": True}
    amount, bad = parse_amount(obj.get("amount"))
    return {
        "transactionId": _text(obj.get("transactionId")),
        "fromAccountId": _text(obj.get("fromAccountId")),
        "toAccountId": _text(obj.get("toAccountId")),
        "amount": amount,
        "transactionDate": parse_date(_text(obj.get("transactionDate")) if isinstance(obj.get("transactionDate"), (str, Num)) else None),
        "transactionType": _text(obj.get("transactionType")),
        "corrupt": bad,
    }


def rows(path):
    return pq.read_table(path).to_pylist()


def ledger_outcomes(records, stored_ids):
    """Reason per record key, deciding in arrival order like an insert-only keyed table."""
    claimed = set(stored_ids)
    out = {}
    for r in sorted(records, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"])):
        key = (r["topic"], r["partition"], r["offset"])
        tid = r["transactionId"]
        if tid is None:
            out[key] = "null_id"
        elif any(r[f] is not None and len(r[f]) > 255 for f in ("transactionId", "fromAccountId", "toAccountId", "transactionType")):
            out[key] = "too_long"
        elif tid in claimed:
            out[key] = "duplicate_id"
        else:
            claimed.add(tid)
            out[key] = None
    return out


def repeat_flags(cands, within=60):
    """hits per candidate key: same sender, dated in (t - within, t]."""
    by_acct = {}
    for key, acct, t in cands:
        by_acct.setdefault(acct, []).append((key, t))
    hits = {}
    span = dt.timedelta(seconds=within)
    for items in by_acct.values():
        for key, t in items:
            n = sum(1 for _, u in items if t - span < u <= t)
            if n >= 2:
                hits[key] = n
    return hits


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("txn_messages", "txn_requests", "txn_ledger", "txn_summary", "offset_commits"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=UTC)).astimezone(UTC)
    if isinstance(v, float):
        return round(v, 6)
    return v


def as_set(rows_, cols):
    out = []
    for r in rows_:
        get = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(norm(get[c]) for c in cols))
    return sorted(out, key=repr)


def sql_rows(con, sql):
    """Rows of a DuckDB query as dicts of plain Python values."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


PLAIN = re.compile(r"^-?\d+(\.\d+)?$")


def request_reason(body):
    """First failed check of a request body, or None when it is accepted."""
    obj = load_object(body, lenient=False)
    if obj is None:
        return "malformed_json"
    a = obj.get("amount")
    if a is not None and not isinstance(a, Num) and not (type(a) is str and PLAIN.match(a)):
        return "bad_amount"
    d = obj.get("transactionDate")
    if d is not None and not (isinstance(d, Num) and re.fullmatch(r"-?\d+", d)) and not (type(d) is str and ISO.match(d)):
        return "bad_date"
    t = obj.get("transactionType")
    if t is not None and not (type(t) is str and t in ("Deposit", "Withdrawal", "Transfer")):
        return "bad_type"
    return None
