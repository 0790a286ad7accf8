"""The job rules restated in plain Python (stdlib json and decimal), row by row, for tests.

Each query's expected rows are built here without Spark, from the same stored tables, so the
tests compare two independent statements of every rule.
"""
import json, re, datetime as dt, collections
from decimal import Decimal, ROUND_HALF_UP, InvalidOperation
import duckdb

TX_FIELDS = ["operation_id","account_number_from","account_number_to","currency_code","country","status","transaction_type","amount","transaction_dt"]
RATE_FIELDS = ["date_update","currency_code","currency_code_with","currency_with_div"]
PAYLOAD = TX_FIELDS + ["date_update","currency_code_with","currency_with_div"]
INTS = {"account_number_from","account_number_to","currency_code","amount","currency_code_with"}
LIMITS = {"operation_id":36,"country":50,"status":20,"transaction_type":30}

def sq_to_dq(t):
    """Rewrite single-quoted pseudo-JSON into standard JSON, for the lenient reading."""
    out=[]; i=0; n=len(t); mode=None
    while i<n:
        c=t[i]
        if mode is None:
            if c=="'": mode="'"; out.append('"')
            elif c=='"': mode='"'; out.append('"')
            else: out.append(c)
        elif mode=="'":
            if c=="\\" and i+1<n:
                if t[i+1]=="'": out.append("'"); i+=2; continue
                out.append(t[i:i+2]); i+=2; continue
            if c=='"': out.append('\\"')
            elif c=="'": mode=None; out.append('"')
            else: out.append(c)
        else:
            if c=="\\" and i+1<n: out.append(t[i:i+2]); i+=2; continue
            if c=='"': mode=None
            out.append(c)
        i+=1
    return "".join(out)

class Written(float):
    """A JSON number with a fraction that remembers its text."""
    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number

def loads(t, strict):
    if t is None: return None
    try:
        v=json.loads(t, parse_float=Written, parse_constant=lambda x: (_ for _ in ()).throw(ValueError()) if strict else float(x))
    except Exception:
        if strict: return None
        try: v=json.loads(sq_to_dq(t), parse_float=Written)
        except Exception: return None
    return v if isinstance(v, dict) else None

def as_text(v):
    """Leaf as text the way the jobs read it (numbers as literal text)."""
    if v is None: return None
    if isinstance(v, bool): return "true" if v else "false"
    if isinstance(v, str): return v
    if isinstance(v, (int,)): return str(v)
    if isinstance(v, Written): return v.text
    if isinstance(v, float): return float.__repr__(v)
    return json.dumps(v, separators=(",",":"))

INT_RE=re.compile(r"^\s*[+-]?\d+\s*$")
def to_long(s):
    if s is None or not INT_RE.match(s): return None
    v=int(s.strip())
    return v if -2**63 <= v < 2**63 else None

TS_RE=re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2})(?::(\d{1,2})(?::(\d{1,2})(?:\.(\d{0,9}))?)?)?)?\s*(Z|[+-]\d{1,2}(?::?\d{2})?)?\s*$")
def to_ts(s):
    if s is None: return None
    m=TS_RE.match(s)
    if not m: return None
    y,mo,d,h,mi,se,fr,_=m.groups()
    try:
        us=int((fr or "").ljust(6,"0")[:6]) if fr else 0
        return dt.datetime(int(y),int(mo),int(d),int(h or 0),int(mi or 0),int(se or 0),us)
    except ValueError: return None

def to_rate(s):
    if s is None: return None
    try: d=Decimal(s.strip())
    except InvalidOperation: return None
    if not d.is_finite(): return None
    q=d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10)**12: return None
    return q

def typed(name, s):
    if name in INTS: return to_long(s)
    if name in ("transaction_dt","date_update"): return to_ts(s)
    if name=="currency_with_div": return to_rate(s)
    return s

def fails(name, s):
    if s is None: return False
    if name in LIMITS: return len(s) > LIMITS[name]
    return typed(name, s) is None

def first_fail(fields, rec):
    for f in fields:
        if fails(f, rec.get(f)): return f
    return None

def valid_day(s):
    if not isinstance(s,str): return None
    h=s[:10]
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", h): return None
    try: return dt.date.fromisoformat(h)
    except ValueError: return None

def utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date()

def load(folder, name):
    con=duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.sql(f"select * from '{folder}/{name}.parquet'").fetchall(), [d[0] for d in con.sql(f"select * from '{folder}/{name}.parquet' limit 0").description]

def rows_as_dicts(folder, name):
    rows, cols = load(folder, name)
    return [dict(zip(cols, r)) for r in rows]

def envelope(t, strict):
    m=loads(t, strict)
    if m is None: return None
    has=("payload" in m)
    p=m.get("payload") if has else None
    obj=isinstance(p, dict)
    rec = ({k: as_text(p.get(k)) for k in PAYLOAD} if obj else None) if has else {k: as_text(m.get(k)) for k in PAYLOAD}
    return {"type": as_text(m.get("object_type")), "has_payload": has, "payload_obj": obj,
            "payload": {k: as_text(p.get(k)) for k in PAYLOAD} if obj else None, "rec": rec}


class Tables:
    """The stored tables of one folder, read with DuckDB, with both envelope readings."""

    def __init__(self, folder):
        self.topic = rows_as_dicts(folder, "topic_messages")
        for r in self.topic:
            r["text"] = r["value"].decode("utf-8") if r["value"] is not None else None
            r["lenv"] = envelope(r["text"], strict=False)
        self.raw = rows_as_dicts(folder, "raw_landing")
        for r in self.raw:
            r["senv"] = envelope(r["raw_json"], strict=True)
        self.stx = rows_as_dicts(folder, "staging_transactions")
        self.scur = rows_as_dicts(folder, "staging_currencies")
        self.lines = rows_as_dicts(folder, "transaction_batches_csv")
        self.rlines = rows_as_dicts(folder, "currency_history_csv")


D = dt.date(2022, 10, 20)
R0, R1 = dt.date(2022, 10, 1), dt.date(2022, 10, 31)
RANGE = [R0 + dt.timedelta(days=i) for i in range(31)]
TXC = TX_FIELDS + ["date_update"]


def tx_tuple(r):
    return tuple(r[c] for c in TXC)


def rate_tuple(r):
    return tuple(r[c] for c in RATE_FIELDS)


def expected_results(t):
    """Expected rows of every query, as functions of the tables ``t``."""
    topic, raw, stx, scur, lines, rlines = t.topic, t.raw, t.stx, t.scur, t.lines, t.rlines
    # ---- stream side
    def landed():
        out = []
        for r in topic:
            e = r["lenv"]
            if e and e["type"] in ("TRANSACTION", "CURRENCY"):
                out.append((f"{r['topic']}:{r['partition']}:{r['offset']}", r["text"], e["type"]))
        return out

    def dropped():
        out = []
        for r in topic:
            e = r["lenv"]
            if r["text"] is None: reason = "null_value"
            elif e is None: reason = "not_json"
            elif e["type"] is None: reason = "no_type"
            elif e["type"] not in ("TRANSACTION", "CURRENCY"): reason = "other_type"
            else: continue
            out.append((r["topic"], r["partition"], r["offset"], r["timestamp"], reason, e["type"] if reason == "other_type" else None))
        return out

    def kinds():
        c = collections.Counter((r["lenv"]["type"] if r["lenv"] else None) for r in topic)
        return [(k, v) for k, v in c.items()]

    def late_days():
        agg = {}
        for r in topic:
            e = r["lenv"]
            if not e or e["type"] != "TRANSACTION" or e["rec"] is None: continue
            day = valid_day(e["rec"]["transaction_dt"])
            if day is None: continue
            if utc_day(r["timestamp"]) > day:
                n, last = agg.get(day, (0, None))
                agg[day] = (n + 1, r["timestamp"] if last is None or r["timestamp"] > last else last)
        return [(d, n, last) for d, (n, last) in agg.items()]

    def direct():
        tx, rates, rej = [], [], []
        for r in topic:
            e = r["lenv"]
            if not e or not e["payload_obj"]: continue
            p = e["payload"]
            pos = (r["topic"], r["partition"], r["offset"])
            if e["type"] == "TRANSACTION" and p["operation_id"] is not None:
                f = first_fail(TX_FIELDS, p)
                if f: rej.append(pos + ("TRANSACTION", f)); continue
                row = {k: typed(k, p[k]) for k in TX_FIELDS}
                row["date_update"] = row["transaction_dt"].date() if row["transaction_dt"] else None
                tx.append(tx_tuple(row))
            elif e["type"] == "CURRENCY" and p["currency_code"] is not None and p["currency_code_with"] is not None:
                f = first_fail(RATE_FIELDS, p)
                if f: rej.append(pos + ("CURRENCY", f)); continue
                rates.append(tuple(typed(k, p[k]) for k in RATE_FIELDS))
        return tx, rates, rej

    def envelopes():
        out = []
        for r in topic:
            e = r["lenv"]
            pos = (r["topic"], r["partition"], r["offset"], r["timestamp"])
            if e is None:
                out.append(pos + (False,) + (None,) * 14); continue
            p = e["payload"] or {k: None for k in PAYLOAD}
            out.append(pos + (True, e["type"], e["has_payload"]) + tuple(p[k] for k in PAYLOAD))
        return out

    # ---- RAW side
    def raw_load(days, base_tx, base_cur, raw_rows=None):
        raw_rows = raw if raw_rows is None else raw_rows
        dayset = {d.isoformat() for d in days}
        tx, rates, rej = [], [], []
        for r in raw_rows:
            e = r["senv"]
            if e is None: rej.append((r["id"], r["object_type"], "invalid_json")); continue
            if e["type"] not in ("TRANSACTION", "CURRENCY"): continue
            if e["has_payload"] and not e["payload_obj"]: rej.append((r["id"], r["object_type"], "bad_payload")); continue
            rec = e["rec"]
            if e["type"] == "TRANSACTION":
                t = rec["transaction_dt"]
                if not (isinstance(t, str) and t[:10] in dayset): continue
                f = first_fail(TX_FIELDS, rec)
                if f: rej.append((r["id"], r["object_type"], f)); continue
                row = {k: typed(k, rec[k]) for k in TX_FIELDS}; row["date_update"] = dt.date.fromisoformat(t[:10])
                tx.append(tx_tuple(row))
            else:
                t = rec["date_update"]
                if not (isinstance(t, str) and t[:10] in dayset): continue
                f = first_fail(RATE_FIELDS, rec)
                if f: rej.append((r["id"], r["object_type"], f)); continue
                rates.append(tuple(typed(k, rec[k]) for k in RATE_FIELDS))
        dset = set(days)
        out_tx = [tx_tuple(r) for r in base_tx if r["date_update"] not in dset] + tx
        out_cur = [rate_tuple(r) for r in base_cur if r["date_update"] is None or r["date_update"].date() not in dset] + rates
        return out_tx, out_cur, rej

    def validate_raw():
        out = []
        for r in raw:
            e = r["senv"]
            if e is None: out.append((r["id"], r["object_type"], "invalid_json", None)); continue
            if e["type"] not in ("TRANSACTION", "CURRENCY"): out.append((r["id"], r["object_type"], "other_type", None)); continue
            if e["has_payload"] and not e["payload_obj"]: out.append((r["id"], r["object_type"], "bad_payload", None)); continue
            rec = e["rec"]
            fld = "transaction_dt" if e["type"] == "TRANSACTION" else "date_update"
            day = valid_day(rec[fld])
            if day is None: out.append((r["id"], r["object_type"], "no_day", None)); continue
            f = first_fail(TX_FIELDS if e["type"] == "TRANSACTION" else RATE_FIELDS, rec)
            if f: out.append((r["id"], r["object_type"], f, day))
        return out

    # ---- CSV side
    def rate_file(base_cur):
        valid, rej = [], []
        for r in sorted(rlines, key=lambda r: r["line_no"]):
            f = None
            for k in RATE_FIELDS:
                if typed(k, r[k] if r[k] is not None else "") is None: f = k; break
            if f: rej.append((r["line_no"], f)); continue
            valid.append((r["line_no"],) + tuple(typed(k, r[k]) for k in RATE_FIELDS))
        first = {}
        for v in valid:
            key = v[1:4]
            if key not in first: first[key] = v
        stored_keys = {rate_tuple(r)[:3] for r in base_cur}
        added = [v for k, v in first.items() if k not in stored_keys]
        merged = [rate_tuple(r) for r in base_cur] + [v[1:] for v in added]
        # corrections
        stored_by = collections.defaultdict(list)
        for r in base_cur: stored_by[rate_tuple(r)[:3]].append(r["currency_with_div"])
        ign = []
        for v in valid:
            key = v[1:4]
            if key in stored_by:
                vals = [x for x in stored_by[key] if x is not None]
                if v[4] not in vals:
                    ign.append((v[0],) + key + (v[4], min(vals) if vals else None))
        return merged, added, rej, ign

    def csv_load(days, base_tx, shards=range(1, 11)):
        dayset = {d.isoformat() for d in days}
        rows, rej = [], []
        loaded = collections.Counter()
        for r in lines:
            if r["shard"] not in shards: continue
            if r["transaction_dt"][:10] not in dayset: continue
            f = first_fail(TX_FIELDS, r)
            if f: rej.append((r["shard"], r["line_no"], f)); continue
            row = {k: typed(k, r[k]) for k in TX_FIELDS}; row["date_update"] = dt.date.fromisoformat(r["transaction_dt"][:10])
            rows.append(tx_tuple(row)); loaded[r["shard"]] += 1
        dset = set(days)
        out = [tx_tuple(r) for r in base_tx if r["date_update"] not in dset] + rows
        present = {r["shard"] for r in lines}
        rep, run = [], 0
        for s in shards:
            run += loaded[s]; rep.append((s, s in present, loaded[s], run))
        return out, rej, rep

    def validate_lines():
        out = []
        for r in lines:
            day = valid_day(r["transaction_dt"])
            if r["shard"] is None or not (1 <= r["shard"] <= 10): reason = "shard"
            elif day is None: reason = "no_day"
            else: reason = first_fail(TX_FIELDS, r)
            if reason: out.append((r["shard"], r["line_no"], reason, day))
        return out

    # ---- mart
    def mart(tx_rows, cur_rows, days):
        """tx_rows: tuples in TXC order; cur_rows: tuples in RATE order."""
        dset = set(days)
        rates = collections.defaultdict(list)
        for c in cur_rows:
            if c[2] == 420 and c[0] is not None and c[1] is not None:
                rates[(c[1], c[0].date())].append(c[3])
        groups = {}
        for t in tx_rows:
            r = dict(zip(TXC, t))
            if r["date_update"] not in dset or r["status"] != "done": continue
            if r["account_number_from"] is None or r["account_number_from"] <= 0: continue
            if r["account_number_to"] is None or r["account_number_to"] <= 0: continue
            g = groups.setdefault((r["date_update"], r["currency_code"]), {"sum": None, "cnt": 0, "acc": set()})
            matched = rates.get((r["currency_code"], r["date_update"]), []) if r["currency_code"] is not None else []
            pairs = matched if matched else [None]
            for rate in pairs:
                rr = rate if rate is not None else Decimal(1)
                if r["amount"] is not None:
                    g["sum"] = (g["sum"] or Decimal(0)) + Decimal(r["amount"]) * rr
                if r["operation_id"] is not None: g["cnt"] += 1
            g["acc"].add(r["account_number_from"])
        out = []
        for (d, c), g in groups.items():
            a = len(g["acc"])
            amt = g["sum"].quantize(Decimal("0.01"), ROUND_HALF_UP) if g["sum"] is not None else None
            avg = (Decimal(g["cnt"]) / Decimal(a)).quantize(Decimal("0.0001"), ROUND_HALF_UP) if a else None
            out.append((d, c, amt, g["cnt"], avg, a))
        return out

    def audits():
        kept = [r for r in stx if r["status"] == "done" and (r["account_number_from"] or 0) > 0 and (r["account_number_to"] or 0) > 0]
        usable = {(c["date_update"].date(), c["currency_code"]) for c in scur if c["currency_code_with"] == 420 and c["currency_with_div"] is not None and c["date_update"] is not None and c["currency_code"] is not None}
        g = {}
        for r in kept:
            if r["currency_code"] == 420: continue
            k = (r["date_update"], r["currency_code"])
            if k in usable: continue
            n, s = g.get(k, (0, None))
            g[k] = (n + 1, s if r["amount"] is None else (s or 0) + r["amount"])
        missing = [k + v for k, v in g.items()]
        dup = collections.defaultdict(list)
        for c in scur:
            if c["currency_code_with"] == 420 and c["currency_code"] is not None and c["date_update"] is not None:
                dup[(c["date_update"].date(), c["currency_code"])].append(c["currency_with_div"])
        duprates = []
        for k, v in dup.items():
            if len(v) > 1:
                nn = [x for x in v if x is not None]
                duprates.append(k + (len(v), min(nn) if nn else None, max(nn) if nn else None))
        ops = collections.defaultdict(list)
        for r in stx:
            if r["operation_id"] is not None: ops[r["operation_id"]].append(r)
        dupops = []
        for k, v in ops.items():
            if len(v) > 1:
                ts = [r["transaction_dt"] for r in v if r["transaction_dt"] is not None]
                dupops.append((k, len(v), len({tx_tuple(r) for r in v}), min(ts) if ts else None, max(ts) if ts else None))
        ex = {}
        for r in stx:
            e = ex.setdefault(r["date_update"], [0, 0, 0, 0])
            test = not ((r["account_number_from"] or 0) > 0 and (r["account_number_to"] or 0) > 0)
            nd = r["status"] != "done"
            e[0] += 1; e[1] += test; e[2] += nd; e[3] += (not test and not nd)
        excl = [(k,) + tuple(v) for k, v in ex.items()]
        return missing, duprates, dupops, excl

    E = {}
    E["stream_to_raw"] = (landed, lambda row: (row["id"], row["raw_json"], row["object_type"]))
    E["dropped_messages"] = (dropped, None)
    E["message_kind_counts"] = (kinds, None)
    E["late_message_days"] = (late_days, None)
    E["stream_to_staging_transactions"] = (lambda: direct()[0], None)
    E["stream_to_staging_rates"] = (lambda: direct()[1], None)
    E["stream_rejects"] = (lambda: direct()[2], None)
    E["parse_topic_envelopes"] = (envelopes, None)
    E["raw_to_staging_transactions"] = (lambda: raw_load([D], stx, scur)[0], None)
    E["raw_to_staging_rates"] = (lambda: raw_load([D], stx, scur)[1], None)
    E["raw_load_rejects"] = (lambda: raw_load([D], stx, scur)[2], None)
    E["raw_to_staging_backfill"] = (lambda: raw_load(RANGE, stx, scur)[0], None)
    E["raw_rates_backfill"] = (lambda: raw_load(RANGE, stx, scur)[1], None)
    E["validate_raw_history"] = (validate_raw, None)
    E["csv_rates_merge"] = (lambda: rate_file(scur)[0], None)
    E["csv_new_rates"] = (lambda: rate_file(scur)[1], None)
    E["csv_rate_rejects"] = (lambda: rate_file(scur)[2], None)
    E["ignored_rate_corrections"] = (lambda: rate_file(scur)[3], None)
    E["csv_transactions_day"] = (lambda: csv_load([D], stx)[0], None)
    E["csv_transaction_rejects"] = (lambda: csv_load([D], stx)[1], None)
    E["csv_shard_report"] = (lambda: csv_load([D], stx)[2], None)
    E["csv_transactions_backfill"] = (lambda: csv_load(RANGE, stx)[0], None)
    E["validate_transaction_batches"] = (validate_lines, None)
    E["global_metrics_day"] = (lambda: mart([tx_tuple(r) for r in stx], [rate_tuple(r) for r in scur], [D]), None)
    E["global_metrics_backfill"] = (lambda: mart([tx_tuple(r) for r in stx], [rate_tuple(r) for r in scur], RANGE), None)
    E["missing_usd_rates"] = (lambda: audits()[0], None)
    E["duplicate_daily_rates"] = (lambda: audits()[1], None)
    E["duplicate_operations"] = (lambda: audits()[2], None)
    E["mart_exclusions"] = (lambda: audits()[3], None)
    E["cluster_table_layout"] = (lambda: [tx_tuple(r) for r in stx], None)
    def main_tx():
        raw_rows = []
        for (i, t, k) in landed():
            raw_rows.append({"id": i, "raw_json": t, "object_type": k, "senv": envelope(t, strict=True)})
        return raw_load(RANGE, [], [], raw_rows)
    E["main_path_mart"] = (lambda: mart(*main_tx()[:2], RANGE), None)
    E["direct_path_mart"] = (lambda: mart(direct()[0], direct()[1], RANGE), None)
    def csv_path():
        merged = rate_file([])[0]
        return mart(csv_load(RANGE, [])[0], merged, RANGE)
    E["csv_path_mart"] = (csv_path, None)
    def daily_cycle():
        tx1, cur1, _ = raw_load([D], stx, scur)
        cur_dicts = [dict(zip(RATE_FIELDS, c)) for c in cur1]
        merged = rate_file(cur_dicts)[0]
        tx_dicts = [dict(zip(TXC, t)) for t in tx1]
        tx2 = csv_load([D], tx_dicts)[0]
        return mart(tx2, merged, [D])
    E["daily_cycle_mart"] = (daily_cycle, None)
    def daily_cycle_report():
        tx1, cur1, rej1 = raw_load([D], stx, scur)
        cur_dicts = [dict(zip(RATE_FIELDS, c)) for c in cur1]
        merged, added, rej2, _ = rate_file(cur_dicts)
        tx_dicts = [dict(zip(TXC, t)) for t in tx1]
        tx2, rej3, _ = csv_load([D], tx_dicts)
        out = [
            ("raw_to_staging", "staging/transactions", "loaded", None, sum(1 for t in tx1 if t[9] == D)),
            ("raw_to_staging", "staging/currencies", "loaded", None, sum(1 for c in cur1 if c[0] is not None and c[0].date() == D)),
            ("csv_rates_merge", "staging/currencies", "loaded", None, len(added)),
            ("csv_transactions", "staging/transactions", "loaded", None, sum(1 for t in tx2 if t[9] == D)),
            ("global_metrics", "dwh/global_metrics", "loaded", None, len(mart(tx2, merged, [D]))),
        ]
        for stage, name, rejects in (("raw_to_staging", "raw_load_rejects", [r[2] for r in rej1]),
                                     ("csv_rates_merge", "rate_file_rejects", [r[1] for r in rej2]),
                                     ("csv_transactions", "csv_transaction_rejects", [r[2] for r in rej3])):
            for reason, n in collections.Counter(rejects).items():
                out.append((stage, f"quarantine/{name}", "rejected", reason, n))
        return out
    E["daily_cycle_report"] = (daily_cycle_report, None)
    def path_agreement():
        m = collections.Counter(main_tx()[0])
        d = collections.Counter(t for t in direct()[0] if t[9] is not None and R0 <= t[9] <= R1)
        return [k + (m[k], d[k]) for k in set(m) | set(d) if m[k] != d[k]]
    def latest():
        states, out = collections.defaultdict(list), []
        for r in stx:
            if r["operation_id"] is None: out.append(tx_tuple(r))
            else: states[r["operation_id"]].append(r)
        for rows in states.values():
            last = max((r["transaction_dt"] for r in rows if r["transaction_dt"] is not None), default=None)
            out += {tx_tuple(r) for r in rows if r["transaction_dt"] == last}
        return out
    E["latest_payments"] = (latest, None)
    def activity():
        rates = collections.defaultdict(list)
        for c in scur:
            if c["currency_code_with"] == 420 and c["date_update"] is not None:
                rates[c["currency_code"], c["date_update"].date()].append(c["currency_with_div"])
        accounts = {}
        for r in stx:
            if r["date_update"] not in RANGE or r["status"] != "done": continue
            if (r["account_number_from"] or 0) <= 0 or (r["account_number_to"] or 0) <= 0: continue
            pairs = (r["currency_code"] is not None and rates.get((r["currency_code"], r["date_update"]))) or [None]
            for at, side in ((0, "account_number_from"), (2, "account_number_to")):
                a = accounts.setdefault(r[side], [None, 0, None, 0, set()])
                a[4].add(r["date_update"])
                for rate in pairs:
                    if r["amount"] is not None: a[at] = (a[at] or Decimal(0)) + r["amount"] * (Decimal(1) if rate is None else rate)
                    a[at + 1] += r["operation_id"] is not None
        cents = lambda x: None if x is None else x.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return [(k, cents(a[0]), a[1], cents(a[2]), a[3], len(a[4])) for k, a in accounts.items()]
    E["account_activity"] = (activity, None)
    def late_rates():
        merged, added, _, _ = rate_file(scur)
        days = {a[1].date() for a in added if a[3] == 420 and R0 <= a[1].date() <= R1}
        tx = [tx_tuple(r) for r in stx]
        before = {r[:2]: r[2] for r in mart(tx, [rate_tuple(r) for r in scur], RANGE)}
        return [r + (before[r[:2]],) for r in mart(tx, merged, days)]
    E["late_rates_refresh"] = (late_rates, None)
    def compacted():
        out = []
        for r in raw:
            e, day = r["senv"], None
            if e and e["rec"] and e["type"] in ("TRANSACTION", "CURRENCY"):
                day = valid_day(e["rec"]["transaction_dt" if e["type"] == "TRANSACTION" else "date_update"])
            out.append((r["id"], r["raw_json"], r["object_type"], r["loaded_at"], day))
        return out
    E["raw_compaction"] = (compacted, None)
    def restart():
        n = collections.Counter(row[2] for row in landed())
        return [(kind, n[kind], n[kind], 0) for kind in ("TRANSACTION", "CURRENCY")]
    E["stream_restart_report"] = (restart, lambda row: (row["object_type"], row["reported_rows"], row["stored_rows"], row["restart_batches"]))
    E["path_agreement"] = (path_agreement, None)
    def late_refresh():
        days = set()
        for r in raw:
            e = r["senv"]
            if not e or e["type"] != "TRANSACTION" or e["rec"] is None: continue
            day = valid_day(e["rec"]["transaction_dt"])
            if day and R0 <= day <= R1 and utc_day(r["loaded_at"]) > day: days.add(day)
        tx1, cur1, _ = raw_load(sorted(days), stx, scur)
        return mart(tx1, cur1, sorted(days))
    E["late_days_refresh"] = (late_refresh, None)
    def comparison():
        main = {(r[0], r[1]): r for r in mart(*main_tx()[:2], RANGE)}
        dire = {(r[0], r[1]): r for r in mart(direct()[0], direct()[1], RANGE)}
        out = []
        for k in set(main) | set(dire):
            m, d = main.get(k), dire.get(k)
            mv = (m[2], m[3], m[5]) if m else (None, None, None)
            dv = (d[2], d[3], d[5]) if d else (None, None, None)
            if m is None or d is None or mv != dv:
                out.append(k + (mv[0], dv[0], mv[1], dv[1], mv[2], dv[2]))
        return out
    E["mart_path_comparison"] = (comparison, None)
    return E

