"""Plain-Python versions of the catalog and usage rules, row by row, to check the Spark jobs.

Written straight from the rules, without Spark, and only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json

import yaml

ROOT = "products/"
PRODUCT_REQUIRED = ("id", "name", "maturity", "dataProductOwner.dataDomain", "dataProductOwner.contact")
CONTRACT_REQUIRED = ("metadata.contractId", "metadata.contractName", "metadata.version")
_ABSENT = object()


def _get(doc, dotted):
    cur = doc
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _ABSENT
        cur = cur[part]
    return cur


def _plain(v):
    if isinstance(v, dict):
        return {str(k): _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)
    return v


def _text(v):
    if v is _ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def classify(files):
    """(eligible file paths with kind, skipped rows) from (file_path, dir_name) pairs."""
    by_dir = {}
    for f in files:
        d = f["dir_name"]
        kind = "other"
        if f["file_path"] == f"{ROOT}{d}/{d}.yaml":
            kind = "product"
        elif f["file_path"].startswith(f"{ROOT}{d}/contracts/"):
            rest = f["file_path"][len(f"{ROOT}{d}/contracts/"):]
            if rest and "/" not in rest:
                kind = "contract"
        by_dir.setdefault(d, []).append((f, kind))
    eligible, skipped = {}, []
    for d, items in by_dir.items():
        has_p = any(k == "product" for _, k in items)
        has_c = any(k == "contract" and f["file_path"].endswith(".yaml") for f, k in items)
        for f, k in items:
            yaml_contract = k == "contract" and f["file_path"].endswith(".yaml")
            if has_p and has_c and (k == "product" or yaml_contract):
                eligible[f["file_path"]] = (d, k, f["body"])
            if not has_p:
                skipped.append((f["file_path"], d, "no_product_file"))
            elif k == "product" and not has_c:
                skipped.append((f["file_path"], d, "no_contracts"))
            elif k == "contract" and not f["file_path"].endswith(".yaml"):
                skipped.append((f["file_path"], d, "not_yaml"))
    return eligible, skipped


def decode(eligible):
    """file_path -> (dir, kind, doc or None, parse_error, missing_keys)."""
    out = {}
    for path, (d, kind, body) in eligible.items():
        try:
            doc = _plain(yaml.safe_load(body))
        except Exception:
            out[path] = (d, kind, None, True, [])
            continue
        required = PRODUCT_REQUIRED if kind == "product" else CONTRACT_REQUIRED
        missing = [k for k in required if _get(doc, k) is _ABSENT]
        nn = "dataAssetOwner" if kind == "product" else "output"
        if isinstance(doc, dict) and nn in doc and doc[nn] is None:
            missing.append(nn)
        out[path] = (d, kind, doc, False, sorted(missing))
    return out


def _as_list(doc, key):
    v = _get(doc, key)
    if v is _ABSENT:
        return []
    if not isinstance(v, list):
        v = [v]
    return [json.dumps(x) for x in v]


def snapshot(files, quarantine=True):
    """Snapshot rows (without the run stamp) as dicts, with file_path."""
    eligible, _ = classify(files)
    docs = decode(eligible)
    bad_dirs = {d for d, k, doc, err, miss in docs.values() if err or miss}
    products = {}
    for path, (d, kind, doc, err, miss) in docs.items():
        if kind == "product" and (not quarantine or d not in bad_dirs):
            dao = _get(doc, "dataAssetOwner")
            products[d] = {
                "dp_id": _text(_get(doc, "id")), "dp_name": _text(_get(doc, "name")),
                "dp_owner_dataDomain": _text(_get(doc, "dataProductOwner.dataDomain")),
                "dp_owner_contact": _text(_get(doc, "dataProductOwner.contact")),
                "da_owner_dataDomain": "" if _get(doc, "dataAssetOwner.dataDomain") is _ABSENT
                else _text(_get(doc, "dataAssetOwner.dataDomain")),
                "da_owner_contact": "" if _get(doc, "dataAssetOwner.contact") is _ABSENT
                else _text(_get(doc, "dataAssetOwner.contact")),
                "dp_maturity": _text(_get(doc, "maturity")),
            }
            del dao
    rows = []
    for path, (d, kind, doc, err, miss) in docs.items():
        if kind != "contract" or d not in products:
            continue
        storage = _get(doc, "output.storage")
        rows.append({
            **products[d],
            "dpc_id": _text(_get(doc, "metadata.contractId")),
            "dpc_name": _text(_get(doc, "metadata.contractName")),
            "dpc_version": _text(_get(doc, "metadata.version")),
            "dpc_input_port": _as_list(doc, "inputs"),
            "dpc_output_port": "{}" if storage is _ABSENT else json.dumps(storage),
            "dpc_quality": _as_list(doc, "quality"),
            "file_path": path,
        })
    return rows


def failures(files):
    eligible, _ = classify(files)
    return sorted((p, err, tuple(miss)) for p, (d, k, doc, err, miss) in decode(eligible).items() if err or miss)


def ports(snap):
    out = []
    for r in snap:
        try:
            port = json.loads(r["dpc_output_port"])
        except Exception:
            port = None
        if isinstance(port, dict) and port.get("system") == "bigquery":
            addr = tuple(_text(port.get(k, _ABSENT)) for k in ("projectId", "dataset", "table"))
            out.append((r["dp_id"], r["dpc_id"], addr))
    return out


def principal_class(flag, email):
    if flag is None:
        return None
    if flag:
        return "user"
    if email is None:
        return None
    return "looker_user" if "looker" in email else "service_account"


def utc_day(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def attributed(snap, log):
    by_addr = {}
    for dp, dpc, addr in ports(snap):
        by_addr.setdefault(addr, []).append((dp, dpc))
    out = []
    for r in log:
        if r["is_sa_self_ref_flag"] is not False:
            continue
        addr = (r["table_catalog"], r["table_schema"], r["table_name"])
        for dp, dpc in by_addr.get(addr, []):
            out.append((r["job_id"], dp, dpc, utc_day(r["query_time"]), r["query_time"], r["principalEmail"],
                        principal_class(r["is_user_flag"], r["principalEmail"])))
    return out


def usage_daily(snap, log):
    groups = {}
    for job, dp, dpc, day, ts, email, cls in attributed(snap, log):
        g = groups.setdefault((dp, dpc, day), {"user": set(), "looker_user": set(), "service_account": set()})
        if cls is not None and email is not None:
            g[cls].add(email)
    rows = []
    for (dp, dpc, day), g in groups.items():
        users, looker, sas = sorted(g["user"]), sorted(g["looker_user"]), sorted(g["service_account"])
        rows.append((dp, dpc, day, users, looker, sas, len(sas), len(users), len(looker)))
    return rows


def upsert(target, source, as_of):
    """Merge result rows (tuples in usage column order)."""
    src = {(r[0], r[1], r[2]): r for r in source}
    matched = set()
    out = []
    for t in target:
        key = (t[0], t[1], t[2])
        s = src.get(key) if None not in key and t[2] <= as_of else None
        if s is not None:
            matched.add(key)
            out.append((t[0], t[1], t[2], *s[3:]))
        else:
            out.append(t)
    out.extend(s for k, s in src.items() if k not in matched)
    return out
