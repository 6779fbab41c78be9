"""Plain-Python restatements of the jobs' definitions, used as test oracles.

They loop over rows one at a time and favour obviousness over speed; tests
run them on small inputs only.
"""

from __future__ import annotations

import calendar
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

STOP = {"and", "an", "i", "not", "is", "are", "?", ".", "who", "in", "to", "how", "a", "the",
        "using"}


def title_keywords(title):
    return [t.lower() for t in title.split(" ") if t.lower() not in STOP]


def request_keywords(title):
    if title != "" and title.rstrip(" ") == "":
        return []
    return [t.lower() for t in title.rstrip(" ").split(" ") if t.lower() not in STOP]


def counts(rows):
    """rows: iterable of (title, tags) -> {(keyword, tag): cnt}."""
    out = Counter()
    for title, tags in rows:
        if title is None or tags is None:
            continue
        kws = title_keywords(title)
        pieces = tags.split("|")
        for k in kws:
            for t in pieces:
                out[(k, t)] += 1
    return dict(out)


def scores(title, cnt_by_keyword):
    score = Counter()
    for kw in request_keywords(title):
        for tag, c in cnt_by_keyword.get(kw, {}).items():
            score[tag] += c
    return score


def recommend(title, cnt_by_keyword, k=3):
    ranked = sorted(scores(title, cnt_by_keyword).items(), key=lambda x: (-x[1], x[0].encode("utf-8")))[:k]
    return sorted((t for t, _ in ranked), key=lambda s: s.encode("utf-8"))


def by_keyword(cnt):
    idx = defaultdict(dict)
    for (k, t), c in cnt.items():
        idx[k][t] = c
    return idx


def _micros(text):
    try:
        d = Decimal(str(text).strip())
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    return int((d * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def decode(value):
    """-> dict(sid, title, content, tags, sent_us, error)."""
    bad = dict(sid=None, title=None, content=None, tags=None, sent_us=None, error="malformed")
    if value is None:
        return bad
    try:
        doc = json.loads(value, parse_float=Decimal, parse_int=Decimal)
    except (ValueError, RecursionError):
        return bad
    if isinstance(doc, str):
        try:
            doc = json.loads(doc, parse_float=Decimal, parse_int=Decimal)
        except (ValueError, RecursionError):
            return bad
    if not isinstance(doc, dict):
        return bad

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, Decimal):
            return str(v)
        return v

    for f in ("sid", "title", "content", "timestamp"):
        if isinstance(doc.get(f), (dict, list)):
            return bad
    tags = doc.get("tags")
    if tags is not None and not (isinstance(tags, list)
                                 and all(t is None or isinstance(t, str) for t in tags)):
        return bad
    if doc.get("title") is None:
        return dict(bad, error="missing_title")
    ts = doc.get("timestamp")
    sent = None
    if ts is not None and not isinstance(ts, bool):
        sent = _micros(ts)
    return dict(sid=text(doc.get("sid")), title=text(doc.get("title")),
                content=text(doc.get("content")), tags=tags, sent_us=sent, error=None)


# --- history ----------------------------------------------------------------

def current_rows(questions):
    best = {}
    for q in questions:
        b = best.get(q["id"])
        if b is None or q["last_activity_date"] > b["last_activity_date"]:
            best[q["id"]] = q
    return best


def tag_set(tags):
    if tags is None:
        return []
    out = []
    for p in tags.split("|"):
        if p != "" and p not in out:
            out.append(p)
    return out


def tag_popularity(questions):
    cur = current_rows(questions)
    stats = {}
    tagged = 0
    for q in cur.values():
        ts = tag_set(q["tags"])
        if ts:
            tagged += 1
        for t in ts:
            n, lo, hi = stats.get(t, (0, None, None))
            d = q["creation_date"]
            stats[t] = (n + 1, d if lo is None or d < lo else lo, d if hi is None or d > hi else hi)
    return {t: (n, lo, hi, n / tagged) for t, (n, lo, hi) in stats.items()}


def tag_cooccurrence(questions):
    out = Counter()
    for q in current_rows(questions).values():
        ts = sorted(tag_set(q["tags"]), key=lambda s: s.encode("utf-8"))
        for i in range(len(ts)):
            for j in range(i + 1, len(ts)):
                out[(ts[i], ts[j])] += 1
    return dict(out)


def keyword_document_frequency(questions):
    ids = defaultdict(set)
    occ = Counter()
    for q in questions:
        if q["title"] is None:
            continue
        for k in title_keywords(q["title"]):
            ids[k].add(q["id"])
            occ[k] += 1
    return {k: (len(ids[k]), occ[k]) for k in occ}


def apply_edit(tags, removed, added):
    removed = removed or []
    out = [t for t in tags if t not in removed]
    for a in added or []:
        if a is None:
            continue
        for p in a.split(","):
            if p.strip() == "" or p in out:
                continue
            out.append(p)
    return out


def apply_edits(suggestions, edits):
    """suggestions: {request_id: [tags]}; edits: rows -> {rid: (tags, n, last)}."""
    uniq = {e["edit_id"]: e for e in edits}
    per = defaultdict(list)
    for e in uniq.values():
        if e["request_id"] in suggestions:
            per[e["request_id"]].append(e)
    out = {}
    for rid, es in per.items():
        es.sort(key=lambda e: (e["edited_at"], e["edit_id"]))
        tags = list(suggestions[rid])
        for e in es:
            tags = apply_edit(tags, e["removed"], e["added"])
        out[rid] = (tags, len(es), max(e["edited_at"] for e in es))
    return out


# --- metrics ----------------------------------------------------------------

def response_latency(responses):
    out = {}
    for r in responses:
        try:
            doc = json.loads(r["value"], parse_float=Decimal, parse_int=Decimal)
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict):
            continue
        ts = doc.get("timestamp")
        if ts is None or isinstance(ts, (bool, dict, list)):
            continue
        sent = _micros(ts)
        if sent is None:
            continue
        recv = micros_of(r["received_at"])
        out[r["delivery_id"]] = (r["consumer"], sent, recv, recv - sent)
    return out


def micros_of(ts):
    """Epoch microseconds of a UTC datetime (naive values are taken as UTC)."""
    return calendar.timegm(ts.utctimetuple()) * 1000000 + ts.microsecond


# --- key-value dump ---------------------------------------------------------

def parse_store_value(v):
    """Pairs of one dump value, or None when the entry must be rejected."""
    if v is None:
        return None
    if v.startswith("WrappedArray("):
        if not v.endswith(")"):
            return None
        inner = v[len("WrappedArray("):-1]
        if inner == "":
            return []
        if not (inner.startswith("[") and inner.endswith("]")):
            return None
        out = []
        for e in inner[1:-1].split("], ["):
            tag, comma, digits = e.rpartition(",")
            if not comma or not digits or any(c not in "0123456789" for c in digits):
                return None
            if int(digits) > 2 ** 63 - 1:
                return None
            out.append((tag, int(digits)))
        return out
    try:
        doc = json.loads(v)
    except ValueError:
        return None
    if not isinstance(doc, list):
        return None
    out = []
    for e in doc:
        if not isinstance(e, dict) or set(e) != {"tag", "cnt"}:
            return None
        tag, cnt = e["tag"], e["cnt"]
        if not isinstance(tag, str) or isinstance(cnt, bool) or not isinstance(cnt, int):
            return None
        if cnt < 0 or cnt > 2 ** 63 - 1:
            return None
        out.append((tag, cnt))
    return out


def import_dump(rows, prefix="questionTag:"):
    out = Counter()
    for r in rows:
        key = r["key"]
        if key is None or not key.startswith(prefix):
            continue
        pairs = parse_store_value(r["value"])
        if pairs is None:
            continue
        for t, c in pairs:
            out[(key[len(prefix):], t)] += c
    return dict(out)
