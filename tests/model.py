"""A small pure-Python model of the payload rules, used as a brute-force check of the Spark jobs.

It is written independently of the Spark expressions, straight from the rules: parse the JSON
with the standard library, walk it, and produce the same rows or a rejection.
"""

from __future__ import annotations

import json
import math
import re

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
TEXT_FIELDS = ["started_at", "finished_at", "user_agent", "utc_offset", "user_language"]


class Reject(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("duplicate key")
    return dict(pairs)


def _bad_constant(name):
    raise Reject(f"non-standard constant {name}")


def loads(text):
    if text is None:
        raise Reject("null payload")
    try:
        return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_bad_constant)
    except (ValueError, RecursionError) as e:
        raise Reject(f"malformed: {e}") from None


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def trunc_int(x):
    """Truncate toward zero; None when outside int range."""
    if isinstance(x, float):
        if math.isinf(x) or math.isnan(x):
            return None
        t = int(x)
    else:
        t = x
    return t if INT_MIN <= t <= INT_MAX else None


def is_int_number(x):
    return is_num(x) and trunc_int(x) is not None


def is_integer(x):
    return is_num(x) and trunc_int(x) is not None and float(x) == float(trunc_int(x))


def suffix(key):
    m = re.search(r"([0-9]+)\Z", key)
    if m:
        return m.group(1)
    return key[-1:] if key else ""


def survey(task, obj):
    choice, answers, filters = obj.get("choice"), obj.get("answers"), obj.get("filters")
    if not isinstance(choice, str):
        raise Reject("choice")
    if not isinstance(answers, dict) or not isinstance(filters, dict):
        raise Reject("answers/filters")
    out = {}
    for k, a in answers.items():
        if isinstance(a, str):
            out[k] = [a]
        elif isinstance(a, list) and all(isinstance(s, str) for s in a):
            out[k] = list(a)
        else:
            raise Reject("answer")
    if not all(isinstance(f, str) for f in filters.values()):
        raise Reject("filter")
    return dict(task=task, value=None, choice=choice, answers=out, filters=dict(filters),
                marking=None, frame=None, tool=None, details=None)


def drawing(task, mark):
    tool, frame, details = mark.get("tool"), mark.get("frame"), mark.get("details")
    if not is_integer(tool) or not is_integer(frame):
        raise Reject("tool/frame")
    if not isinstance(details, list) or not all(is_integer(d) for d in details):
        raise Reject("details")
    groups = {}
    for k in mark:
        if k in ("tool", "frame", "details"):
            continue
        groups.setdefault(suffix(k), []).append(k)
    points = []
    for s in sorted(groups, key=lambda s: (len(s), s.encode("utf-8"))):
        x, y = mark.get("x" + s), mark.get("y" + s)
        if s == "" or not is_num(x) or not is_num(y):
            raise Reject("point")
        points.append((s, float(x), float(y)))
    return dict(task=task, value=None, choice=None, answers=None, filters=None,
                marking=[(x, y) for _, x, y in points], frame=trunc_int(frame), tool=trunc_int(tool),
                details=[trunc_int(d) for d in details], _points=points)


def simple(task, v):
    if not is_int_number(v):
        raise Reject("number")
    return dict(task=task, value=trunc_int(v), choice=None, answers=None, filters=None,
                marking=None, frame=None, tool=None, details=None)


def annotation_rows(payload):
    """List of (annotation_index, item_index, kind, row) or raise Reject."""
    if not isinstance(payload, list):
        raise Reject("root")
    out = []
    for ai, item in enumerate(payload):
        if not isinstance(item, dict) or not isinstance(item.get("task"), str) or "value" not in item:
            raise Reject("item")
        task, v = item["task"], item["value"]
        if isinstance(v, list):
            for ii, x in enumerate(v):
                if isinstance(x, dict):
                    if "choice" in x:
                        out.append((ai, ii, "survey", survey(task, x)))
                    else:
                        out.append((ai, ii, "drawing", drawing(task, x)))
                elif is_num(x):
                    out.append((ai, ii, "multiple", simple(task, x)))
                else:
                    raise Reject("array item")
        elif isinstance(v, dict):
            if "choice" not in v:
                raise Reject("lone drawing")
            out.append((ai, 0, "survey", survey(task, v)))
        elif is_num(v):
            out.append((ai, None, "single", simple(task, v)))
        else:
            raise Reject("value")
    return out


def _int_object(o):
    if not isinstance(o, dict) or not all(is_int_number(x) for x in o.values()):
        raise Reject("int object")
    return {k: trunc_int(x) for k, x in o.items()}


def split_subject_ids(text):
    if text is None:
        return None
    if text == "":
        return []
    out = []
    for p in text.split(","):
        if not re.fullmatch(r"-?[0-9]+", p):
            return None
        v = int(p)
        if not LONG_MIN <= v <= LONG_MAX:
            return None
        out.append(v)
    return out


def clean_label(s):
    s = re.sub(r"(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|", r"\1", s)
    return s.replace("\n", " ")


def primary_strings(workflows, contents):
    """[(wid, content_id, strings dict)] for content rows in the workflow's primary language."""
    lang = {w["id"]: w["primary_language"] for w in workflows}
    out = []
    for c in contents:
        if c["workflow_id"] in lang and c["language"] == lang[c["workflow_id"]]:
            out.append((c["workflow_id"], c["id"], json.loads(c["strings"])))
    return out


def _join(values):
    return None if values is None else ",".join(str(v) for v in values)


def _json(m):
    if m is None:
        return None
    return json.dumps(dict(sorted(m.items())), separators=(",", ":"), ensure_ascii=False)


def _label(strings, key):
    return clean_label(strings.get(key, ""))


def _is_long(x):
    return is_num(x) and not (isinstance(x, float) and (math.isinf(x) or math.isnan(x))) and float(x) == float(int(x)) and LONG_MIN <= int(x) <= LONG_MAX
