"""Decoding of YAML documents into JSON text, and JSON-path helpers over the decoded text.

YAML has no Spark reader, so decoding is the one step that runs Python on executors: a vectorised
``mapInPandas`` over batches of file bodies. Everything after it (key checks, projections, list
handling) runs in the JVM on the JSON text through ``from_json``, ``get_json_object`` and the
variant functions.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    import yaml

    _Loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
except ImportError:
    yaml = None
    _Loader = None



def _plain(value):
    """YAML values as JSON-serialisable Python: keys, dates and odd floats as text, sets as ordered lists."""
    if isinstance(value, dict):
        return {k if isinstance(k, str) else str(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, (set, frozenset)):
        return sorted((_plain(v) for v in value), key=str)
    if isinstance(value, (dt.date, dt.datetime)):
        return str(value)
    if isinstance(value, float) and not math.isfinite(value):
        return str(value)
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return value


def yaml_to_json(body: str | None) -> tuple[bool, str | None]:
    """(parse_error, JSON text). One YAML document per body; anything unreadable is a parse error, and so is
    what JSON text can't hold, such as a list that contains itself."""
    if yaml is None:
        raise RuntimeError("PyYAML is required to decode catalog documents")
    if body is None:
        return True, None
    try:
        text = json.dumps(_plain(yaml.load(body, Loader=_Loader)), ensure_ascii=False)
        text.encode("utf-8")  # fails on half of a surrogate pair
    except Exception:
        return True, None
    return False, text


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        decoded = [yaml_to_json(b) for b in pdf["body"]]
        out = pdf.drop(columns=["body"])
        out["parse_error"] = [d[0] for d in decoded]
        out["doc"] = [d[1] for d in decoded]
        yield out


def decode_documents(files: DataFrame) -> DataFrame:
    """Replace the ``body`` column by ``parse_error`` and ``doc`` (the document as JSON text).

    Other columns pass through unchanged, so no join is needed to re-attach them.
    """
    # The decoder is shipped to executors by value, so workers need only PyYAML, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kept = [f for f in files.schema.fields if f.name != "body"]
    schema = T.StructType(
        kept
        + [T.StructField("parse_error", T.BooleanType()), T.StructField("doc", T.StringType())]
    )
    return files.mapInPandas(_decode_batches, schema)


# ---- JSON helpers over decoded documents -------------------------------------------------------


def as_variant(doc: Column | str) -> Column:
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.try_parse_json(doc)


def _path(key: str) -> str:
    return "$." + key


def has_key(v: Column, key: str) -> Column:
    """True when the dotted key is present, even with a null value."""
    return F.variant_get(v, _path(key), "variant").isNotNull()


def is_null_value(v: Column, key: str) -> Column:
    """True when the dotted key is present with the value null."""
    return F.coalesce(F.is_variant_null(F.variant_get(v, _path(key), "variant")), F.lit(False))


def text_at(doc: Column | str, key: str) -> Column:
    """Scalar at a dotted key as the text it was written with (numbers as Python prints them)."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.get_json_object(doc, _path(key))


def json_at(v: Column, key: str, default: str | None = None) -> Column:
    """The value at a dotted key as JSON text; ``default`` when the key is absent."""
    node = F.variant_get(v, _path(key), "variant")
    out = F.to_json(node)
    return out if default is None else F.when(node.isNull(), F.lit(default)).otherwise(out)


def json_list_at(v: Column, key: str) -> Column:
    """A list-valued key as an array of JSON texts: a single value wraps into a one-element list,
    an absent key gives ``[]`` and an explicit null gives ``["null"]``."""
    node = F.variant_get(v, _path(key), "variant")
    items = F.try_variant_get(v, _path(key), "array<variant>")
    return (
        F.when(node.isNull(), F.array().cast("array<string>"))
        .when(items.isNotNull(), F.transform(items, lambda x: F.to_json(x)))
        .otherwise(F.array(F.to_json(node)))
    )


def json_items_at(doc: Column | str, key: str) -> Column:
    """A list-valued key as ``array<string>`` of element JSON texts, taken from the text itself so
    scalars keep the spelling they were decoded with. One value is one element; null or absent
    gives no elements."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    v = F.try_parse_json(doc)
    node = F.variant_get(v, _path(key), "variant")
    is_list = F.try_variant_get(v, _path(key), "array<variant>").isNotNull()
    raw = F.get_json_object(doc, _path(key))
    return (
        F.when(node.isNull() | F.is_variant_null(node), F.array().cast("array<string>"))
        .when(is_list, F.from_json(raw, "array<string>"))
        .otherwise(F.array(raw))
    )
