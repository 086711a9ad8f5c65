"""Which fields feed documents carry, and of which type.

Documents nest to any depth, so each is walked in Python, by an Arrow-batched function
that returns one entry per distinct path: a few for a body of thousands of dates.
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.sources.feeds import spread, utc_day

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
FOUND = "array<struct<path: string, json_type: string, value_count: bigint>>"


def not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def step(above: tuple[str, ...], key: str) -> str:
    """How a path names an object's key: countries, regions and dates by what they are, others as they stand."""
    if not above:
        return "{country}"
    if len(above) == 1:
        return key if key == "All" else "{region}"
    return "{date}" if len(above) == 3 and above[2] == "dates" and "[]" not in above else key


def values_by_path(body: str | None) -> Counter | None:
    """How many values of each type lie at each path of a JSON object; None for any other text."""
    try:
        document = json.loads(body or "", parse_int=float, parse_constant=not_json)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    found, open_values = Counter(), [((), document)]
    while open_values:
        above, value = open_values.pop()
        inner = ((step(above, k), v) for k, v in value.items()) if isinstance(value, dict) else (("[]", v) for v in value)
        for name, child in inner:
            path = (*above, name)
            found["/".join(path), JSON_TYPES[type(child)]] += 1
            if isinstance(child, (dict, list)):
                open_values.append((path, child))
    return found


def structure_of(bodies: pd.Series) -> pd.Series:
    # A lone half of a surrogate pair can't be stored as UTF-8 and becomes a question mark.
    return pd.Series([[{"path": path.encode("utf-8", "replace").decode(), "json_type": kind, "value_count": n}
                       for (path, kind), n in (values_by_path(body) or {}).items()] for body in bodies], dtype=object)


def structure_profile(feed_docs: DataFrame) -> DataFrame:
    """Per measure, fetch day, path and type: the documents that have such a value, and all such values.

    Covers every response with status 200 whose body is a JSON object, accepted or not.
    A repeated key counts once, with its last value; repeated fetches count each time.
    """
    documents = spread(feed_docs.where(F.col("http_status") == 200).select("doc_id", "measure", "fetched_at", "body"))
    values = documents.select("measure", utc_day("fetched_at").alias("fetch_day"), F.inline(F.pandas_udf(structure_of, FOUND)("body")))
    return values.groupBy("measure", "fetch_day", "path", "json_type").agg(
        F.count(F.lit(1)).alias("document_count"), F.sum("value_count").alias("value_count"))
