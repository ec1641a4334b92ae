"""Parsing stored company-registry responses (search hits, labels, profiles).

Responses are JSON text.  ``from_json`` parses them on the executors; a
truncated or malformed document parses to null instead of failing the task.
Objects whose field names vary between API versions are read as
``map<string,string>`` so each field can take the first non-empty alias.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pensionlake.functions.text import col_

SEARCH_SCHEMA = T.StructType([
    T.StructField("list", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("company", T.MapType(T.StringType(), T.StringType())),
])

# Output field and the aliases it is read from, in order of preference.
HIT_FIELDS = {
    "hit_id": ("companyId", "id"),
    "hit_name": ("companyFullName", "name"),
    "credit_code": ("unite_code", "creditCode"),
    "match_type": ("type", "matchType"),
}

LABEL_SCHEMA = T.StructType([
    T.StructField("companyId", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StructType([
            T.StructField("companyId", T.StringType()),
            T.StructField("lv1Name", T.StringType()),
            T.StructField("lv2Name", T.StringType()),
            T.StructField("lv3Name", T.StringType()),
            T.StructField("lv4Name", T.StringType()),
        ]))),
    ]))),
])


def first_non_empty(m: Column, aliases) -> Column:
    return F.coalesce(*[F.nullif(m.getItem(a), F.lit("")) for a in aliases])


def search_hit(json_col) -> Column:
    """The first hit of a search response (list[0], else the direct 'company')."""
    parsed = F.from_json(col_(json_col), SEARCH_SCHEMA)
    hits = parsed.getField("list")
    return F.when(F.size(hits) > 0, F.try_element_at(hits, F.lit(1))).otherwise(parsed.getField("company"))


def hit_fields(json_col) -> dict[str, Column]:
    hit = search_hit(json_col)
    return {name: first_non_empty(hit, aliases) for name, aliases in HIT_FIELDS.items()}


def parse_labels(json_col) -> Column:
    return F.from_json(col_(json_col), LABEL_SCHEMA)
