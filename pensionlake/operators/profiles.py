"""Company profile responses to typed fields with a per-field cleansing status.

A stored registry response holds the profile under ``businessInfodto`` (or
at the top level).  It is parsed once per row with ``from_json`` into a
string map; every output field then reads the first non-empty of its
aliases.  Typed fields (capital amounts, dates, head count) record
``cleansed``, ``null_input`` or ``parse_failed`` in ``cleansing_status``;
a response that is not valid JSON marks every typed field ``parse_failed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import CURRENCY_SIGNS, scaled_number
from pensionlake.functions.text import strip_ws

PROFILE_KEY = "businessInfodto"
WIDE_YEARS = (1900, 2100)
# Head-count text meaning "not disclosed": treated as a missing value.
UNDISCLOSED = "企业选择不公示"

# Text fields and the response keys they are read from, first non-empty wins.
TEXT_FIELDS: dict[str, tuple[str, ...]] = {
    "registered_status": ("registered_status", "status"),
    "legal_person_name": ("legal_person_name", "le_rep"),
    "address": ("address",),
    "codename": ("codename",),
    "company_name": ("company_name",),
    "company_en_name": ("company_en_name",),
    "currency": ("currency",),
    "credit_code": ("credit_code", "unite_code"),
    "register_code": ("register_code",),
    "organization_code": ("organization_code",),
    "company_type": ("company_type",),
    "industry_name": ("industry_name", "industry"),
    "registration_organ_name": ("registration_organ_name",),
    "start_end": ("start_end",),
    "business_scope": ("business_scope",),
    "telephone": ("telephone",),
    "email_address": ("email_address",),
    "website": ("website",),
    "company_former_name": ("company_former_name",),
    "control_id": ("control_id",),
    "control_name": ("control_name",),
    "bene_id": ("bene_id",),
    "bene_name": ("bene_name",),
    "province": ("province",),
    "department": ("department",),
    "legal_person_id": ("legalPersonId", "legal_person_id"),
    "logo_url": ("logoUrl", "logo_url"),
    "type_code": ("typeCode", "type_code"),
    "registered_capital_currency": ("registeredCapitalCurrency", "registered_capital_currency"),
    "full_register_type_desc": ("fullRegisterTypeDesc", "full_register_type_desc"),
    "industry_code": ("industryCode", "industry_code"),
}
AMOUNT_FIELDS: dict[str, tuple[str, ...]] = {
    "registered_capital": ("registerCaptial", "registered_capital"),
    "actual_capital": ("actualCapi", "actual_capital"),
}
DATE_FIELDS: dict[str, tuple[str, ...]] = {
    "registered_date": ("registered_date", "est_date"),
    "start_date": ("start_date", "startDate"),
    "end_date": ("end_date", "endDate"),
    "update_time": ("updateTime", "update_time"),
}
HEADCOUNT_FIELD = ("colleagues_num", ("collegues_num", "colleagues_num"))


def _first(doc: Column, keys: tuple[str, ...]) -> Column:
    """First non-empty trimmed value among ``keys``; null when none."""
    vals = [F.nullif(strip_ws(F.try_element_at(doc, F.lit(k))), F.lit("")) for k in keys]
    return F.coalesce(*vals) if len(vals) > 1 else vals[0]


def capital_amount(s: Column) -> Column:
    """Capital text to yuan: currency signs and commas removed, 万 / 亿 scaled.

    Text in another currency ('1000万美元') does not parse.
    """
    cleaned = F.translate(F.translate(s, CURRENCY_SIGNS, ""), ", 　", "")
    return scaled_number(cleaned).try_cast("decimal(24,2)")


def headcount(s: Column) -> Column:
    """Employee count: a range gives its lower bound, '少于N' gives N,
    '超过N' and other text give null."""
    t = F.translate(s, "人,", "")
    t = F.when(t.startswith("少于"), F.substring(t, 3, 1 << 20)).otherwise(t)
    t = F.when(t.contains("至"), F.substring_index(t, "至", 1)).otherwise(t)
    t = F.when(t.contains("-"), F.substring_index(t, "-", 1)).otherwise(t)
    return strip_ws(t).try_cast("decimal(20,4)").try_cast("int")


def _status(raw: Column, value: Column, bad_json: Column) -> Column:
    return (F.when(bad_json, F.lit("parse_failed")).when(raw.isNull(), F.lit("null_input"))
            .when(value.isNull(), F.lit("parse_failed")).otherwise(F.lit("cleansed")))


def cleanse_company_profiles(profiles: DataFrame, json_col: str = "profile_json") -> DataFrame:
    """One typed row per profile: about forty fields and ``cleansing_status``."""
    text = F.col(json_col)
    inner = F.get_json_object(text, f"$.{PROFILE_KEY}")
    doc = F.from_json(F.coalesce(inner, text), "map<string,string>")
    parsed = profiles.select("company_id", text.alias("__json"), doc.alias("__doc"))
    bad_json = F.col("__json").isNotNull() & F.col("__doc").isNull()
    d = F.col("__doc")
    raws: dict[str, Column] = {}
    values: dict[str, Column] = {}
    for name, keys in AMOUNT_FIELDS.items():
        raws[name] = _first(d, keys)
        values[name] = capital_amount(F.col(f"__raw_{name}"))
    for name, keys in DATE_FIELDS.items():
        raws[name] = _first(d, keys)
        values[name] = standardize_date(F.col(f"__raw_{name}"), WIDE_YEARS)
    hc_name, hc_keys = HEADCOUNT_FIELD
    hc = _first(d, hc_keys)
    raws[hc_name] = F.when(hc != UNDISCLOSED, hc)
    values[hc_name] = headcount(F.col(f"__raw_{hc_name}"))
    staged = parsed.withColumns({f"__raw_{n}": e for n, e in raws.items()})
    typed = staged.withColumns(values)
    status = F.create_map(*[x for n in values for x in (
        F.lit(n), _status(F.col(f"__raw_{n}"), F.col(n), bad_json))])
    texts = [_first(d, keys).alias(name) for name, keys in TEXT_FIELDS.items()]
    return typed.select("company_id", *values.keys(), *texts, status.alias("cleansing_status"))
