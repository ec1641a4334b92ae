"""Named quality, reconciliation and dimension-derivation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.numbers import clean_amount
from pensionlake.operators import aggregates, quality, windows
from pensionlake.operators.facts import clean_asset_facts
from pensionlake.operators.history import OPEN_END
from pensionlake.plans import duck as _d
from pensionlake.plans.load_jobs import version_folder
from pensionlake.sources.tables import FEED_TABLES, read_table, spread

KEY = quality.ASSETS_BUSINESS_KEY
FRESHNESS_AS_OF = dt.datetime(2026, 2, 1)
DIFF_AMOUNTS = ("opening_aum", "closing_aum", "contribution", "outflow_incl_benefits", "outflow", "benefits",
                "investment_gain")
DIFF_TEXT = ("plan_code", "portfolio_code", "customer_name", "company_id")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys repeated within one assets file."""
    return quality.duplicate_keys(read_table(spark, root, "asset_rows"))


def collapse_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per business key: summed assets and contributions, first row's id and name."""
    rows = read_table(spark, root, "asset_rows")
    out = quality.collapse_duplicates(
        rows, KEY, {"closing_aum": clean_amount("closing_aum"), "contribution": clean_amount("contribution")},
        ["customer_name"])
    return out.select(*KEY, "row_id", "customer_name",
                      F.col("closing_aum").cast("decimal(28,4)"), F.col("contribution").cast("decimal(28,4)"),
                      "rows")


def rank_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Global sequence of asset rows by descending closing assets."""
    rows = read_table(spark, root, "asset_rows").select("row_id", clean_amount("closing_aum").alias("aum"))
    return windows.rank_by_size(rows, "aum", "row_id").select("row_id", "seq")


def slice_rows(spark: SparkSession, root: str, index: int = 3, count: int = 3) -> DataFrame:
    """Row ids of slice ``index`` of ``count`` in row-id order."""
    rows = read_table(spark, root, "asset_rows").select("row_id")
    return windows.slice_rows(rows, "row_id", index, count)


def _deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, root, "asset_rows").withColumn(
        "period", F.regexp_extract("_file", r"(?:^|/)(\d{6})/", 1))
    v = version_folder()
    return rows.filter(v == 1), rows.filter(v >= 2)


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Plans whose closing assets differ between two deliveries of a month."""
    left, right = _deliveries(spark, root)
    return quality.reconcile_totals(left, right, ["period", "plan_code"], clean_amount("closing_aum"))


def diff_row_sets(spark: SparkSession, root: str) -> DataFrame:
    """First delivery against re-delivery, compared as sets of rows."""
    left, right = _deliveries(spark, root)
    compared = [c for c in read_table(spark, root, "asset_rows").columns if c not in ("row_id", "_file", "_row")]
    out = windows.diff_row_sets(left.select(*compared), right.select(*compared))
    return out.select("month", "plan_code", "company_code", "closing_aum", "side")


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every stored table."""
    return quality.table_census({t: read_table(spark, root, t) for t in FEED_TABLES})


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Strategic and existing shares among open contracts."""
    return quality.status_distribution(read_table(spark, root, "contract_history"), OPEN_END)


def validate_bronze(spark: SparkSession, root: str, threshold: float = quality.BRONZE_THRESHOLD,
                    enforce: bool = True) -> DataFrame:
    """Bronze report on the assets feed; a failing report stops the run unless ``enforce`` is off."""
    report = quality.validate_bronze(spread(read_table(spark, root, "asset_rows")), ["month"],
                                     ["opening_aum", "closing_aum"], ["customer_name", "plan_code"], threshold)
    if enforce:
        quality.enforce_bronze(report)
    return report


def derive_plan_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Candidate plan rows derived from the facts."""
    facts = clean_asset_facts(read_table(spark, root, "asset_rows"), read_table(spark, root, "drop_files"),
                              read_table(spark, root, "code_maps"), extra_cols=("plan_name", "plan_type"))
    return aggregates.derive_plan_dimension(facts)


def reference_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Plan and portfolio codes of the facts against the registry."""
    facts = clean_asset_facts(read_table(spark, root, "asset_rows"), read_table(spark, root, "drop_files"),
                              read_table(spark, root, "code_maps"))
    reg = read_table(spark, root, "plan_registry")
    plans = aggregates.coverage(facts, "plan_code", reg.filter(F.col("kind") == "plan"), "plan_code")
    ports = aggregates.coverage(facts, "portfolio_code", reg.filter(F.col("kind") == "portfolio"), "portfolio_code")
    return plans.unionByName(ports)


def profile_freshness(spark: SparkSession, root: str, as_of: dt.datetime = FRESHNESS_AS_OF,
                      days: int = aggregates.STALE_DAYS) -> DataFrame:
    """Fresh, stale and never-updated company profiles."""
    return aggregates.profile_freshness(read_table(spark, root, "company_profiles"), as_of, days)


def _legacy_and_current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The chosen asset rows cleaned twice: by the older rules (legacy name
    cleaner, legacy id cascade, raw amounts) and by the current pipeline."""
    from pensionlake.operators import names, resolve
    from pensionlake.plans.feed_jobs import validated_assets
    current = validated_assets(spark, root)
    raw = read_table(spark, root, "asset_rows").join(current.select("row_id"), "row_id", "left_semi")
    legacy_names = names.normalize_names_legacy(raw.select("row_id", "customer_name"), "customer_name",
                                                "cleaned_name")
    legacy_ids = resolve.resolve_companies_legacy(
        raw.select("row_id", "plan_code", "group_customer_no", "customer_name", "company_code",
                   F.col("customer_name").alias("account_name")),
        read_table(spark, root, "company_index"), read_table(spark, root, "code_maps")).select("row_id", "company_id")
    legacy = (raw.select("row_id", "plan_code", "portfolio_code", *DIFF_AMOUNTS)
              .join(legacy_names.select("row_id", F.col("cleaned_name").alias("customer_name")), "row_id")
              .join(legacy_ids, "row_id"))
    cols = ("row_id", "plan_code", "portfolio_code", "customer_name", "company_id", *DIFF_AMOUNTS)
    return legacy.select(*cols), current.select(*[F.col(c).cast("string").alias(c) for c in cols])


def diff_cells(spark: SparkSession, root: str) -> DataFrame:
    """The older and the current cleaning of the same asset rows compared
    cell by cell: amounts as exact decimals with blank as 0, text trimmed;
    counts and five example row ids per column."""
    legacy, current = _legacy_and_current(spark, root)
    return quality.diff_cells(legacy, current, ["row_id"], DIFF_AMOUNTS, DIFF_TEXT)


def classify_id_changes(spark: SparkSession, root: str) -> DataFrame:
    """Company ids of the older resolution cascade against the current one,
    per asset row, each change labelled."""
    from pensionlake.plans import resolution_jobs
    earlier = resolution_jobs.resolve_companies_legacy(spark, root)
    later = resolution_jobs.resolve_companies(spark, root)
    return quality.classify_id_changes(earlier, later, ["row_id"]).select(
        "row_id", "earlier_id", "later_id", "classification")


# Reference queries (DuckDB).
DUPLICATE_KEYS_SQL = ("SELECT _file, month, plan_code, portfolio_code, company_code, count(*) AS n FROM asset_rows "
                      "GROUP BY ALL HAVING count(*) >= 2")

COLLAPSE_DUPLICATES_SQL = (
    "SELECT _file, month, plan_code, portfolio_code, company_code, min(row_id) AS row_id, "
    "arg_min(customer_name, row_id) AS customer_name, "
    f"CAST(sum({_d.amount('closing_aum')}) AS DECIMAL(28,4)) AS closing_aum, "
    f"CAST(sum({_d.amount('contribution')}) AS DECIMAL(28,4)) AS contribution, count(*) AS rows "
    "FROM asset_rows GROUP BY _file, month, plan_code, portfolio_code, company_code")

RANK_BY_SIZE_SQL = (f"SELECT row_id, row_number() OVER (ORDER BY {_d.amount('closing_aum')} DESC NULLS LAST, "
                    "row_id ASC) AS seq FROM asset_rows")

SLICE_ROWS_SQL = (
    "WITH n AS (SELECT count(*) AS total, count(*) // 3 AS size FROM asset_rows), "
    "r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS pos FROM asset_rows) "
    "SELECT row_id FROM r, n WHERE pos >= 2 * size + 1 AND pos <= total")

_DELIV = (
    "l AS (SELECT *, regexp_extract(_file, '(?:^|/)(\\d{6})/', 1) AS period FROM asset_rows "
    "WHERE TRY_CAST(regexp_extract(_file, '(?:^|/)V(\\d+)/', 1) AS INT) = 1), "
    "r AS (SELECT *, regexp_extract(_file, '(?:^|/)(\\d{6})/', 1) AS period FROM asset_rows "
    "WHERE TRY_CAST(regexp_extract(_file, '(?:^|/)V(\\d+)/', 1) AS INT) >= 2)")

RECONCILE_TOTALS_SQL = (
    f"WITH {_DELIV}, "
    f"a AS (SELECT period, plan_code, sum(COALESCE({_d.amount('closing_aum')}, 0)) AS t FROM l GROUP BY ALL), "
    f"b AS (SELECT period, plan_code, sum(COALESCE({_d.amount('closing_aum')}, 0)) AS t FROM r GROUP BY ALL) "
    "SELECT a.period, a.plan_code, CAST(a.t AS DECIMAL(28,4)) AS left_total, CAST(b.t AS DECIMAL(28,4)) AS right_total, "
    "CAST(b.t - a.t AS DECIMAL(28,4)) AS diff FROM a JOIN b ON a.period IS NOT DISTINCT FROM b.period "
    "AND a.plan_code IS NOT DISTINCT FROM b.plan_code WHERE CAST(a.t AS DECIMAL(28,4)) <> CAST(b.t AS DECIMAL(28,4))")

_CMP = ("_sheet, month, business_type, plan_type, branch, plan_code, plan_name, portfolio_type, portfolio_code, "
        "portfolio_name, customer_name, group_customer_no, company_code, opening_aum, closing_aum, contribution, "
        "outflow_incl_benefits, outflow, benefits, investment_gain, period_return, remarks")

DIFF_ROW_SETS_SQL = (
    f"WITH {_DELIV}, u AS (SELECT {_CMP}, 1 AS isl, 0 AS isr FROM l UNION ALL SELECT {_CMP}, 0, 1 FROM r), "
    f"g AS (SELECT {_CMP}, max(isl) AS il, max(isr) AS ir FROM u GROUP BY ALL) "
    "SELECT month, plan_code, company_code, closing_aum, CASE WHEN il = 1 AND ir = 1 THEN 'both' "
    "WHEN il = 1 THEN 'left' ELSE 'right' END AS side FROM g")

TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS columns" for t in FEED_TABLES)

STATUS_DISTRIBUTION_SQL = (
    "SELECT count(*) AS open_contracts, avg(CAST(is_strategic AS DOUBLE)) AS strategic_share, "
    "avg(CAST(is_existing AS DOUBLE)) AS existing_share, "
    "avg(CAST(is_strategic AS DOUBLE)) BETWEEN 0.05 AND 0.10 AS strategic_ok, "
    "avg(CAST(is_existing AS DOUBLE)) >= 0.70 AS existing_ok FROM contract_history WHERE valid_to = DATE '9999-12-31'")


def _bronze_part(col: str, bad: str) -> str:
    return (f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT {_d.blank(col)}) AS non_null, "
            f"count(*) FILTER (WHERE {bad}) AS bad FROM asset_rows")


VALIDATE_BRONZE_SQL = (
    "SELECT column_name, rows, non_null, bad, CASE WHEN non_null > 0 THEN bad / non_null END AS bad_rate, "
    "(non_null > 0 AND CASE WHEN non_null > 0 THEN bad / non_null END <= 0.10) AS passed FROM ("
    + " UNION ALL ".join([
        _bronze_part("month", f"month IS NOT NULL AND {_d.date_shapes('month')} IS NULL"),
        _bronze_part("opening_aum", _d.amount_bad("opening_aum")),
        _bronze_part("closing_aum", _d.amount_bad("closing_aum")),
        _bronze_part("customer_name", "false"),
        _bronze_part("plan_code", "false")]) + ")")

_FACTS_X = _d.asset_facts(", a.plan_name AS raw_plan_name, a.plan_type AS raw_plan_type")

DERIVE_PLAN_DIMENSION_SQL = (
    f"WITH f AS (SELECT * FROM {_FACTS_X} x WHERE {_d.strip('plan_code')} <> ''), "
    f"n AS (SELECT plan_code, arg_min({_d.strip('raw_plan_name')}, row_id) FILTER (WHERE {_d.strip('raw_plan_name')} <> '') "
    "AS plan_name, count(DISTINCT company_id) AS company_count, min(month) AS first_month FROM f GROUP BY plan_code), "
    f"v AS (SELECT plan_code, {_d.strip('raw_plan_type')} AS v, count(*) AS c, max(aum) AS ma FROM f "
    f"WHERE {_d.strip('raw_plan_type')} <> '' GROUP BY ALL), "
    f"w AS (SELECT v.plan_code, v.v, v.c, v.ma, min(f.row_id) AS mr FROM v JOIN f ON f.plan_code = v.plan_code "
    f"AND {_d.strip('f.raw_plan_type')} = v.v AND f.aum = v.ma GROUP BY ALL), "
    "m AS (SELECT plan_code, v AS plan_type FROM (SELECT *, row_number() OVER (PARTITION BY plan_code "
    "ORDER BY c DESC, ma DESC, mr ASC) rn FROM w) WHERE rn = 1) "
    "SELECT n.plan_code, n.plan_name, m.plan_type, n.company_count, n.first_month, "
    "strftime(n.first_month, '%y%m') || '新建' AS tag FROM n LEFT JOIN m USING (plan_code)")

_FACTS = _d.asset_facts()


def _coverage_sql(fk: str, kind: str) -> str:
    return (f"SELECT '{fk}' AS fk, count(*) AS \"distinct\", count(*) FILTER (WHERE hit) AS covered, "
            f"count(*) FILTER (WHERE NOT hit) AS missing, "
            f"COALESCE(list_sort(list(v) FILTER (WHERE NOT hit)), []) AS missing_values FROM ("
            f"SELECT DISTINCT {_d.strip(fk)} AS v, {_d.strip(fk)} IN (SELECT {fk} FROM plan_registry "
            f"WHERE kind = '{kind}' AND {fk} IS NOT NULL) AS hit FROM {_FACTS} x WHERE {_d.strip(fk)} <> '')")


REFERENCE_COVERAGE_SQL = _coverage_sql("plan_code", "plan") + " UNION ALL " + _coverage_sql("portfolio_code", "portfolio")

PROFILE_FRESHNESS_SQL = (
    "SELECT count(*) FILTER (WHERE updated_at IS NOT NULL AND NOT (updated_at < TIMESTAMP '2025-11-03')) AS fresh, "
    "count(*) FILTER (WHERE updated_at < TIMESTAMP '2025-11-03') AS stale, "
    "count(*) FILTER (WHERE updated_at IS NULL) AS never_updated, "
    "COALESCE(list_sort(list(company_id) FILTER (WHERE updated_at < TIMESTAMP '2025-11-03')), []) AS stale_ids "
    "FROM company_profiles")
