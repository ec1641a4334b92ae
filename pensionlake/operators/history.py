"""Customer history: contract states, the SCD2 contract table and snapshots.

A contract key is (company_id, plan_code, product_line_code).  Facts are the
typed asset facts of :mod:`pensionlake.operators.facts`.  Every job first
aggregates facts to the contract key (map-side partial aggregation keeps hot
plans cheap) and then joins small per-key states; no window ever runs over
raw facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.text import is_blank, strip_ws
from pensionlake.operators.lookups import product_line_of_event, with_expanded
from pensionlake.operators.windows import top_n_per_group

KEY = ("company_id", "plan_code", "product_line_code")
OPEN_END = dt.date(9999, 12, 31)
ACTIVE, SUSPENDED = "active", "suspended"
DEFAULT_TOP_N = 10
DEFAULT_THRESHOLD = 500_000_000


def month_date(period: str) -> dt.date:
    digits = period.replace("-", "")
    return dt.date(int(digits[:4]), int(digits[4:6]), 1)


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def _no_null_key(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in key:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def existing_customers(facts: DataFrame, year: int) -> DataFrame:
    """Contract keys with positive assets in December of the previous year."""
    december = dt.date(year - 1, 12, 1)
    return _no_null_key(facts.filter((F.col("month") == F.lit(december)) & (F.col("aum") > 0))
                        .select(*KEY)).distinct()


def contract_status(facts: DataFrame, period: str) -> DataFrame:
    """Active when the latest month's assets and trailing-year contributions are positive."""
    end = month_date(period)
    start = _add_months(end, -11)
    monthly = (_no_null_key(facts.filter(F.col("month") <= F.lit(end)))
               .groupBy(*KEY, "month")
               .agg(F.sum("aum").alias("m_aum"), F.sum("contribution").alias("m_contrib")))
    per_key = monthly.groupBy(*KEY).agg(
        F.max("month").alias("latest_month"),
        F.max_by("m_aum", "month").alias("latest_aum"),
        F.sum(F.when(F.col("month") >= F.lit(start), F.col("m_contrib"))).alias("contributions_12m"))
    zero = F.lit(0).cast("decimal(18,4)")
    out = per_key.select(
        *KEY, "latest_month",
        F.col("latest_aum").cast("decimal(18,4)").alias("latest_aum"),
        F.coalesce(F.col("contributions_12m").cast("decimal(18,4)"), zero).alias("contributions_12m"))
    return out.withColumn(
        "status", F.when((F.col("latest_aum") > 0) & (F.col("contributions_12m") > 0), F.lit(ACTIVE))
        .otherwise(F.lit(SUSPENDED)))


def strategic_whitelist(facts: DataFrame, period: str, top_n: int = DEFAULT_TOP_N,
                        threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Top N contracts by assets per branch and product line, or above a threshold."""
    month = month_date(period)
    totals = (facts.filter(F.col("month") == F.lit(month))
              .groupBy(*KEY, "branch_code").agg(F.sum("aum").alias("total")))
    order = [F.col("total").desc(), F.col("company_id").asc(), F.col("plan_code").asc()]
    top = top_n_per_group(totals, ["branch_code", "product_line_code"], order, top_n,
                          salt_cols=list(KEY))
    big = totals.filter(F.col("total") >= F.lit(threshold))
    return top.select(*KEY).unionByName(big.select(*KEY)).distinct()


def event_keys(events: DataFrame, code_maps: DataFrame, year: int | None = None,
               month_col: str = "report_month") -> DataFrame:
    """Distinct (company_id, product_line_code, year) of win or loss rows."""
    ev = product_line_of_event(events.filter(~is_blank("company_id")), code_maps)
    ev = ev.select(strip_ws("company_id").alias("company_id"), "product_line_code",
                   F.year(standardize_date(month_col)).alias("event_year"))
    if year is not None:
        ev = ev.filter(F.col("event_year") == year)
    return ev.filter(F.col("product_line_code").isNotNull()).distinct()


def flag_event_in_year(facts: DataFrame, awards: DataFrame, losses: DataFrame,
                       code_maps: DataFrame, period: str) -> DataFrame:
    """Per company and product line of the month's facts: won or lost this year."""
    month = month_date(period)
    base = facts.filter(F.col("month") == F.lit(month)).select("company_id", "product_line_code").distinct()
    keys = ["company_id", "product_line_code"]
    won = event_keys(awards, code_maps, month.year).select(*keys).distinct().withColumn("won", F.lit(True))
    lost = event_keys(losses, code_maps, month.year).select(*keys).distinct().withColumn("lost", F.lit(True))
    out = base.join(won, keys, "left").join(lost, keys, "left")
    return out.select(*keys, F.coalesce("won", F.lit(False)).alias("won"),
                      F.coalesce("lost", F.lit(False)).alias("lost"))


def _keys_in_month(facts: DataFrame, month: dt.date) -> DataFrame:
    return facts.filter(F.col("month") == F.lit(month)).select(*KEY).distinct()


def flag_disappeared(facts: DataFrame, period: str) -> DataFrame:
    """Keys present in the previous calendar month and absent in this one."""
    month = month_date(period)
    prev = _keys_in_month(facts, _add_months(month, -1))
    cur = _keys_in_month(facts, month).withColumn("__here", F.lit(True))
    joined = prev.join(cur, _null_safe_on(prev, cur, KEY), "left")
    return joined.select(*[prev[c] for c in KEY], F.col("__here").isNull().alias("disappeared"))


def flag_first_appearance(facts: DataFrame, period: str) -> DataFrame:
    """Keys of the month's facts with no fact in any earlier month."""
    month = month_date(period)
    first = (facts.filter(F.col("month") <= F.lit(month))
             .groupBy(*KEY).agg(F.min("month").alias("__first")))
    cur = _keys_in_month(facts, month)
    joined = cur.join(first, _null_safe_on(cur, first, KEY), "left")
    return joined.select(*[cur[c] for c in KEY],
                         (first["__first"] == F.lit(month)).alias("first_appearance"))


def init_year(contracts: DataFrame, facts: DataFrame, year: int,
              top_n: int = DEFAULT_TOP_N, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """January: raise the strategic and existing flags of open contracts, never lower them."""
    existing = existing_customers(facts, year).withColumn("__ex", F.lit(True))
    strategic = (strategic_whitelist(facts, f"{year - 1}-12", top_n, threshold)
                 .withColumn("__st", F.lit(True)))
    joined = contracts.join(existing, list(KEY), "left").join(strategic, list(KEY), "left")
    is_open = F.col("valid_to") == F.lit(OPEN_END)
    return joined.select(
        *[c for c in contracts.columns if c not in ("is_strategic", "is_existing")],
        F.when(is_open, F.col("is_strategic") | F.coalesce("__st", F.lit(False)))
         .otherwise(F.col("is_strategic")).alias("is_strategic"),
        F.when(is_open, F.col("is_existing") | F.coalesce("__ex", F.lit(False)))
         .otherwise(F.col("is_existing")).alias("is_existing"))


def win_loss_summary(awards: DataFrame, losses: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Per month and business type: wins, losses, distinct companies and net."""
    def side(df: DataFrame, is_win: bool) -> DataFrame:
        d = with_expanded(df, code_maps, "business_type", "__bt")
        return d.select(F.trunc(standardize_date("report_month"), "month").alias("month"),
                        F.col("__bt").alias("business_type"),
                        F.nullif(strip_ws("company_id"), F.lit("")).alias("__company"),
                        F.lit(is_win).alias("__win"))

    rows = side(awards, True).unionByName(side(losses, False)).filter(F.col("month").isNotNull())
    win, loss = F.col("__win"), ~F.col("__win")
    out = rows.groupBy("month", "business_type").agg(
        F.count_if(win).alias("wins"), F.count_if(loss).alias("losses"),
        F.count_distinct(F.when(win, F.col("__company"))).alias("win_companies"),
        F.count_distinct(F.when(loss, F.col("__company"))).alias("loss_companies"))
    return out.withColumn("net", F.col("wins") - F.col("losses"))


def _month_end(period: str) -> dt.date:
    start = month_date(period)
    return _add_months(start, 1) - dt.timedelta(days=1)


def version_id(*cols: str) -> Column:
    """Deterministic id of a contract version, computed where the row is made."""
    return F.abs(F.xxhash64(*[F.col(c).cast("string") for c in cols]))


def contract_state(facts: DataFrame, period: str, top_n: int = DEFAULT_TOP_N,
                   threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Status, existing and strategic flags per key present in the period's facts."""
    month = month_date(period)
    present = _no_null_key(_keys_in_month(facts, month))
    status = contract_status(facts, period).select(*KEY, "status")
    existing = existing_customers(facts, month.year).withColumn("__ex", F.lit(True))
    strategic = strategic_whitelist(facts, period, top_n, threshold).withColumn("__st", F.lit(True))
    return (present.join(status, list(KEY), "left").join(existing, list(KEY), "left")
            .join(strategic, list(KEY), "left")
            .select(*KEY, F.coalesce("status", F.lit(SUSPENDED)).alias("new_status"),
                    F.coalesce("__ex", F.lit(False)).alias("new_existing"),
                    F.coalesce("__st", F.lit(False)).alias("new_strategic")))


def sync_contracts(contracts: DataFrame, state: DataFrame, period: str, names: DataFrame | None = None,
                   ratchet: bool = False) -> DataFrame:
    """Advance the SCD2 contract history by one period.

    An open version is closed at the period end when its status or existing
    flag changed or its strategic flag rose (a fall alone changes nothing);
    a new version opens for each key with no open version.  A rerun of the
    same period replaces the version it opened instead of stacking another.
    Keys absent from the period's facts stay open.  ``names`` (key, customer
    and plan names, product line name) fills descriptive columns of new rows.
    """
    end = _month_end(period)
    year = month_date(period).year
    is_open = F.col("valid_to") == F.lit(OPEN_END)
    same_day = is_open & (F.col("valid_from") == F.lit(end))
    stable = contracts.filter(~same_day)
    open_rows = stable.filter(is_open).alias("o")
    s = state.alias("s")
    j = open_rows.join(s, list(KEY), "full_outer")
    has_open = F.col("o.contract_id").isNotNull()
    has_state = F.col("s.new_status").isNotNull()
    changed = has_open & has_state & (
        (F.col("o.contract_status") != F.col("s.new_status"))
        | (F.col("o.is_existing") != F.col("s.new_existing"))
        | (~F.col("o.is_strategic") & F.col("s.new_strategic")))
    cols = contracts.columns
    kept = j.filter(has_open & ~changed).select(*[F.col(f"o.{c}").alias(c) if c not in KEY else F.col(c)
                                                for c in cols])
    closed = j.filter(changed).select(*[
        (F.lit(end).alias(c) if c == "valid_to" else F.col(f"o.{c}").alias(c)) if c not in KEY else F.col(c)
        for c in cols])
    strategic_new = (F.col("s.new_strategic") | F.coalesce(F.col("o.is_strategic"), F.lit(False))) if ratchet \
        else F.col("s.new_strategic")
    opening = j.filter(has_state & (~has_open | changed)).select(
        *KEY, F.col("s.new_status").alias("contract_status"), F.col("s.new_existing").alias("is_existing"),
        strategic_new.alias("is_strategic"), F.col("o.customer_name").alias("__old_name"),
        F.col("o.plan_name").alias("__old_plan"), F.col("o.product_line_name").alias("__old_pl"))
    if names is not None:
        opening = opening.join(names, list(KEY), "left")
    else:
        opening = opening.withColumns({"customer_name": F.lit(None).cast("string"),
                                       "plan_name": F.lit(None).cast("string"),
                                       "product_line_name": F.lit(None).cast("string")})
    opened = opening.select(
        *KEY,
        F.coalesce("customer_name", "__old_name", F.col("company_id")).alias("customer_name"),
        F.coalesce("plan_name", "__old_plan", F.col("plan_code")).alias("plan_name"),
        F.coalesce("product_line_name", "__old_pl").alias("product_line_name"),
        "is_strategic", "is_existing", F.lit(year).alias("status_year"), "contract_status",
        F.lit(end).alias("valid_from"), F.lit(OPEN_END).alias("valid_to"))
    opened = opened.withColumn("contract_id", version_id(*KEY, "valid_from")).select(*cols)
    history_rows = stable.filter(~is_open)
    return history_rows.unionByName(kept).unionByName(closed).unionByName(opened)


def annual_cutover(contracts: DataFrame, facts: DataFrame, year: int, names: DataFrame | None = None,
                   top_n: int = DEFAULT_TOP_N, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """On 1 January close every open version; reopen keys with positive
    December assets as active and existing, strategic flag recomputed.

    Versions that start on that day stay open, so a second run changes nothing."""
    jan1 = dt.date(year, 1, 1)
    is_open = (F.col("valid_to") == F.lit(OPEN_END)) & (F.col("valid_from") < F.lit(jan1))
    closed = contracts.withColumn("valid_to", F.when(is_open, F.lit(jan1)).otherwise(F.col("valid_to")))
    existing = existing_customers(facts, year)
    strategic = strategic_whitelist(facts, f"{year - 1}-12", top_n, threshold).withColumn("__st", F.lit(True))
    last = (contracts.groupBy(*KEY).agg(F.max_by(F.struct("customer_name", "plan_name", "product_line_name"),
                                                 "valid_from").alias("__n")))
    reopen = existing.join(strategic, list(KEY), "left").join(last, list(KEY), "left")
    if names is not None:
        reopen = reopen.join(names, list(KEY), "left")
        name_cols = [F.coalesce(F.col(c), F.col(f"__n.{c}")).alias(c)
                     for c in ("customer_name", "plan_name", "product_line_name")]
    else:
        name_cols = [F.col(f"__n.{c}").alias(c) for c in ("customer_name", "plan_name", "product_line_name")]
    opened = reopen.select(
        *KEY, *name_cols, F.coalesce("__st", F.lit(False)).alias("is_strategic"), F.lit(True).alias("is_existing"),
        F.lit(year).alias("status_year"), F.lit(ACTIVE).alias("contract_status"),
        F.lit(jan1).alias("valid_from"), F.lit(OPEN_END).alias("valid_to"))
    opened = opened.withColumn("customer_name", F.coalesce("customer_name", F.col("company_id")))
    opened = opened.withColumn("plan_name", F.coalesce("plan_name", F.col("plan_code")))
    opened = opened.withColumn("contract_id", version_id(*KEY, "valid_from")).select(*contracts.columns)
    version_key = [*KEY, "valid_from"]
    fresh = opened.join(closed.select(*version_key), version_key, "left_anti")
    return closed.unionByName(fresh)


def open_at(contracts: DataFrame, day: dt.date) -> DataFrame:
    """Versions in force on ``day`` (half-open intervals)."""
    return contracts.filter((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") > F.lit(day)))


def in_force_by_month(contracts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Versions in force on each month end from ``first`` to ``last``, with that ``__month``."""
    start, stop = F.greatest(F.trunc("valid_from", "month"), F.lit(first)), F.least(F.trunc("valid_to", "month"), F.lit(last))
    months = F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 month")))
    end = F.last_day("__month")
    return (contracts.withColumn("__month", F.explode(months))
            .filter((F.col("valid_from") <= end) & (end < F.col("valid_to"))).withColumn("__year", F.year("__month")))


def _monthly_assets(facts: DataFrame, keys: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    return (facts.filter(F.col("month").between(F.lit(first), F.lit(last))).groupBy(F.col("month").alias("__month"), *keys)
            .agg(F.sum("aum").cast("decimal(18,4)").alias("aum")))


def snapshot_product_line(contracts: DataFrame, facts: DataFrame, awards: DataFrame, losses: DataFrame,
                          code_maps: DataFrame, period: str, until: str | None = None) -> DataFrame:
    """Monthly status per company and product line of the contracts in force.

    Each side is aggregated to (company, product line) first, then joined:
    existing and strategic are ORs, plans a distinct count, the month's
    assets a sum (0 when none), won and churned come from the year's reports,
    and new means won and not existing.  ``until`` extends it to all months up to that one.
    """
    first, last = month_date(period), month_date(until or period)
    keys = ["company_id", "product_line_code"]
    base = in_force_by_month(contracts, first, last).groupBy("__month", "__year", *keys).agg(
        F.bool_or("is_existing").alias("is_existing"), F.bool_or("is_strategic").alias("is_strategic"),
        F.count_distinct("plan_code").alias("plan_count"),
        F.min_by("customer_name", "contract_id").alias("customer_name"),
        F.min_by("product_line_name", "contract_id").alias("product_line_name"))

    def reported(events: DataFrame, flag: str) -> DataFrame:
        return (event_keys(events, code_maps).filter(F.col("event_year").between(first.year, last.year))
                .select(F.col("event_year").alias("__year"), *keys, F.lit(True).alias(flag)))

    out = (base.join(_monthly_assets(facts, keys, first, last), ["__month", *keys], "left")
           .join(reported(awards, "__won"), ["__year", *keys], "left")
           .join(reported(losses, "__lost"), ["__year", *keys], "left"))
    is_won = F.coalesce("__won", F.lit(False))
    return out.select(
        F.last_day("__month").alias("snapshot_month"), *keys, "customer_name", "product_line_name", "is_existing",
        "is_strategic", "plan_count", F.coalesce("aum", F.lit(0).cast("decimal(18,4)")).alias("aum"),
        is_won.alias("is_won"), F.coalesce("__lost", F.lit(False)).alias("is_churned"),
        (is_won & ~F.col("is_existing")).alias("is_new"))


def snapshot_plan(contracts: DataFrame, facts: DataFrame, losses: DataFrame, period: str,
                  until: str | None = None) -> DataFrame:
    """Monthly status per contract in force: status, the month's assets, churn
    matched on company and plan.  ``until`` extends it to all months up to that one."""
    first, last = month_date(period), month_date(until or period)
    open_rows = in_force_by_month(contracts, first, last).select(
        "__month", "__year", "contract_id", *KEY, "customer_name", "plan_name", "contract_status", "is_strategic", "is_existing")
    churn = (losses.filter(~is_blank("company_id") & ~is_blank("plan_code"))
             .select(F.year(standardize_date("report_month")).alias("__year"), strip_ws("company_id").alias("company_id"),
                     strip_ws("plan_code").alias("plan_code"))
             .filter(F.col("__year").between(first.year, last.year)).distinct().withColumn("is_churned", F.lit(True)))
    out = (open_rows.join(_monthly_assets(facts, KEY, first, last), ["__month", *KEY], "left")
           .join(churn, ["__year", "company_id", "plan_code"], "left"))
    return out.select(F.last_day("__month").alias("snapshot_month"), "contract_id", *KEY, "customer_name", "plan_name",
                      "contract_status", "is_strategic", "is_existing",
                      F.coalesce("aum", F.lit(0).cast("decimal(18,4)")).alias("aum"),
                      F.coalesce("is_churned", F.lit(False)).alias("is_churned"))


def replay_contracts(facts: DataFrame, last: dt.date, top_n: int = DEFAULT_TOP_N, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """The contract history that syncing every month up to ``last`` in turn would give.

    All months are replayed at once.  A version opens when status or existing flag differ
    from the month before, and at the first strategic month after that, since a fall of
    the strategic flag alone changes nothing.  Windows run over one row per contract and month.
    """
    monthly = _no_null_key(facts).groupBy(*KEY, "month").agg(
        F.sum("aum").alias("aum"), F.sum("contribution").alias("contribution"), F.bool_or(F.col("aum") > 0).alias("held"))
    totals = facts.groupBy(*KEY, "branch_code", "month").agg(F.sum("aum").alias("total"))
    order = [F.col("total").desc(), F.col("company_id").asc(), F.col("plan_code").asc()]
    top = top_n_per_group(totals, ["month", "branch_code", "product_line_code"], order, top_n, salt_cols=list(KEY))
    strategic = (top.select(*KEY, "month").union(totals.filter(F.col("total") >= F.lit(threshold)).select(*KEY, "month"))
                 .distinct().withColumn("is_strategic", F.lit(True)))
    months = F.explode(F.sequence(F.min("month"), F.lit(last), F.expr("interval 1 month"))).alias("month")
    grid = (monthly.filter(F.col("month") <= F.lit(last)).groupBy(*KEY).agg(months)
            .join(monthly, [*KEY, "month"], "left").join(strategic, [*KEY, "month"], "left"))

    by_month = Window.partitionBy(*KEY).orderBy("month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last("aum", ignorenulls=True).over(by_month)
    december = F.when(F.month("month") == 12, F.coalesce("held", F.lit(False)))
    states = grid.select(
        *KEY, "month", F.coalesce("is_strategic", F.lit(False)).alias("is_strategic"),
        F.when((latest > 0) & (F.sum("contribution").over(by_month.rowsBetween(-11, 0)) > 0), ACTIVE).otherwise(SUSPENDED).alias("contract_status"),
        F.coalesce(F.last(december, ignorenulls=True).over(earlier), F.lit(False)).alias("is_existing"))
    state = F.struct("contract_status", "is_existing")
    changed = states.withColumn("__changed", ~state.eqNullSafe(F.lag(state).over(by_month)))
    phases = changed.withColumn("__phase", F.count_if("__changed").over(by_month))
    in_phase = Window.partitionBy(*KEY, "__phase").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rose = F.col("is_strategic") & (F.count_if("is_strategic").over(in_phase) == 0)
    opened = phases.withColumn("__opens", F.col("__changed") | rose).filter("__opens").withColumn("valid_from", F.last_day("month"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return opened.select(*KEY, "valid_from", F.coalesce(following, F.lit(OPEN_END)).alias("valid_to"),
                         "contract_status", "is_existing", "is_strategic")


def contract_coverage(facts: DataFrame, contracts: DataFrame, period: str) -> DataFrame:
    """Fact keys of the month without a contract in force, by cause, and
    contracts in force whose status disagrees with the month's assets."""
    end = _month_end(period)
    month = month_date(period)
    keys = _no_null_key(facts.filter(F.col("month") == F.lit(month))).groupBy(*KEY).agg(
        F.sum("aum").alias("aum"))
    in_force = open_at(contracts, end).select(*KEY, "contract_status").withColumn("__open", F.lit(True))
    any_version = contracts.select(*KEY).distinct().withColumn("__any", F.lit(True))
    companies = contracts.select("company_id").distinct().withColumn("__company", F.lit(True))
    j = (keys.join(in_force, list(KEY), "left").join(any_version, list(KEY), "left")
         .join(companies, "company_id", "left"))
    cause = (F.when(F.col("__open").isNotNull(),
                    F.when((F.col("contract_status") == ACTIVE) & (F.col("aum") <= 0), F.lit("active_without_assets"))
                    .when((F.col("contract_status") == SUSPENDED) & (F.col("aum") > 0), F.lit("suspended_with_assets")))
             .when(F.col("__any").isNotNull(), F.lit("no_version_in_force"))
             .when(F.col("__company").isNotNull(), F.lit("company_without_this_contract"))
             .otherwise(F.lit("company_without_contracts")))
    return j.select(*KEY, F.col("aum").cast("decimal(18,4)").alias("aum"), "contract_status",
                    cause.alias("cause")).filter(F.col("cause").isNotNull())


def star_schema(snapshot: DataFrame, contracts: DataFrame, code_maps: DataFrame) -> dict[str, DataFrame]:
    """Customer, product-line and time dimensions around the product-line snapshot."""
    fact = snapshot.select(
        F.date_format("snapshot_month", "yyyyMM").cast("int").alias("date_key"),
        F.col("company_id").alias("customer_key"), F.col("product_line_code").alias("product_line_key"),
        F.col("aum").alias("aum_amount"), F.col("plan_count"), "is_existing", "is_strategic", "is_won",
        F.col("is_churned"), "is_new")
    customers = (contracts.groupBy("company_id").agg(F.max_by("customer_name", "valid_from").alias("customer_name"))
                 .join(fact.select(F.col("customer_key").alias("company_id")).distinct(), "company_id", "left_semi")
                 .withColumnRenamed("company_id", "customer_key"))
    product_lines = (code_maps.filter(F.col("map_name") == "product_line")
                     .groupBy(F.col("key").alias("product_line_key")).agg(F.min_by("value", "map_id").alias("product_line_name")))
    months = snapshot.select("snapshot_month").distinct()
    time_dim = months.select(
        F.date_format("snapshot_month", "yyyyMM").cast("int").alias("date_key"),
        F.year("snapshot_month").alias("year"), F.quarter("snapshot_month").alias("quarter"),
        F.month("snapshot_month").alias("month"), F.date_format("snapshot_month", "MMMM").alias("month_name"),
        F.concat(F.year("snapshot_month").cast("string"), F.lit("年"), F.month("snapshot_month").cast("string"),
                 F.lit("月")).alias("month_label"))
    return {"fact_customer_monthly": fact, "dim_customer": customers, "dim_product_line": product_lines,
            "dim_time": time_dim}


def evaluate_statuses(base: DataFrame, flags: dict[str, DataFrame], keys, rules: dict) -> DataFrame:
    """Evaluate configured status rules over per-key flag tables.

    ``flags`` maps a flag name to a frame with ``keys`` and a boolean column
    of that name; ``rules`` maps a status name to a rule tree:
    ``{"flag": name}``, ``{"field": col, "equals": v}``, ``{"status": name}``,
    ``{"agg": fn, "column": c, "op": ">", "value": v, "source": frame_name}``
    (fn one of bool_or, bool_and, sum, count, max, min, avg), or
    ``{"and": [...]}``, ``{"or": [...]}``, ``{"not": rule}``.  Rules are
    turned into one boolean Column each over a single joined frame.
    """
    df = base
    for name, frame in flags.items():
        df = df.join(frame.select(*keys, name), list(keys), "left")
    statuses: dict[str, Column] = {}
    ops = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b, "=": lambda a, b: a == b, "!=": lambda a, b: a != b}

    def build(rule) -> Column:
        if "and" in rule:
            out = F.lit(True)
            for r in rule["and"]:
                out = out & build(r)
            return out
        if "or" in rule:
            out = F.lit(False)
            for r in rule["or"]:
                out = out | build(r)
            return out
        if "not" in rule:
            return ~build(rule["not"])
        if "flag" in rule:
            return F.coalesce(F.col(rule["flag"]), F.lit(False))
        if "field" in rule:
            return F.coalesce(F.col(rule["field"]) == F.lit(rule["equals"]), F.lit(False))
        if "status" in rule:
            return statuses[rule["status"]]
        if "agg" in rule:
            col = f"__agg_{rule['source']}_{rule['agg']}_{rule['column']}"
            return F.coalesce(ops[rule["op"]](F.col(col), F.lit(rule["value"])), F.lit(False))
        raise ValueError(f"unknown rule {rule!r}")

    for status, rule in rules.items():
        statuses[status] = build(rule)
    return df.select(*keys, *[c.alias(n) for n, c in statuses.items()])


def aggregate_flags(source: DataFrame, keys, specs) -> DataFrame:
    """Per-key aggregates named as :func:`evaluate_statuses` expects."""
    fns = {"bool_or": F.bool_or, "bool_and": F.bool_and, "sum": F.sum, "count": F.count, "max": F.max,
           "min": F.min, "avg": F.avg}
    return source.groupBy(*keys).agg(*[fns[fn](F.col(c)).alias(f"__agg_{name}_{fn}_{c}") for name, fn, c in specs])
