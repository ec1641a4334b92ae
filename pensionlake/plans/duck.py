"""DuckDB SQL snippets for the jobs' reference queries.

The reference queries state, independently of the Spark plans, what each
job returns; the tests run them in DuckDB over the same tables (registered
as views under their table names) and compare.  These helpers only build
SQL text for the recurring cleaning rules so that every query spells them
the same way.
"""

from __future__ import annotations

# Unicode white space as RE2 can express it.
WS = r"[\s\x{0B}\x{85}\p{Z}]"
PLACEHOLDERS = "('', '-', 'N/A', '无', '暂无', 'null', 'NULL', 'None')"
PLACEHOLDERS_LOWER = "('', '-', 'n/a', '无', '暂无', 'null', 'none')"
NUM = r"[+-]?(\d+(\.\d*)?|\.\d+)"
NUM_G = r"([+-]?(?:\d+(?:\.\d*)?|\.\d+))"
FW_DIGITS = "０１２３４５６７８９"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def nullif_blank(x: str) -> str:
    return f"NULLIF({strip(x)}, '')"


def _scaled(s: str, wide: str = "DECIMAL(28,10)") -> str:
    unit_re = NUM_G + "(万元|万|亿元|亿)"
    return (f"CASE WHEN regexp_full_match({s}, '{NUM}') THEN TRY_CAST({s} AS {wide}) "
            f"WHEN regexp_full_match({s}, '{unit_re}') THEN "
            f"TRY_CAST(regexp_extract({s}, '^{unit_re}$', 1) AS {wide}) * "
            f"(CASE WHEN regexp_extract({s}, '^{unit_re}$', 2) IN ('万', '万元') "
            f"THEN 10000::DECIMAL(9,0) ELSE 100000000::DECIMAL(9,0) END) END")


def money_text(x: str) -> str:
    return f"regexp_replace({strip(x)}, '[¥￥$€£₽, 　]', '', 'g')"


def _placeholder(s: str) -> str:
    return f"({s} IN {PLACEHOLDERS} OR lower({s}) IN {PLACEHOLDERS_LOWER})"


def amount(x: str, scale: int = 4, precision: int = 18) -> str:
    s = money_text(x)
    return (f"TRY_CAST(CASE WHEN {_placeholder(s)} THEN NULL ELSE {_scaled(s)} END "
            f"AS DECIMAL({precision},{scale}))")


def amount_bad(x: str) -> str:
    s = money_text(x)
    return (f"({x} IS NOT NULL AND NOT {_placeholder(s)} AND "
            f"TRY_CAST({_scaled(s)} AS DECIMAL(18,4)) IS NULL)")


def fee(x: str) -> tuple[str, str]:
    s = money_text(x)
    pct = NUM_G + "%"
    parsed = (f"CASE WHEN regexp_full_match({s}, '{pct}') THEN "
              f"TRY_CAST(regexp_extract({s}, '^{pct}$', 1) AS DECIMAL(28,10)) / 100 "
              f"ELSE {_scaled(s)} END")
    placeholder = f"({x} IS NULL OR {_placeholder(s)})"
    value = f"TRY_CAST(CASE WHEN {placeholder} THEN NULL ELSE {parsed} END AS DECIMAL(18,4))"
    return value, f"(NOT {placeholder} AND {value} IS NULL)"


def units(x: str, scale: int = 2, precision: int = 20) -> str:
    s = f"replace({strip(x)}, ',', '')"
    return f"TRY_CAST({_scaled(s)} AS DECIMAL({precision},{scale}))"


def date_shapes(x: str, lo: int = 2000, hi: int = 2030) -> str:
    """Month cell to DATE by the nine accepted shapes."""
    s = strip(f"translate({x}, '{FW_DIGITS}', '0123456789')")

    def ymd(y, m, d):
        return f"TRY_CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE)"

    def g(p, i):
        return f"regexp_extract({s}, '{p}', {i})"

    def yy(p):
        return f"(CASE WHEN CAST({g(p, 1)} AS INT) < 50 THEN 2000 ELSE 1900 END + CAST({g(p, 1)} AS INT))::VARCHAR"

    shapes = [
        (r"^(\d{4})(\d{2})(\d{2})$", False, True),
        (r"^(\d{4})(\d{2})$", False, False),
        (r"^(\d{4})-(\d{2})-(\d{2})$", False, True),
        (r"^(\d{4})-(\d{2})$", False, False),
        (r"^(\d{4})年(\d{1,2})月(\d{1,2})日$", False, True),
        (r"^(\d{4})年(\d{1,2})月(\d{1,2})$", False, True),
        (r"^(\d{4})年(\d{1,2})月$", False, False),
        (r"^(\d{2})年(\d{1,2})月(\d{1,2})日$", True, True),
        (r"^(\d{2})年(\d{1,2})月$", True, False),
    ]
    parts = []
    for p, two, has_day in shapes:
        y = yy(p) if two else g(p, 1)
        d = g(p, 3) if has_day else "'1'"
        parts.append(f"WHEN regexp_matches({s}, '{p}') THEN {ymd(y, g(p, 2), d)}")
    expr = "CASE " + " ".join(parts) + " END"
    return f"(CASE WHEN year({expr}) BETWEEN {lo} AND {hi} THEN {expr} END)"


def plan_code_norm(x: str) -> str:
    return f"regexp_replace(upper({x}), '[-_ 　]', '', 'g')"


def company_norm(x: str) -> str:
    return f"upper({strip(x)})"


def code_map(name: str) -> str:
    """One row per key of a named code map; repeated keys take the smaller map_id."""
    return (f"(SELECT key, arg_min(value, map_id) AS value FROM code_maps "
            f"WHERE map_name = '{name}' GROUP BY key)")


def plan_default(code: str, plan_type: str) -> str:
    pt = strip(plan_type)
    return (f"CASE WHEN {code} IS NULL OR {code} = '' THEN "
            f"(CASE WHEN {pt} = '集合计划' THEN 'AN001' WHEN {pt} = '单一计划' THEN 'AN002' END) "
            f"ELSE {code} END")


def portfolio_default(code: str, business: str, plan_type: str) -> str:
    c = f"regexp_replace({strip(code)}, '^[Ff]', '')"
    bt, pt = strip(business), strip(plan_type)
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN "
            f"(CASE WHEN {bt} IN ('职年受托', '职年投资') THEN 'QTAN003' "
            f"WHEN {pt} = '集合计划' THEN 'QTAN001' WHEN {pt} = '单一计划' THEN 'QTAN002' END) "
            f"ELSE {c} END")


def chosen_paths() -> str:
    """Paths of the highest version folder per (period, file_name)."""
    return (
        "(SELECT path AS _file FROM (SELECT path, row_number() OVER (PARTITION BY period, file_name "
        "ORDER BY TRY_CAST(regexp_extract(folder, '^[Vv](\\d+)$', 1) AS INT) DESC NULLS LAST, "
        "mtime DESC, file_id DESC) AS rn FROM drop_files WHERE period IS NOT NULL "
        "AND file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')) WHERE rn = 1)")


def asset_facts(extra: str = "") -> str:
    """Facts of the chosen versions with a parsed month and a company code."""
    code = plan_code_norm("a.plan_code")
    plan = plan_default(f"COALESCE(pf.value, {code})", "a.plan_type")
    return (
        "(SELECT a.row_id, " + date_shapes("a.month") + " AS month, "
        + company_norm("a.company_code") + " AS company_id, "
        + plan + " AS plan_code, "
        + portfolio_default("a.portfolio_code", "a.business_type", "a.plan_type") + " AS portfolio_code, "
        "bt.value AS product_line_code, COALESCE(br.value, 'G00') AS branch_code, "
        "COALESCE(" + amount("a.closing_aum") + ", 0::DECIMAL(18,4)) AS aum, "
        "COALESCE(" + amount("a.contribution") + ", 0::DECIMAL(18,4)) AS contribution" + extra + " "
        "FROM asset_rows a "
        f"LEFT JOIN {code_map('plan_fix')} pf ON pf.key = {code} "
        f"LEFT JOIN {code_map('business_type')} bt ON bt.key = {strip('a.business_type')} "
        f"LEFT JOIN {code_map('branch')} br ON br.key = {strip('a.branch')} "
        f"WHERE a._file IN {chosen_paths()} AND {date_shapes('a.month')} IS NOT NULL "
        f"AND NOT {blank('a.company_code')})")
