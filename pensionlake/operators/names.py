"""Customer names reduced to what identifies a company.

A name as typed carries notes about the account: a status in brackets or after a
dash, a business line, a running number.  Notes stand at either end, so one
pattern per end takes off everything that can stand there, in any order and
number.  Names are cleaned once per distinct value and joined back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.text import FULLWIDTH, HALFWIDTH, to_fullwidth
from pensionlake.session import new_run_path

# Words that tell an account's status.
STATUS_MARKERS = (
    "已转出", "待转出", "待转移", "终止", "转出", "转移", "保留", "暂停", "注销", "清算", "解散", "吊销",
    "撤销", "停业", "歇业", "关闭", "迁出", "迁入", "变更", "合并", "分立", "破产", "重整", "托管", "接管",
    "整顿", "清盘", "退出", "终结", "结束", "完结", "已作废", "作废", "存量", "原", "转移终止", "已终止",
    "保留账户", "已转移终止", "本部", "未使用", "集合", "企业年金计划",
)
# No company's name begins with these, so they need no dash after them.
CLEAR_MARKERS = tuple(word for word in STATUS_MARKERS if word[0] in "已待")
# Legal forms; a closing bracket group that names one belongs to the company's name.
LEGAL_FORMS = ("合伙", "有限公司", "个人独资", "全民所有制", "集体所有制", "股份合作", "个体工商户")
# Business lines that follow a dash.
BUSINESS_LINES = ("养老", "福利")
# Cell texts that stand for "no name".
NAME_PLACEHOLDERS = ("NULL", "空白", "无", "N/A", "-", "--", "—", "——")

# What company names are made of besides the part that tells them apart.
REGIONS = ("中国", "北京", "上海", "天津", "重庆", "深圳", "广州", "湖南", "湖北", "广东", "广西", "河南", "河北", "山东", "山西",
           "江苏", "浙江", "安徽", "福建", "江西", "四川", "贵州", "云南", "陕西", "甘肃", "青海", "海南", "辽宁", "吉林", "黑龙江")
COMPANY_FORMS = ("有限责任公司", "股份有限公司", "有限公司", "集团公司", "总公司", "分公司", "公司", "集团", "控股", "股份", "合作社",
                 "事务所", "研究院", "研究所", "中心", "工厂", "厂", "商行", "商店", "店")
INDUSTRIES = ("科技", "技术", "信息", "网络", "软件", "电子", "通信", "通讯", "数据", "智能", "自动化", "半导体", "光电", "仪器",
              "贸易", "商贸", "进出口", "国际", "商务", "供应链", "物流", "运输", "货运", "航空", "航运", "港口", "铁路", "汽车",
              "投资", "资产", "资本", "基金", "金融", "证券", "保险", "银行", "信托", "租赁", "担保", "财务", "税务", "会计",
              "咨询", "顾问", "管理", "服务", "策划", "广告", "传媒", "文化", "影视", "出版", "印刷", "包装", "设计", "装饰",
              "建设", "建筑", "工程", "监理", "置业", "房地产", "地产", "物业", "园林", "建材", "水泥", "钢铁", "冶金", "矿业",
              "能源", "电力", "电气", "电器", "石油", "石化", "化工", "燃气", "水务", "环保", "环境", "机械", "设备", "装备",
              "制造", "实业", "工业", "发展", "开发", "材料", "塑料", "橡胶", "纺织", "服装", "服饰", "家具", "玩具", "日用品",
              "食品", "饮料", "餐饮", "酒店", "旅游", "旅行社", "农业", "牧业", "渔业", "林业", "种业", "粮油", "医药", "医疗",
              "药业", "生物", "健康", "养老", "美容", "体育", "教育", "培训", "人力资源", "劳务", "派遣", "安防", "清洁", "产业")


def _any(words: tuple[str, ...]) -> str:
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


def _bare(name: Column) -> Column:
    """Half-width text without blanks and quotes, with full-width brackets."""
    return F.translate(F.translate(F.regexp_replace(name, r"(?U)[\s「」『』\"]+", ""), FULLWIDTH, HALFWIDTH), "()", "（）")


def normalized_name(name: Column) -> Column:
    """Upper-case name without the notes at its ends; empty for null and placeholders."""
    bare = F.upper(_bare(F.coalesce(name, F.lit(""))))
    opening = rf"^(?:（[^（）]*）|{_any(STATUS_MARKERS)}[-—]+|{_any(CLEAR_MARKERS)})+"
    bracketed = rf"（(?![^（）]*{_any(LEGAL_FORMS)})[^（）]*）"
    after_dash = rf"[-—]+(?:{_any(STATUS_MARKERS + BUSINESS_LINES)}|[A-Z0-9]+)"
    closing = rf"(?:及下属子企业|{bracketed}|{after_dash}|[-—.。])+$"
    return F.when(bare.isin(*NAME_PLACEHOLDERS), "").otherwise(F.regexp_replace(F.regexp_replace(bare, opening, ""), closing, ""))


def legacy_name(name: Column, to_full: bool = False) -> Column:
    """Name by the older, more careful rules: a status is a note only if a dash or a
    bracket sets it off from the name, and letters keep their case."""
    note = _any(STATUS_MARKERS)
    opening = rf"^(?:（{note}）|{note}[-—]+)"
    closing = rf"(?:及下属子企业|（(?:{note}|团托)?）|[-—]+(?:{note}|{_any(BUSINESS_LINES)}|[A-Za-z]+|\d+)?)+$"
    bare = F.regexp_replace(F.regexp_replace(_bare(F.coalesce(name, F.lit(""))), opening, ""), closing, "")
    return F.translate(to_fullwidth(bare), "()", "（）") if to_full else bare


def short_name(name: Column) -> Column:
    """Three to six characters that tell a company apart.

    Place names in front, company forms behind and one industry before those are taken off.
    What is longer than six characters keeps four; what is left with two or fewer
    is drawn out to four again, with what follows it in the name.
    """
    bare = F.regexp_replace(_bare(F.coalesce(name, F.lit(""))), "（[^（）]*）", "")
    place = rf"^(?:{_any(REGIONS)}|[一-龥]{{2,6}}?(?:省|自治区)|[一-龥]{{2,4}}?[市县])+(?=[^省市县]..)"
    core = F.regexp_replace(F.regexp_replace(bare, place, ""), rf"{_any(COMPANY_FORMS)}+$", "")
    core = F.regexp_replace(core, rf"{_any(INDUSTRIES)}$", "")
    start = F.when(core == "", 1).otherwise(F.position(core, bare))
    return (F.when(F.length(core) > 6, F.substring(core, 1, 4))
            .when(F.length(core) <= 2, F.substring(bare, start, F.lit(4))).otherwise(core))


def _unused(wanted: str, taken: list[str]) -> str:
    """``wanted``, with underscores added until no column of that name is taken."""
    while wanted.lower() in {name.lower() for name in taken}:
        wanted += "_"
    return wanted


def _on_distinct(df: DataFrame, col: str, out: str, clean: Callable[[Column], Column]) -> DataFrame:
    """Clean the distinct values of ``col``, store them, and join them back.

    Rows without a name need no partner, so they don't gather at one key.
    """
    path = new_run_path(df.sparkSession, "name_map")
    raw = _unused("raw_name", [*df.columns, out])
    cleaned = _unused("cleaned_name", [*df.columns, out, raw])
    names = df.filter(F.col(col).isNotNull()).select(F.col(col).alias(raw)).distinct()
    names.withColumn(cleaned, clean(F.col(raw))).write.parquet(path)
    mapped = df.sparkSession.read.parquet(path)
    return (df.join(mapped, F.col(col) == F.col(raw), "left")
            .withColumn(out, F.coalesce(cleaned, F.lit(""))).drop(raw, cleaned))


def normalize_names(df: DataFrame, col: str = "customer_name", out: str = "normalized_name",
                    keep_raw: str | None = None) -> DataFrame:
    """Add names normalised for matching; ``keep_raw`` names a copy of the original."""
    if keep_raw:
        df = df.withColumn(keep_raw, F.col(col))
    return _on_distinct(df, col, out, normalized_name)


def normalize_names_legacy(df: DataFrame, col: str = "customer_name", out: str = "cleaned_name",
                           to_full: bool = False) -> DataFrame:
    """Add names cleaned by the older rules, in full-width letters if asked for."""
    return _on_distinct(df, col, out, lambda name: legacy_name(name, to_full))


def abbreviate_names(df: DataFrame, col: str = "company_name", out: str = "short_name") -> DataFrame:
    """Add short company names."""
    return _on_distinct(df, col, out, short_name)
