"""Site-relative line deduplication.

A line that stands on a large share of a site's pages is boilerplate there,
however rare it is elsewhere.  Lines are counted once per page and copies of a
page once in all, the counts are divided by the site's page total, and lines
beyond the ratio are dropped from that site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.llm.storage import stored

#: Share of a site's pages, and number of pages, from which a line is boilerplate.  Menus and
#: notices recur at any rate above this; lines that only edited copies of a page share stay below.
MAX_RATIO, MIN_PAGES = 0.005, 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """Hash of a line without the blanks around it; null for blank lines."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site``, ``line_key``, ``n_pages``, ``site_pages`` and ``ratio`` of every line
    on more than ``max_ratio`` of its site's pages, and on ``min_pages`` at least.

    Pages of a site with the same text count as one: copying a page makes none of
    its lines boilerplate.  Both counts combine before they are shuffled, so a site
    with a third of all pages, or a line on all of them, sends each task's sum only.
    """
    keys = F.array_distinct(F.array_compact(F.transform(_lines(F.col("text")), _line_key)))
    rows = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    totals = rows.groupBy("site").agg(F.count_distinct("page").alias("site_pages"))
    counts = (rows.select("site", "page", F.explode(keys).alias("line_key")).groupBy("site", "line_key")
              .agg(F.count_distinct("page").alias("n_pages")).filter(F.col("n_pages") >= min_pages))
    total = totals.withColumnRenamed("site", "total_site")
    return (counts.join(total, F.col("site").eqNullSafe(F.col("total_site")))
            .withColumn("ratio", F.col("n_pages") / F.col("site_pages"))
            .filter(F.col("ratio") > max_ratio)
            .select("site", "line_key", "n_pages", "site_pages", "ratio"))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages without their site's boilerplate lines.

    Rows, columns and their order are kept; ``n_chars``, if there, follows the
    new text.  Pages without a site form one site together.  Null texts stay
    null, blank lines stay, a page of boilerplate alone becomes empty, and
    repeated rows return as often as they stand there.

    The lines to drop meet the pages as one list per site: a site can't have
    more of them than a page has lines on average, divided by the ratio.  The
    lists are stored first, so that Spark knows their size and moves the texts
    only if the lists are too large to broadcast.
    """
    names = pages.columns
    found = stored(boilerplate_lines(pages, site, text, max_ratio, min_pages).groupBy("site")
                   .agg(F.collect_list("line_key").alias("keys"))
                   .select(F.struct("site", "keys").alias("boilerplate_of_site")), "boilerplate")
    joined = pages.join(found, pages[site].eqNullSafe(found["boilerplate_of_site.site"]), "left")
    keys = F.col("boilerplate_of_site.keys")
    kept = F.array_join(F.filter(_lines(pages[text]), lambda line: ~F.coalesce(F.array_contains(keys, _line_key(line)), F.lit(False))), "\n")
    cleaned = F.when(keys.isNull() | pages[text].isNull(), pages[text]).otherwise(kept)
    columns = {name: pages[name] for name in names}
    columns[text] = cleaned
    if "n_chars" in columns and text != "n_chars":
        columns["n_chars"] = (F.when(keys.isNull() | pages[text].isNull(), pages["n_chars"])
                              .otherwise(F.length(kept)).cast(pages.schema["n_chars"].dataType))
    return joined.select(*[column.alias(name) for name, column in columns.items()])
