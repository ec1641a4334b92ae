"""The closest known name within a few typing errors, without comparing all pairs.

Two texts at most d edits apart become equal once at most d characters are taken out
of each.  So each short text is listed under all such shortened forms, and only
texts that share one are compared.  Long texts have too many forms; they are cut
into d + 1 pieces instead, of which d edits leave one unchanged, at most
d places away from where it was.  The lists hold numbers for texts and hashes for forms,
so that they stay small; texts meet again only for the final comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.text import remove_ws
from pensionlake.operators.loads import write_version
from pensionlake.sources.tables import spread

#: Texts up to this length are listed by shortened forms.
SHORT = 40


def comparable(name: str | Column) -> Column:
    """A name in upper case without any white space."""
    return F.upper(remove_ws(name))


def shortened_forms(text: Column, distance: int) -> Column:
    """The text and everything that is left after taking out up to ``distance`` characters."""
    def shorter(form: Column) -> Column:
        places = F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = newest = F.array(text)
    for _ in range(distance):
        newest = F.array_distinct(F.flatten(F.transform(newest, shorter)))
        forms = F.array_union(forms, newest)
    return forms


def _pieces(text: Column, distance: int, size: Column, moves: int) -> Column:
    """Keys of the pieces that a text of length ``size`` is cut into, looked for ``moves`` places around."""
    keys = []
    for piece in range(distance + 1):
        start = F.floor(size * piece / (distance + 1)).cast("int")
        length = F.floor(size * (piece + 1) / (distance + 1)).cast("int") - start
        for move in range(-moves, moves + 1):
            at = start + move
            keys.append(F.when((at >= 0) & (at + length <= F.length(text)), F.concat_ws(":", size, F.lit(piece), F.substring(text, at + 1, length))))
    return F.array_compact(F.array(*keys))


def _keys(text: Column, distance: int, asked: bool) -> Column:
    """What a text is listed under, or, if ``asked``, looked for under."""
    slack = distance if asked else 0
    none = F.array().cast("array<string>")
    short = F.when(F.length(text) <= SHORT + slack, shortened_forms(text, distance)).otherwise(none)
    sizes = [F.length(text) + change for change in range(-slack, slack + 1)]
    long = F.flatten(F.array(*(F.when(size > SHORT, _pieces(text, distance, size, slack)).otherwise(none) for size in sizes)))
    return F.array_distinct(F.concat(short, long))


def _numbered(texts: DataFrame, number: str) -> DataFrame:
    """Texts stored with a number each, which stays the same whenever they are read."""
    return write_version(texts.sparkSession, texts.withColumn(number, F.monotonically_increasing_id()), "numbered_texts")


def _listed(texts: DataFrame, text: str, distance: int, asked: bool) -> DataFrame:
    """Each text's number under the hash of every key; an equal hash only means one comparison more."""
    hashes = F.transform(_keys(F.col(text), distance, asked), lambda key: F.xxhash64(key))
    return spread(texts).select(f"{text}_no", F.explode(hashes).alias("key"))


def closest_names(names: DataFrame, aliases: DataFrame, distance: int = 2) -> DataFrame:
    """For each ``name``, the ``alias`` of least edit distance, up to ``distance``.

    ``aliases`` holds alias and company_id.  Case and white space don't count; empty
    names and aliases have no match.  Ties go to the smallest company_id, then alias.
    Names without an alias near enough are left out.
    """
    asked = names.select("name").distinct().withColumn("text", comparable("name")).filter(F.col("text") != "")
    known = (aliases.withColumn("known", comparable("alias")).filter(F.col("known") != "")
             .groupBy("known").agg(F.min(F.struct("company_id", "alias")).alias("best")))
    equal = asked.join(known, F.col("text") == F.col("known")).select("name", "best.alias", "best.company_id", F.lit(0).alias("distance"))
    asked = asked.join(known, F.col("text") == F.col("known"), "left_anti")
    texts = _numbered(asked.select("text").distinct(), "text_no")
    entries = _numbered(known.select("known"), "known_no")
    pairs = (_listed(texts, "text", distance, True).join(_listed(entries, "known", distance, False), "key")
             .select("text_no", "known_no").distinct().join(texts, "text_no").join(entries, "known_no"))
    near = pairs.withColumn("distance", F.levenshtein("text", "known", distance)).filter(F.col("distance") >= 0)
    best = near.join(known, "known").groupBy("text").agg(F.min(F.struct("distance", "best.company_id", "best.alias")).alias("found"))
    return equal.unionByName(asked.join(best, "text").select("name", "found.alias", "found.company_id", "found.distance"))
