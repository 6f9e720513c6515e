"""URL filter: host and path rules, and a character language model for the rest.

Two character models, one of accepted and one of rejected URLs, score every
URL by the mean difference of their log-likelihoods per character.  A longer
context counts the more, the more often it was seen; else the next shorter one
decides.  Everything is DataFrame operations; the finished model is one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.session import checkpointed

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Symbols of the model; digits count as 0, all other characters as one more symbol.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz./-0"
BASE = 32
GRAMS = BASE**3


def url_parts(url: Column) -> dict[str, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), ASCII_UPPER, ASCII_UPPER.lower())
    return {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))}


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a row's host and path, or null.

    Meant for a hand-written list: a rule fits its host and all subdomains
    where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(text: Column) -> Column:
    """Codes of all runs of three symbols, with two empty ones before the text and one after."""
    plain = F.translate(F.lower(text), "123456789", "000000000")
    letters = F.filter(F.split(plain, ""), lambda c: c != "")
    codes = F.transform(letters, lambda c: F.coalesce(F.nullif(F.instr(F.lit(SYMBOLS), c), F.lit(0)), F.lit(BASE - 1)))
    none = F.array(F.lit(0))
    third = F.concat(codes, none)
    second = F.zip_with(F.concat(none, codes), third, lambda x, y: x * BASE + y)
    # The first list is one longer; what it has beyond the last run is no run.
    return F.filter(F.zip_with(F.concat(none, none, codes), second, lambda x, y: x * BASE**2 + y), lambda g: g.isNotNull())


def fit_log_ratio(labelled: DataFrame, strength: float = 4.0) -> DataFrame:
    """One row, ``model``: by code, the log of accepted over rejected probability.

    ``labelled`` has ``_grams`` and the boolean ``accepted``.  Each order's
    probability is its count plus ``strength`` times that of the next shorter
    context, so unseen contexts fall back.
    """
    counts = labelled.select("accepted", F.explode("_grams").alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    table = labelled.sparkSession.range(GRAMS).withColumnRenamed("id", "gram").join(counts, "gram", "left").fillna(0)

    def seen(label: str, *by: Column) -> Column:
        return F.sum(label).over(Window.partitionBy(*by))

    g, logs = F.col("gram"), {}
    last, middle = g % BASE, F.floor(g / BASE) % BASE
    for label in ("yes", "no"):
        one = (seen(label, last) + strength / BASE) / (seen(label) + strength)
        two = (seen(label, g % BASE**2) + strength * one) / (seen(label, middle) + strength)
        three = (F.col(label) + strength * two) / (seen(label, F.floor(g / BASE)) + strength)
        logs[label] = F.log(three)
    ratios = table.select("gram", (logs["yes"] - logs["no"]).alias("ratio"))
    in_order = F.array_sort(F.collect_list(F.struct("gram", "ratio")))
    return ratios.agg(F.transform(in_order, lambda x: x["ratio"]).alias("model"))


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with host, path, the rule that fits, the model's score and the verdict.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  Four fifths of the URLs
    that a rule decides, by a hash, train the model; the threshold comes from the
    other fifth.  The model shall not learn the rules themselves, so it reads no URL's
    top-level domain, nor as many leading parts of the path as rules name.  It lies between the mean scores of both kinds, nearer to the
    kind that spreads less; if one kind is missing, the model blocks nothing.  Null and odd URLs have empty parts.  Columns
    of ``pages`` with the names of added ones are replaced, all others stay.
    """
    verdict_of = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    named = max((rule.rstrip("/").count("/") for rule in rules), default=0)
    site, page = F.regexp_replace("host", r"(^|\.)[^.]*$", ""), F.regexp_replace("path", f"^(/[^/]*){{0,{named}}}", "")
    parts = pages.withColumns(url_parts(F.col("url"))).withColumn("rule", matching_rule(rules)).withColumn(
        "_ruled", verdict_of[F.col("rule")]
    ).withColumn("_grams", grams(F.concat(site, page)))
    labelled = parts.filter("_ruled is not null").select(
        "_grams", (F.col("_ruled") == "allow").alias("accepted"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out")
    )
    model = checkpointed(fit_log_ratio(labelled.filter("not held_out"))).select("model").scalar()

    def scored(df: DataFrame) -> DataFrame:
        total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.get(F.col("_model"), g))
        return df.withColumn("_model", model).withColumn("score", F.round(total / F.size("_grams"), 9)).drop("_model", "_grams")

    kinds = scored(labelled.filter("held_out")).agg(
        *(f(F.when(F.col("accepted") == yes, F.col("score"))).alias(f"{n}_{yes}") for yes in (True, False) for n, f in (("mean", F.avg), ("spread", F.stddev_pop)))
    )
    threshold = checkpointed(kinds.select(
        ((F.col("mean_True") * (F.col("spread_False") + 1e-6) + F.col("mean_False") * (F.col("spread_True") + 1e-6))
         / (F.col("spread_True") + F.col("spread_False") + 2e-6)).alias("threshold")
    )).scalar()
    return scored(parts).withColumn(
        "verdict", F.coalesce("_ruled", F.when(F.col("score") < threshold, "block").otherwise("allow"))
    ).drop("_ruled")
