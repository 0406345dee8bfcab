"""Accept or reject URLs by site rules, and by character language models where no rule fits.

The rules' own verdicts are the training data: one variable-order Markov model
of characters learns from the allowed URLs and one from the blocked ones.  Each
order is smoothed by the next shorter one (Witten-Bell).  A URL's score is the
mean difference of the models' log-likelihoods per character; the border
between the verdicts is calibrated on the labelled URLs.

The models read the whole URL as it is, with its query, except that hosts are in
lower case.  Their counts are a table that grows with the URLs and is joined like any other.
A null URL, or one without ``://``, has an empty host and path.  Without
labelled URLs of both kinds every other URL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import set_aside, written

#: (verdict, rule); a rule is a host, with all its subdomains, and the start of a path.
Rule = tuple[str, str]

#: A character is judged by the ORDER - 1 before it.
ORDER = 8
START, END = "\x02", "\x03"


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + site) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                        for verdict, rule in ordered))


def _grams(url: Column, host: Column) -> Column:
    """Each character of the URL with the ORDER - 1 before it."""
    start = F.instr(url, "://") + 2
    whole = F.when(start > 2, F.concat(F.substring(url, F.lit(1), start), host,
                                       F.substring(url, start + F.length(host) + 1, F.length(url)))).otherwise(url)
    marked = F.concat(F.lit(START * (ORDER - 1)), F.coalesce(whole, F.lit("")), F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - ORDER + 1), lambda i: F.substr(marked, i, F.lit(ORDER)))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """``gram`` and the log of its last character's probability if allowed over that if blocked."""
    kinds = ("allow", "block")
    # order 0: any character that occurs is as likely as another
    model = counts.agg(F.count_distinct(F.substring("gram", ORDER, 1)).alias("n")).select(
        F.lit("").alias("suffix"), *((1 / F.col("n")).alias(f"p_{k}") for k in kinds))
    for n in range(1, ORDER + 1):
        own = (counts.groupBy(F.substring("gram", ORDER - n + 1, n).alias("gram"))
               .agg(*(F.sum(k).alias(k) for k in kinds)).withColumn("context", F.substring("gram", 1, n - 1)))
        seen = own.groupBy("context").agg(*(F.sum(k).alias(f"n_{k}") for k in kinds),
                                          *(F.count_if(F.col(k) > 0).alias(f"kinds_{k}") for k in kinds))
        smoothed = {f"p_{k}": F.when(F.col(f"n_{k}") == 0, F.col(f"p_{k}")).otherwise(
            (F.col(k) + F.col(f"kinds_{k}") * F.col(f"p_{k}")) / (F.col(f"n_{k}") + F.col(f"kinds_{k}")))
            for k in kinds}
        model = (own.withColumn("suffix", F.substring("gram", 2, n - 1)).join(seen, "context").join(model, "suffix")
                 .select(F.col("gram").alias("suffix"), *(p.alias(name) for name, p in smoothed.items())))
    return model.select(F.col("suffix").alias("gram"), (F.ln("p_allow") - F.ln("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` without the URL, with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    Repeated rows are judged alike and all kept.  A column named like one of the
    results gives way to it.
    """
    pages, restore = set_aside(pages, url)
    host, path = host_and_path(F.col(url))
    parsed = written(pages.withColumns({"host": host, "path": path}).withColumnRenamed(url, "_url")
                     .withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
                     .withColumn("_row", F.monotonically_increasing_id()), "urls")
    grams = parsed.select("_row", "_fit.verdict", F.explode(_grams(F.col("_url"), F.col("host"))).alias("gram"))
    counts = written(grams.groupBy("gram").agg(*(F.count_if(F.col("verdict") == k).alias(k)
                                                 for k in ("allow", "block"))), "urls")
    ratios = written(_log_ratios(counts), "urls")
    scores = grams.join(ratios, "gram").groupBy("_row").agg(F.avg("ratio").alias("score"))
    scored = written(parsed.drop("_url").join(scores, "_row"), "urls")

    allowed, blocked = (F.col("_fit.verdict") == k for k in ("allow", "block"))
    mean_a, mean_b, sd_a, sd_b = scored.agg(*(f(F.when(k, F.col("score"))) for f in (F.avg, F.stddev_pop)
                                              for k in (allowed, blocked))).first()
    if mean_a is None or mean_b is None:
        border = float("-inf")
    else:  # as many deviations from either mean
        border = (mean_a * sd_b + mean_b * sd_a) / (sd_a + sd_b) if sd_a + sd_b else (mean_a + mean_b) / 2
    learned = F.when(F.col("score") >= border, "allow").otherwise("block")
    return restore(scored.withColumn("rule", F.col("_fit.rule"))
                   .withColumn("verdict", F.coalesce("_fit.verdict", learned)).drop("_row", "_fit"))
