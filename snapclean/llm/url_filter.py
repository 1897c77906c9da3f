"""Allow or block urls: by rules where one fits, else by two character language models.

The urls that rules judge are the examples: one smoothed variable-order Markov model learns the
allowed ones, another the blocked ones. A url is allowed if its log-likelihood ratio per character is
at least a cut, which is calibrated on a quarter of the examples that the models do not learn.

Everything is DataFrame expressions. Urls are first brought to a form without digits' values and
counted, so that a host with a third of all pages is scored once per form, not once per page.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapclean.session import cut_lineage

#: Characters of the longest n-grams: a character and up to four before it.
ORDER = 5
#: Weight of the next shorter context's estimate, in characters seen.
SMOOTHING = 2.0
#: Probability of a character before anything is seen.
UNIFORM = 1 / 64


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    found = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(found(1), string.ascii_uppercase, string.ascii_lowercase), found(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    return F.coalesce(
        *(
            F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
        ),
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def _grams(forms: DataFrame) -> DataFrame:
    """A row for each character of each form, with up to four characters before it. Spaces stand
    before the start, a newline for the end."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), "form", F.lit("\n"))
    return forms.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("form") + 1))).withColumn("gram", F.substr(padded, F.col("at"), F.lit(ORDER)))


def _ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: the log of its last character's probability after the others, in
    allowed over blocked urls. Each order is smoothed with the one below."""
    lower = None
    for size in range(1, ORDER + 1):
        counts = grams.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        context = F.left("gram", F.lit(size - 1)).alias("context")
        totals = counts.groupBy(context).agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
        found = counts.select("*", context).join(totals, "context")
        if lower is None:
            found = found.withColumns({"was_allowed": F.lit(UNIFORM), "was_blocked": F.lit(UNIFORM)})
        else:
            found = found.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(lower, "shorter")
        smoothed = lambda kind: (F.col(kind) + SMOOTHING * F.col(f"was_{kind}")) / (F.col(f"all_{kind}") + SMOOTHING)
        lower = found.select(F.col("gram").alias("shorter"), smoothed("allowed").alias("was_allowed"), smoothed("blocked").alias("was_blocked"))
    return lower.select(F.col("shorter").alias("gram"), F.log(F.col("was_allowed") / F.col("was_blocked")).alias("ratio"))


def _for_calibration(form: Column) -> Column:
    """A quarter of all forms, chosen by their characters."""
    return F.crc32(form.cast("binary")) % 4 == 0


def _cut(scored: DataFrame) -> float:
    """The ratio from which allowed examples exceed blocked ones by the largest share of their kinds;
    0 without examples of both. Of the range between two examples that serves equally, it is the middle.
    Ratios are counted in hundredths, so few rows are compared."""
    counts = scored.filter("allowed + blocked > 0").groupBy(F.round("ratio", 2).alias("cut")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    above = Window.orderBy(F.col("cut").desc())
    every = above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = lambda kind: F.sum(kind).over(above) / F.nullif(F.sum(kind).over(every), F.lit(0))
    middle = (F.col("cut") + F.coalesce(F.lead("cut").over(above), F.col("cut") - 0.01)) / 2
    gains = counts.select("cut", middle.alias("middle"), (share("allowed") - share("blocked")).alias("gain")).filter("gain IS NOT NULL")
    best = gains.agg(F.max_by("middle", F.struct("gain", "cut")).alias("middle")).first()
    return 0.0 if best.middle is None else best.middle


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or
    null), ``verdict`` (``allow`` or ``block``) and ``ratio`` (log-likelihood per character of host
    and path, allowed over blocked).

    A null url, or one without ``://``, has an empty host and path and is judged as such by the
    models. Repeated rows are judged alike and weigh as often as they occur; no rows give no rows.
    Only ``page_id`` and ``url`` are read.
    """
    host, path = parts(F.col("url").cast("string"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    folded = F.translate(F.lower(F.concat("host", "path")), string.digits, "0" * 10)
    judged = urls.withColumns({"fits": fitting_rule(F.col("host"), F.col("path"), rules), "form": folded})
    counted = lambda verdict: F.count_if(F.col("fits.verdict") == verdict)
    forms = cut_lineage(judged.groupBy("form").agg(counted("allow").alias("allowed"), counted("block").alias("blocked")))
    learned = lambda kind: F.sum(F.when(_for_calibration(F.col("form")), 0).otherwise(F.col(kind))).alias(kind)
    grams = cut_lineage(_grams(forms).groupBy("gram").agg(learned("allowed"), learned("blocked")))
    each = _grams(forms).join(_ratios(grams), "gram")
    scored = cut_lineage(each.groupBy("form").agg(F.avg("ratio").alias("ratio"), F.first("allowed").alias("allowed"), F.first("blocked").alias("blocked")))
    by_model = F.when(F.col("ratio") >= _cut(scored.filter(_for_calibration(F.col("form")))), "allow").otherwise("block")
    return judged.join(scored.select("form", "ratio"), "form").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_model).alias("verdict"), "ratio"
    )
