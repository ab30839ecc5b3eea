"""URL filter: listed rules first, then a character language model.

URLs that a rule decides teach two Markov models, one of accepted and one of
rejected URLs.  A model predicts each character from the two before it; a
context seen rarely gives way to a shorter one, down to equal chances.  Any
other URL is judged by the difference of its mean log-likelihoods.  The
threshold is calibrated on a fifth of the decided URLs that the models have
not seen: it is the one that best separates accepted from rejected.

Letters are compared in lower case, and all digits count as one character,
so a model has ``SYMBOLS ** 3`` entries however large the input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.text import let

#: Characters the models tell apart; all others are one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&#%"
SYMBOLS = len(ALPHABET) + 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How often a context must occur to weigh as much as the shorter ones together.
SMOOTHING = 4.0
HELD_OUT = 5


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lowered; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From after the host to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits.  A rule ``name/start`` fits the host
    ``name`` and its subdomains where the path begins with ``/start``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], *, url_col: str = "url") -> DataFrame:
    """``url, host, path, rule, score, verdict`` for each different URL.

    ``rules`` maps a rule to ``allow`` or ``block``.  ``score`` is null for an
    empty or null URL, which is blocked unless a rule allows it.  If the rules
    decide no URL, all scores are 0 and pass.
    """
    url = F.col("url")
    known = pages.select(F.col(url_col).alias("url")).distinct().select("url", host_of(url).alias("host"), path_of(url).alias("path"))
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    seen = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) != 0

    grams = known.select("url", allowed.alias("allowed"), seen.alias("seen"), F.explode(trigrams(url)).alias("gram"))
    ratios = log_ratios(grams.where(F.col("seen") & F.col("allowed").isNotNull()))
    scores = grams.groupBy("url", "allowed", "seen").agg(F.avg(F.get(ratios, F.col("gram"))).alias("score"))
    threshold = best_threshold(scores.where(~F.col("seen") & F.col("allowed").isNotNull()))
    judged = F.when(F.col("score") >= F.coalesce(threshold, F.lit(0.0)), "allow").otherwise("block")
    verdict = F.when(allowed, "allow").when(~allowed, "block").otherwise(judged)
    return (known.join(scores.select("url", "score"), "url", "left")
            .select("url", "host", "path", "rule", "score", verdict.alias("verdict")))


def trigrams(url: Column) -> Column:
    """Each character with the two before it, as one number."""
    characters = F.split(F.regexp_replace(F.lower(url), "[0-9]", "0"), "")
    codes = F.transform(characters, lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    before = lambda c, i, n: F.when(i >= n, F.get(c, F.greatest(i - n, F.lit(0)))).otherwise(0)
    return let(codes, lambda c: F.transform(
        c, lambda x, i: (before(c, i, 2) * SYMBOLS + before(c, i, 1)) * SYMBOLS + x))


def log_ratios(grams: DataFrame) -> Column:
    """Log-likelihood difference of every trigram, as one scalar array."""
    gram = F.col("gram")
    counts = grams.groupBy("gram").agg(F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no"))
    table = (grams.sparkSession.range(SYMBOLS ** 3).select(F.col("id").cast("int").alias("gram")).join(counts, "gram", "left")
             .select("gram", F.coalesce("yes", F.lit(0)).alias("yes"), F.coalesce("no", F.lit(0)).alias("no"),
                     (gram % SYMBOLS).alias("last"), F.floor(gram / SYMBOLS).alias("context"),
                     (F.floor(gram / SYMBOLS) % SYMBOLS).alias("middle")))

    def likelihood(count: str) -> Column:
        total = lambda *keys: F.sum(count).over(Window.partitionBy(*keys))
        chance = F.lit(1.0 / SYMBOLS)
        for part, whole in ((total("last"), total(F.lit(0))), (total("middle", "last"), total("middle")),
                            (F.col(count), total("context"))):
            chance = (part + SMOOTHING * chance) / (whole + SMOOTHING)
        return F.log(chance)

    return (table.select("gram", (likelihood("yes") - likelihood("no")).alias("ratio"))
            .agg(F.sort_array(F.collect_list(F.struct("gram", "ratio"))).alias("all")).select("all.ratio").scalar())


def best_threshold(scores: DataFrame) -> Column:
    """The score from which on URLs are best accepted: where the shares of
    accepted above and rejected below add up to the most, halfway between the
    scores (in steps of 0.01) on either side."""
    steps = (scores.groupBy(F.round("score", 2).alias("step"))
             .agg(F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no")))
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy("step")
    below = ordered.rowsBetween(Window.unboundedPreceding, -1)
    share = lambda c: F.coalesce(F.sum(c).over(below), F.lit(0)) / F.greatest(F.sum(c).over(everything), F.lit(1))
    cuts = steps.select(((F.col("step") + F.lag("step", 1).over(ordered)) / 2).alias("cut"), (share("no") - share("yes")).alias("gain"))
    return cuts.agg(F.max_by("cut", F.struct("gain", -F.abs("cut"))).alias("threshold")).scalar()
