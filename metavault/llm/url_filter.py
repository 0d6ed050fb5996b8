"""Accept or reject web addresses by rules, and by character language models where no rule fits.

Two models are counted over all addresses that a rule decides, one for accepted
and one for rejected ones.  The chance of a character depends on the two before
it, smoothed with shorter contexts.  An address without a rule is blocked when
the rejecting model explains it better, per character, by more than a threshold
that lies between the two groups.  Everything is DataFrame work; the models
have one number per three characters of a small alphabet, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rules as (verdict, host, start of the path); a host stands for its subdomains too.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Characters told apart: the start mark, letters, one digit, punctuation and one mark for all others.
ALPHABET = "^abcdefghijklmnopqrstuvwxyz0.-_/?=&%#:~"
SIZE = len(ALPHABET)

#: Weight of a shorter context, in characters seen.
SMOOTHING = 5.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule text and verdict, else null."""
    rule = F.lit(None)
    for verdict, name, start in sorted(RULES, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rule)
    return rule


def _codes(url: Column) -> Column:
    """Numbers of all runs of three characters, with two start marks in front."""
    known = F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]", "0"), r"[^a-z0.\-_/?=&%#:]", "~")
    places = F.transform(F.split(F.concat(F.lit("^^"), known), ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)

    def runs(p: Column) -> Column:
        return F.transform(
            F.slice(p, 3, F.greatest(F.size(p) - 2, F.lit(0))), lambda c, i: (F.get(p, i) * SIZE + F.get(p, i + 1)) * SIZE + c)

    # The outer array holds the places, so they are worked out once and not again for each character.
    return F.flatten(F.transform(F.array(places), runs))


def _model(decided: DataFrame) -> Column | None:
    """Logarithm of the accepted over the rejected chance of every run, in thousandths, as a constant array.

    Without both kinds of addresses there is nothing to compare, and the result is None.
    """
    counts = decided.select("verdict", F.explode("codes").alias("code")).groupBy("code").agg(
        *[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")])
    grid = decided.sparkSession.range(SIZE**3).select(F.col("id").cast("int").alias("code")).join(counts, "code", "left").na.fill(0)
    total = grid.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    if not total.allow or not total.block:
        return None
    chances = {}
    for v in ("allow", "block"):
        def seen(key: Column, v: str = v) -> Column:
            return F.sum(v).over(Window.partitionBy(key))

        last, middle = F.col("code") % SIZE, F.floor(F.col("code") / SIZE) % SIZE
        one = (seen(last) + 1) / (total[v] + SIZE)
        two = (seen(F.col("code") % SIZE**2) + SMOOTHING * one) / (seen(middle) + SMOOTHING)
        chances[v] = (F.col(v) + SMOOTHING * two) / (seen(F.floor(F.col("code") / SIZE)) + SMOOTHING)
    rows = grid.select("code", F.round(1000 * F.log(chances["allow"] / chances["block"])).cast("int").alias("m")).orderBy("code").collect()
    return F.split(F.lit(",".join(str(r.m) for r in rows)), ",").cast("array<int>")


def judge_urls(pages: DataFrame) -> DataFrame:
    """Return page_id, host, path, rule, verdict (allow or block) and score for each row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Without one, the language models do;
    ``score`` is the mean difference of log-likelihoods per character, higher
    for addresses like accepted ones, and 0 without models.  A null address
    counts as empty; an empty one, like any when the rules decide no accepted or
    no rejected address, is allowed.  Every row gives one row; other columns are
    ignored.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("by_rule", matching_rule(F.col("host"), F.col("path")))
    decided = rows.where("by_rule is not null").select(F.col("by_rule.verdict").alias("verdict"), _codes(F.col("url")).alias("codes"))
    model = _model(decided)
    score, bound = F.lit(0.0), 0.0
    if model is not None:
        def mean(codes: Column) -> Column:
            total = F.aggregate(codes, F.lit(0).cast("long"), lambda s, c: s + F.get(model, c))
            return F.when(F.size(codes) > 0, total / F.size(codes) / 1000).otherwise(0.0)

        # The threshold stands as many deviations below the accepted mean as above the rejected one.
        sides = {r.verdict: r for r in decided.select("verdict", mean(F.col("codes")).alias("score")).groupBy("verdict").agg(
            F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
        good, bad = sides["allow"], sides["block"]
        bound = (good["mean"] * (bad.spread + 1e-9) + bad["mean"] * (good.spread + 1e-9)) / (good.spread + bad.spread + 2e-9)
        score = mean(F.col("codes"))
    rows = rows.withColumn("codes", _codes(F.col("url"))).withColumn("score", score)
    blocked = (F.col("score") < bound) & (F.col("url") != "")
    return rows.select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score")
