"""Judge urls by rules, and those that no rule fits by their characters.

The urls that rules allow or block train two character models of variable
order: the chance of a character after the ``ORDER`` characters before it,
smoothed with the chances after ever shorter contexts.  An unruled url goes by
the difference of its two log-likelihoods per character, against a threshold
set on ruled urls that were kept out of the training.

Everything runs as column expressions, aggregates and joins inside Spark's JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.functions.text import char_ngrams
from quill.sources.outputs import written

ORDER = 4
#: One ruled url in so many sets the threshold instead of training.
HOLD_OUT = 5
ALPHABET = 1000  # characters that urls can hold, for the chance of one never seen
START = "\u0002"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"^[^?#]*", 0)
    return F.coalesce(ascii_lower, F.lit("")), F.coalesce(path, F.lit(""))


def _pick(rules: tuple[Rule, ...], value) -> Column:
    """``value`` of the longest rule that fits the columns ``host`` and ``path``, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def _chances(grams: DataFrame) -> DataFrame:
    """``gram`` and ``gain``: the log ratio of its last character's chances in allowed and in blocked urls.

    ``grams`` has ``gram, allow, block``: every gram of ``ORDER`` + 1
    characters with its training counts.  Shorter contexts are sums over these
    few distinct grams.  A chance mixes counts with the chance after the next
    shorter context, in the measure of how many characters follow the context.
    """
    table = grams.select("gram", *(F.lit(1.0 / ALPHABET).alias(f"p_{side}") for side in ("allow", "block")))
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        counts = grams.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.substring("tail", 1, order)
        totals = counts.groupBy(context.alias("context")).agg(*(f(side).alias(f"{name}_{side}") for side in ("allow", "block") for name, f in (
            ("n", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
        counts = counts.withColumn("context", context).join(totals, "context")
        table = table.withColumn("tail", tail).join(counts, "tail").select("gram", *(
            F.when(F.col(f"n_{s}") > 0, (F.col(s) + F.col(f"kinds_{s}") * F.col(f"p_{s}")) / (F.col(f"n_{s}") + F.col(f"kinds_{s}")))
            .otherwise(F.col(f"p_{s}")).alias(f"p_{s}") for s in ("allow", "block")))
    return table.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("gain"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row ``page_id, host, path, rule, verdict, evidence, chance`` for each row of ``pages``.

    ``evidence`` is the log-likelihood difference per character, ``chance`` the
    calibrated probability that the url is one to allow.  Host, path and query are read, up to a
    ``#``.  Urls without a host, and all unruled urls while allowed or blocked
    ones are missing from the training, are allowed.  Equal urls are judged alike.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.select("*", _pick(rules, lambda r: r.text).alias("rule"), _pick(rules, lambda r: r.verdict).alias("ruled"))
    body = F.regexp_extract(F.regexp_replace("url", r"^.*?://", ""), r"^[^#]*", 0)
    held = F.pmod(F.xxhash64("url"), F.lit(HOLD_OUT)) == 0
    # Each distinct url goes by the smallest page_id that has it: a few bytes instead of the url.
    firsts = urls.where("host != ''").groupBy("url", "ruled").agg(F.min("page_id").alias("id"))
    texts = firsts.select("id", "ruled", held.alias("held"), F.concat(F.lit(START * ORDER), body).alias("body"))
    grams = texts.select("id", "ruled", "held", F.explode(char_ngrams("body", ORDER + 1)).alias("gram"))
    learn = lambda verdict: F.count_if((F.col("ruled") == verdict) & ~F.col("held"))
    counts = written(grams.groupBy("gram").agg(learn("allow").alias("allow"), learn("block").alias("block")), "url-grams")
    scored = written(grams.join(_chances(counts), "gram").groupBy("id", "ruled", "held").agg(F.avg("gain").alias("evidence")), "url-evidence")

    # Two bell curves of one width around the held-out means make a logistic curve.
    of = lambda verdict: F.when(F.col("ruled") == verdict, F.col("evidence"))
    fit = (scored.where("held and ruled is not null")
           .agg(F.avg(of("allow")).alias("good"), F.avg(of("block")).alias("bad"),
                ((F.var_pop(of("allow")) + F.var_pop(of("block"))) / 2 + 1e-6).alias("width"))
           .select(((F.col("good") + F.col("bad")) / 2).alias("middle"),
                   ((F.col("good") - F.col("bad")) / F.col("width")).alias("slope")))
    judged = (scored.crossJoin(F.broadcast(fit))  # one row
              .select("id", "evidence", (1 / (1 + F.exp(-F.col("slope") * (F.col("evidence") - F.col("middle"))))).alias("chance")))
    verdict = F.coalesce("ruled", F.when(F.col("chance") < 0.5, "block").otherwise("allow"))
    return (urls.join(firsts.select("url", "id").join(judged, "id"), "url", "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "evidence", "chance"))
