"""URL filtering by given host and path rules, and by rules mined from labelled URLs.

A URL is a set of tokens: the parts of its host and the words of its path and
query.  FP-growth finds the token sets that labelled URLs share, and those
after which the label ``blocked`` follows often enough become rules.  How many
URLs a rule needs doesn't depend on the size of the crawl, so a site gets its
rule in a large one too.  Rules are matched through an inverted index: each is
filed under one of its tokens, and only URLs with that token are compared with it.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haltline.llm.tables import saved, small

BLOCK, ALLOW = "block", "allow"
_BLOCKED = "label:blocked"  # no token has a colon
# A rule needs so many blocked URLs with its tokens, and this share of all URLs with them has to be blocked.
LEAST_URLS = 20
CONFIDENCE = 0.6


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and start of a path, as ``example.net/en/``) that a URL meets, or null.

    A rule holds for its host and all subdomains of it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The sorted distinct tokens of a URL: host endings as ``.example.com``, words as they are, numbers as ``#``."""
    host = F.split(host_of(url), r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.concat(
        F.lit("."), F.array_join(F.slice(host, i, F.size(host)), ".")))
    rest = F.lower(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1))
    words = F.split(F.regexp_replace(rest, r"\p{Nd}+", "#"), r"[^\p{L}\p{M}#]+")
    return F.array_sort(F.array_distinct(F.filter(
        F.concat(endings, words), lambda t: (t != "") & (t != "."))))


def _filed_under(tokens: Column) -> Column:
    """The token of a rule that few URLs have: its longest host ending, or without one its longest word."""
    return F.array_max(F.transform(tokens, lambda t: F.struct(
        t.startswith(".").alias("is_host"), F.length(t).alias("length"), t.alias("token"))))["token"]


def _telling_tokens(rows: DataFrame, least: int) -> DataFrame:
    """The tokens that rules can need, with the numbers of their URLs and of the blocked ones, and a digest of these URLs.

    Tokens of fewer than ``least`` blocked URLs are in no rule.  A host ending whose URLs are all those of the
    next shorter one is left out, as the shorter one makes the same rules and they match at least as much.
    """
    counts = saved(rows.select("row", "blocked", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked_urls"),
        F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("row_sum"), F.bit_xor(F.xxhash64(F.lit("second"), "row")).alias("row_xor"))
        .filter(F.col("blocked_urls") >= least), "url_token_counts")
    shorter = F.regexp_extract("token", r"(?s)^\.[^.]*(\..+)$", 1)
    return saved(counts.withColumn("shorter", shorter).join(
        counts.select(F.col("token").alias("shorter"), "urls"), ["shorter", "urls"], "left_anti").drop("shorter"), "telling_tokens")


def _one_for_each_url_set(tokens: DataFrame) -> DataFrame:
    """One of all tokens that the same URLs have: the shortest host ending, or without one the longest word.

    Together they say no more than one of them, but FP-growth would try each of their many combinations.
    """
    is_host = F.col("token").startswith(".")
    best = F.struct(is_host, F.when(is_host, -F.length("token")).otherwise(F.length("token")), "token")
    return tokens.groupBy("urls", "row_sum", "row_xor").agg(F.max_by("token", best).alias("token"))


def mine_rules(labelled: DataFrame, blocked: Column, url_col: str = "url", least: int = LEAST_URLS,
               confidence: float = CONFIDENCE) -> DataFrame:
    """Token sets whose URLs are mostly blocked, ``least`` of them or more: tokens, confidence and support.

    Rows whose ``blocked`` or URL is null don't count.  Partly blocked tokens that the same URLs have count as one.  A rule that has another one's tokens
    and no higher confidence is left out, as it matches nothing more.
    """
    rows = saved(labelled.filter(blocked.isNotNull() & F.col(url_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), blocked.alias("blocked"), url_tokens(F.col(url_col)).alias("tokens")),
        "url_tokens")
    n = rows.count()
    tokens = _telling_tokens(rows, least)
    # No set is more certain than a token whose URLs are all blocked, so such a token is a rule and in no other one.
    certain = F.col("blocked_urls") == F.col("urls")
    alone = tokens.filter(certain).select(
        F.array("token").alias("tokens"), F.lit(1.0).alias("confidence"), (F.col("urls") / n).alias("support"))
    mined = small(_one_for_each_url_set(tokens.filter(~certain)).select("token", F.col("token").alias("item")))
    baskets = saved(rows.select("row", "blocked", F.explode_outer("tokens").alias("token")).join(mined, "token", "left")
                    .groupBy("row", "blocked").agg(F.collect_list("item").alias("items")).select(F.concat(
                        "items", F.when(F.col("blocked"), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>")))
                        .alias("items")), "url_baskets")
    # Half a URL less, as the share times the number of URLs is rounded up.
    support = min(1.0, (least - 0.5) / max(1, n))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = saved(model.associationRules.filter(F.array_contains("consequent", _BLOCKED)).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support").unionByName(alone), "url_rules")
    # A wider rule is found under one of its tokens, as in the matching below.
    wider = rules.select(F.col("tokens").alias("wider_tokens"), F.col("confidence").alias("wider_confidence"),
                         _filed_under(F.col("tokens")).alias("token"))
    wider = (rules.withColumn("token", F.explode("tokens")).join(wider, "token")
             .filter((F.size("wider_tokens") < F.size("tokens")) & (F.col("wider_confidence") >= F.col("confidence"))
                     & (F.size(F.array_except("wider_tokens", "tokens")) == 0)).select("tokens").distinct())
    return saved(rules.join(wider, "tokens", "left_anti"), "pruned_url_rules")


def match_rules(urls: DataFrame, rules: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Every distinct token set of ``urls`` that meets a rule, with the rule of highest confidence."""
    sets = urls.select(F.col(tokens_col).alias("tokens")).distinct()
    index = rules.select(F.col("tokens").alias("rule_tokens"), "confidence", _filed_under(F.col("tokens")).alias("token"))
    met = (sets.withColumn("token", F.explode("tokens")).join(small(index), "token")
           .filter(F.size(F.array_except("rule_tokens", "tokens")) == 0))
    return met.groupBy("tokens").agg(F.max(F.struct("confidence", "rule_tokens")).alias("best")).select(
        "tokens", "best.confidence", "best.rule_tokens")


def judge_urls(pages: DataFrame, given: dict[str, str], mined: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, verdict, mined_rule and confidence.

    The longest of the ``given`` rules (rule -> ``block`` or ``allow``) that fits decides; without one,
    a URL that meets a mined rule is blocked and any other allowed.  A null URL has an empty host and
    path and is allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"),
                        F.coalesce(url_tokens(url), F.array().cast("array<string>")).alias("_tokens"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), given))
    open_ = rows.filter(F.col("rule").isNull()).select(F.col("_tokens").alias("tokens"))
    met = saved(match_rules(open_, mined), "matched_urls").select(
        F.col("tokens").alias("_tokens"), "confidence", F.array_join("rule_tokens", " ").alias("mined_rule"))
    verdict = F.when(F.col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    for rule, decision in given.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    ruled = F.col("rule").isNotNull()
    return rows.join(small(met), "_tokens", "left").select(
        id_col, "host", "path", "rule", verdict.alias("verdict"),
        F.when(~ruled, F.col("mined_rule")).alias("mined_rule"), F.when(~ruled, F.col("confidence")).alias("confidence"))
