"""URL filter: explicit rules first, then the labelled purity of a host's path templates.

A path's template has its numbers as wildcards, and so has every segment that is rare at
its place on the host. Templates form a tree per host: the parent of a template has one
more segment, its last constant one, as a wildcard. A branch whose share of bad pages does
not differ from its parent's beyond chance is merged into it. What remains is judged by
its smoothed share of bad pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import settled

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A segment is constant where at least this share of its host's pages of that depth have it.
CONSTANT_SHARE = 0.01
#: Branches merge within this many standard errors of their parent's share.
SIMILAR = 2.0
#: Pages with the average share of bad ones that each template starts with.
PRIOR_PAGES = 10.0
#: Templates with a larger smoothed share of bad pages are blocked.
MOST_BAD = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for null and for urls without ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, after, 1), CAPITALS, SMALL), F.regexp_extract(url, after, 2)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, _, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def template_verdicts(shapes: DataFrame) -> DataFrame:
    """Verdict for each (host, shape), from rows of host, shape, n pages, n labelled, n bad."""
    parts = shapes.withColumn("parts", F.split("shape", "/")).withColumn("depth", F.size("parts"))
    places = parts.select("host", "depth", "n", F.posexplode("parts").alias("place", "part"))
    seen = places.groupBy("host", "depth", "place", "part").agg(F.sum("n").alias("n"))
    whole = seen.groupBy("host", "depth", "place").agg(F.sum("n").alias("all"))
    constant = (
        seen.join(whole, ["host", "depth", "place"]).where(F.col("n") >= F.col("all") * CONSTANT_SHARE)
        .groupBy("host", "depth").agg(F.collect_set(F.struct("place", "part")).alias("constant"))
    )
    general = F.transform("parts", lambda part, k: F.when(F.array_contains("constant", F.struct(k.alias("place"), part.alias("part"))), part).otherwise("*"))
    template = parts.join(constant, ["host", "depth"]).withColumn("template", general)

    # The chain from each template to its most general form: constants go from the last on.
    fixed = F.filter(F.transform("template", lambda part, k: F.when(~part.contains("*") & (part != ""), k)), lambda k: k.isNotNull())
    above = lambda levels: F.transform("template", lambda part, k: F.when(F.array_contains(F.slice("fixed", F.size("fixed") - levels + 1, levels), k), "*").otherwise(part))
    totals = template.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).withColumn("fixed", fixed)
    chain = totals.select("host", "template", "labelled", "bad", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("fixed")), above)).alias("level", "ancestor"))
    pooled = chain.groupBy("host", "ancestor").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    climbs = chain.select("host", "template", "level", "ancestor").join(pooled, ["host", "ancestor"]).groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("level", "labelled", "bad"))).alias("chain"))

    def climb(now, up):
        share = up["bad"] / F.greatest(up["labelled"], F.lit(1))
        error = F.sqrt(share * (1 - share) / F.greatest(now["labelled"], F.lit(1)))
        similar = F.abs(now["bad"] / F.greatest(now["labelled"], F.lit(1)) - share) <= SIMILAR * error
        merged = F.struct(up["labelled"].alias("labelled"), up["bad"].alias("bad"), F.lit(True).alias("open"))
        stay = F.struct(now["labelled"].alias("labelled"), now["bad"].alias("bad"), F.lit(False).alias("open"))
        return F.when(now["open"] & ((now["labelled"] == 0) | similar), merged).otherwise(stay)

    own = F.struct(F.col("chain")[0]["labelled"].alias("labelled"), F.col("chain")[0]["bad"].alias("bad"), F.lit(True).alias("open"))
    judged = climbs.select("host", "template", F.aggregate(F.slice("chain", 2, F.size("chain")), own, climb).alias("node"))
    bad, labelled = shapes.agg(F.sum("bad"), F.sum("labelled")).first()
    smoothed = (F.col("node.bad") + PRIOR_PAGES * (bad or 0) / (labelled or 1)) / (F.col("node.labelled") + PRIOR_PAGES)
    verdicts = judged.select("host", "template", F.when(smoothed > MOST_BAD, "block").otherwise("allow").alias("verdict"))
    return template.select("host", "shape", "template").join(verdicts, ["host", "template"]).select("host", "shape", "verdict")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's host, path, rule that fits it, and verdict (``allow`` or ``block``).

    ``labels`` has pages' ids and ``bad``, a boolean; null counts as not labelled, and a page
    with several labels is bad if one says so. Pages that repeat an id all get a row.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("shape", F.regexp_replace("path", r"\d+", "*"))
    known = labels.where(F.col("bad").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("bad").alias("bad"))
    shapes = urls.join(known, "id", "left").groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    shapes = settled(shapes)
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    return urls.join(template_verdicts(shapes), ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, F.col("verdict")).alias("verdict")
    )
