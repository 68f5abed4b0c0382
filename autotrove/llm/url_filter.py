"""URL filter: written rules first, then a tree of path templates for each host, learnt from labelled pages.

Paths of one host are generalised to templates, in which segments that vary
from page to page are wildcards.  Each branch of the host's tree counts its
good and bad pages.  A branch whose share of good pages does not differ from
its parent's by more than chance is merged into it, and so into all similar
siblings.  A template is rejected when the smoothed share of good pages of the
branch it ended up in is too low.

Everything here is DataFrame expressions: no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (rule, verdict): a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))

# A segment stays as written if its host has this many pages with it at that depth, however large the host is; else it
# becomes a wildcard.
LITERAL_PAGES = 3

# Standard errors by which a branch has to differ from its parent to stand alone.
DISTINCT = 2.0

# Labelled pages of average goodness that every branch is given in addition.
PRIOR_PAGES = 5.0
LEAST_GOOD = 0.5

# Shorter lines of text are too common to tell documents apart.
LINE_CHARACTERS = 40

# Character references that writers of pages put for plain characters; the last one may produce others.
REFERENCES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&amp;", "&"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question or number sign; empty without one or for null."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question or number sign; empty without a host part or for null."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The longest fitting rule (value 0) or its verdict (1), else null."""
    cases = []
    for rule in sorted(rules, key=lambda r: -len(r[0])):
        at = rule[0].index("/")
        name, start = rule[0][:at], rule[0][at:]
        cases.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.lit(rule[value])))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _form(path: Column) -> Column:
    """The path with numbers and long hexadecimal keys as wildcards, without empty segments."""
    keys = F.regexp_replace(path, "(?i)(?<![0-9a-z])(?=[a-f-]*[0-9])[0-9a-f-]{8,}(?![0-9a-z])", "*")
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(keys, "[0-9]+", "*"), "/+", "/"), "^/|/$", "")


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, form, template, good_share) for each form of path.

    ``paths`` has host, form, pages, labelled and good, one row for each host
    and form; ``labelled`` counts labelled pages and ``good`` sums their labels.
    """
    segments = paths.select("*", F.posexplode(F.split("form", "/")).alias("depth", "segment"))
    literal = segments.groupBy("host", "depth", "segment").agg(F.sum("pages").alias("n")).where(
        F.col("n") >= LITERAL_PAGES).select("host", "depth", "segment", F.lit(True).alias("literal"))
    named = segments.join(literal, ["host", "depth", "segment"], "left").groupBy("host", "form").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.when(F.col("literal"), F.col("segment")).otherwise("*").alias("name")))).alias("names"),
        F.first("labelled").alias("labelled"), F.first("good").alias("good"))
    named = named.withColumn("template", F.concat(F.lit("/"), F.array_join("names.name", "/")))

    # Every prefix of a template is a node of the tree; the host itself is the empty one.
    leaves = named.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    upper = leaves.select("*", F.explode(F.sequence(F.lit(1), F.size(F.split("template", "/")))).alias("level"))
    upper = upper.withColumn("node", F.expr("substring_index(template, '/', level)"))
    nodes = upper.groupBy("host", "node", "level").agg(F.sum("labelled").alias("n"), F.sum("good").alias("g"))
    parents = nodes.select("host", F.col("node").alias("parent"), (F.col("level") + 1).alias("level"),
                           F.col("n").alias("pn"), F.col("g").alias("pg"))
    whole = nodes.where("level = 1").agg(F.coalesce(F.sum("g") / F.nullif(F.sum("n"), F.lit(0)), F.lit(1.0)).alias("mean"))
    usual = (F.col("pg") + 1) / (F.col("pn") + 2)
    apart = F.abs(F.col("g") - usual * F.col("n")) > DISTINCT * F.sqrt(F.col("n") * usual * (1 - usual))
    own = nodes.withColumn("parent", F.when(F.col("level") > 1, F.expr("substring_index(node, '/', level - 1)"))).join(
        parents, ["host", "parent", "level"], "left").where((F.col("level") == 1) | apart)
    own = own.join(F.broadcast(whole)).select(  # one row
        "host", "node", "level", ((F.col("g") + PRIOR_PAGES * F.col("mean")) / (F.col("n") + PRIOR_PAGES)).alias("share"))
    shares = upper.select("host", "template", "node", "level").join(own, ["host", "node", "level"]).groupBy(
        "host", "template").agg(F.max_by("share", "level").alias("good_share"))
    return named.select("host", "form", "template").join(shares, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, template, good_share) for every row of ``pages``.

    ``labels`` has an id and ``good`` (0 to 1) for some pages.  The longest
    fitting rule decides; without one, the page's template does.  Urls without
    a host have no template and are allowed.  Repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("form", _form(F.col("path")))
    known = labels.groupBy(F.col("id").alias("_id")).agg(F.avg("good").alias("good"))
    labelled = urls.join(known, F.col("id") == F.col("_id"), "left")
    paths = labelled.where("host <> ''").groupBy("host", "form").agg(
        F.count("*").alias("pages"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
    found = urls.join(path_templates(paths), ["host", "form"], "left")
    verdict = F.coalesce(_first_rule(F.col("host"), F.col("path"), rules, 1),
                         F.when(F.col("good_share") < LEAST_GOOD, F.lit("block")).otherwise("allow"))
    return found.select("id", "host", "path", _first_rule(F.col("host"), F.col("path"), rules, 0).alias("rule"),
                        verdict.alias("verdict"), "template", "good_share")


def _decoded(text: Column) -> Column:
    for reference, sign in REFERENCES:
        text = F.replace(text, F.lit(reference), F.lit(sign))
    return text


def labels_by_text(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, good) of each page that shows lines of labelled documents: the mean label of those lines.

    A document is good if it has good quality and is not toxic.
    """
    def lines(parts: Column) -> Column:
        trimmed = F.transform(parts, lambda x: F.trim(x))
        return F.array_distinct(F.transform(F.filter(trimmed, lambda x: F.length(x) >= LINE_CHARACTERS), lambda x: F.xxhash64(x)))

    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1.0).otherwise(0.0)
    judged = labels.where("quality IS NOT NULL").select("doc_id", good.alias("good"))
    of_line = docs.select("doc_id", lines(F.split("text", "\n")).alias("lines")).join(judged, "doc_id").select(
        F.explode("lines").alias("line"), "good").groupBy("line").agg(F.avg("good").alias("good"))
    shown = F.transform(F.split("html", "<[^>]*>"), lambda x: _decoded(x))
    on_page = pages.select(F.col("page_id").alias("id"), F.explode(lines(shown)).alias("line"))
    return on_page.join(of_line, "line").groupBy("id").agg(F.avg("good").alias("good"))


def url_verdicts(spark, data_dir: str) -> DataFrame:
    """Whether to keep each page by its url."""
    pages, docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("pages", "documents", "labels"))
    return judge_urls(pages, labels_by_text(pages, docs, labels)).withColumnRenamed("id", "page_id")
