"""URL filter: listed rules first, gradient-boosted trees for everything else.

A rule allows or blocks a host with its subdomains, below a path; the longest rule that fits
decides. The URLs that rules decide are the labelled ones. Trees learn from them how blocked
URLs look: length, depth, digits, entropy of the host, parameters, and how often URLs with the
same host ending or the same first folder are blocked. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.tables import stored

#: Verdict, host and path; a rule holds for subdomains too.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: About how many labelled URLs the trees learn from, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH = 10, 4
#: Weight of the overall share against the URLs of one ending or folder.
PRIOR = 20.0
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_NUMBERS = ["url_length", "depth", "digit_ratio", "entropy", "parameters"]
_GROUPS = ["ending", "domain", "folder"]


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty without one."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path after the host, without parameters; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    choices = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, _, below = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + below)
        choices.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*choices)


def _entropy(text: Column) -> Column:
    """Bits for each character."""
    letters = F.split(text, "")
    shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    return F.aggregate(shares, F.lit(0.0), lambda a, p: a - p * F.log2(p))


def with_features(urls: DataFrame) -> DataFrame:
    """Add lexical features to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "depth": F.length(F.regexp_replace("path", "[^/]", "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(F.col("host")),
        "parameters": F.when(query == "", 0.0).otherwise(F.length(F.regexp_replace(query, "[^&]", "")) + 1.0),
        "ending": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "folder": F.regexp_extract("path", "^/([^/]*)", 1),
    })


class UrlModel:
    """Boosted trees over lexical features and shares of blocked URLs."""

    def __init__(self, labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, training_rows: int = TRAINING_ROWS):
        """``labelled`` has features and ``label`` (1: block). One half gives the shares, the other trains the trees,
        so the trees see shares of URLs other than their own. All rows of the first half count; of the other,
        some ``training_rows`` are taken."""
        half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
        counted, trained = labelled.where(half == 0), labelled.where(half == 1)
        n = trained.count()
        if n > training_rows:
            turn = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30))
            trained = trained.where(turn < int((1 << 30) * training_rows / n))
        self.share = counted.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
        self.tables = [
            stored(counted.groupBy(g).agg(((F.sum("label") + PRIOR * self.share) / (F.count("*") + PRIOR)).alias(f"{g}_share")))
            for g in _GROUPS
        ]
        columns = [*_NUMBERS, *(f"{g}_share" for g in _GROUPS)]
        steps = [VectorAssembler(inputCols=columns, outputCol="features"),
                 GBTClassifier(maxIter=trees, maxDepth=depth, seed=7)]
        self.model = Pipeline(stages=steps).fit(stored(self._shared(trained)))

    def _shared(self, urls: DataFrame) -> DataFrame:
        joined = reduce(lambda df, gt: df.join(gt[1], gt[0], "left"), zip(_GROUPS, self.tables), urls)
        return joined.fillna(self.share, [f"{g}_share" for g in _GROUPS])

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls``, which has features, with ``prediction`` (1: block)."""
        return self.model.transform(self._shared(urls))


def judge_urls(pages: DataFrame, rules=RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Verdict of each row's ``url``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A null url, or one without ``://``, has an empty host and path and fits no rule. Repeated
    rows get the same verdict. If no rule blocks any url, or none allows one, there is nothing
    to learn, and urls without a rule are allowed.
    """
    urls = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    urls = urls.withColumn("listed", rule_of(F.col("host"), F.col("path"), rules))
    labelled = urls.where("listed is not null").withColumn("label", (F.col("listed.verdict") == "block").cast("double"))
    n, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < blocked < n:
        method = urls.withColumn("prediction", F.lit(0.0))
    else:
        model = UrlModel(with_features(labelled).drop("listed"), training_rows=training_rows)
        method = model.blocked(with_features(urls))
    other = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return method.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                         F.coalesce("listed.verdict", other).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the urls of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
