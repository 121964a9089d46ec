"""URL allow and block rules applied by a sorted sweep over reversed host names.

``www.example.com`` becomes ``com.example.www.``, so a rule for a host and its subdomains covers one
interval of the sorted keys, and intervals are nested or apart.  Rules and urls are sorted together;
the rule that began last, with the rules around it, is the stack of candidates for every url until
the next rule begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Host, path and verdict.  A rule covers its host and all subdomains where the path begins with its own.
RULES: tuple[tuple[str, str, str], ...] = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNLISTED = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lowered."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _group(key: Column) -> Column:
    """The first two labels of a reversed host: urls are swept apart by them."""
    return F.substring_index(key, ".", 2)


def nested_rules(rules: DataFrame) -> DataFrame:
    """One row per rule host: its ``key`` and ``stack``, the rules of this host and of those around it."""
    hosts = (rules.select(reversed_host(F.col("host")).alias("key"), F.struct(
                F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("depth"), "path",
                F.concat("host", "path").alias("rule"), "verdict", reversed_host(F.col("host")).alias("key")).alias("r"))
             .groupBy("key").agg(F.collect_set("r").alias("own")))
    labels = F.split(F.col("key"), r"\.")
    around = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                         lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    inner = hosts.select(F.col("key").alias("inner"), F.explode(around).alias("key"))
    return (inner.join(hosts, "key").groupBy(F.col("inner").alias("key"))
            .agg(F.flatten(F.collect_list("own")).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED, spread: int = 64) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, which needs ``page_id`` and ``url``.

    ``rules`` has host, path and verdict.  The longest fitting rule wins, of equally long ones that of
    the longer host; ``rule`` is null and ``verdict`` is ``unlisted`` where none fits.  A null url, or
    one without ``://``, has an empty host and path.  Repeated rows stay, and other columns of
    ``pages`` are kept unless they have one of the added names.

    Urls of one registered domain are dealt over ``spread`` sweeps, and the few rules that can apply to
    a domain are repeated in each sweep that has urls of it, so no sweep grows with a popular host.
    """
    added = ("host", "path", "rule", "verdict")
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added])
    urls = (pages.select(kept.alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.pmod(F.xxhash64("page_id", "url"), F.lit(spread)).alias("sweep"))
            .withColumn("key", reversed_host(F.col("host"))).withColumn("part", _group(F.col("key"))))
    stacks = nested_rules(rules).withColumn("part", _group(F.col("key")))
    sweeps = urls.select("part", "sweep").distinct()
    # A rule for a single label spans all parts under that label; the others lie in one part.
    wide = F.size(F.split("key", r"\.")) == 2
    begins = (stacks.filter(~wide).join(sweeps, "part").select("part", "sweep", "key", "stack")
              .unionByName(stacks.filter(wide).drop("part").join(
                  sweeps.withColumn("key", F.concat(F.substring_index("part", ".", 1), F.lit("."))), "key")
                  .select("part", "sweep", "key", "stack")))
    events = urls.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(begins, allowMissingColumns=True)
    in_order = Window.partitionBy("part", "sweep").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(in_order)).filter(F.col("row").isNotNull())
    fitting = F.filter("open", lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"]))
    return (swept.withColumn("_best", F.array_max(fitting))
            .select("row.*", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(unlisted)).alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return (judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
            .select("page_id", "host", "path", "rule", "verdict"))
