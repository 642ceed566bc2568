"""URL filter: host and path rules first, then a classifier on character n-grams."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.llm.storage import table

GRAM = 4
HOST_FEATURES = 1 << 14
PATH_FEATURES = 1 << 14

# Made-up addresses that show what the filter is after: sellers of pills, betting,
# adult pages, link farms, pirated downloads and phishing on one side, ordinary sites on the other.
LABELLED_URLS = """
block http://www.cheap-meds.example.com/buy/viagra-online
block https://pills-discount.example.net/order?ref=7
block http://online-pills-store.example.org/en/cheap
block https://buy-pills.example.com/no-prescription/
block http://cheap-pharmacy.example.net/fr/12
block https://www.cheap-watches.example.org/replica/9
block http://m.casino-bonus.example.com/free-spins
block https://best-casino.example.net/en/slots/3
block http://free-slots.example.org/play-now
block https://www.sports-bets.example.com/odds/live
block http://bets-online.example.net/free/88
block https://poker-win.example.org/jackpot
block http://free-money.example.com/win/cash
block https://adult-cams.example.net/live/girls
block http://www.adult-videos.example.com/en/411
block https://xxx-tube.example.org/watch?v=1
block http://porn-free.example.net/de/5
block https://m.sexy-dating.example.com/hot/adult
block http://link-farm.example.org/links/1000
block https://spam-links.example.com/seo/backlinks
block http://blog.spam-blog.example.net/es/77
block https://seo-farm.example.net/buy-links
block http://content-farm.example.com/en/90210.html
block https://warez-crack.example.org/keygen/download
block http://free-download-crack.example.com/serial
block https://torrent-movies.example.net/free/hd
block http://login-verify-bank.example.org/secure/account
block https://paypal-secure-login.example.com/update
block http://win-prize.example.net/claim/iphone
block https://payday-loans.example.org/cash-fast
keep http://www.example.com/en/about
keep https://library.example.org/catalogue/418
keep http://blog.gardening.example.net/en/spring-bulbs
keep https://www.townhall.example.org/de/termine/12
keep http://news.harbour.example.com/fr/article/990
keep https://m.weather.example.net/es/hoy
keep http://school.example.org/timetable.html
keep https://www.university.example.com/research/physics
keep http://museum.example.net/en/collection/33
keep https://docs.software.example.org/guide/install
keep http://blog.thinking.example.com/en/742/
keep https://www.northern.example.net/en/54?page=2
keep http://m.theatre.example.org/fr/programme#top
keep https://train-station.example.com/de/fahrplan
keep http://local-history.example.net/en/1890
keep https://bird-watch.example.org/species/heron
keep http://city-hospital.example.com/en/visiting
keep https://recipes.kitchen.example.net/soup/lentil
keep http://www.mountain.example.org/es/rutas/8
keep https://astronomy.example.com/en/moon/phases.html
keep http://blog.hiking.example.net/trails?utm_source=feed
keep https://the-orchard.example.org/apples
keep http://www.thistle.example.com/en/21
keep https://forum.cycling.example.net/thread/5512
keep http://m.another.example.org/de/640/
keep https://book-club.example.com/en/reading-list
keep http://chess.example.net/openings/queen
keep https://www.river.example.org/fr/niveau
keep http://other.example.com/en/300#top
keep https://blog.stories.example.net/es/cuento/4
keep http://parliament.example.org/debates/2020
keep https://www.farmers-market.example.com/en/stalls
keep http://blog.entertain.example.com/en/118
keep https://standards.example.net/rfc/793
keep http://thermal.example.org/en/875.html
keep https://m.weather-station.example.com/data
keep http://www.botany.example.net/fr/fleurs/61
keep https://choir.example.org/concerts
keep http://open-data.example.com/en/tables/9
keep https://www.lighthouse.example.net/en/visit
"""


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does.

    The list is configuration: every rule becomes one test of the expression.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [
        ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        for r in ordered
    ]
    name = F.coalesce(*[F.when(test, r.host + r.path) for test, r in zip(fits, ordered)], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(test, r.verdict) for test, r in zip(fits, ordered)], F.lit(None).cast("string"))
    return name, verdict


def labelled_urls(spark: SparkSession, lines: str = LABELLED_URLS) -> DataFrame:
    """A table (url, label) from lines of ``block <url>`` or ``keep <url>``; 1.0 means block."""
    line = F.explode(F.split(F.lit(lines.strip()), "\n")).alias("line")
    parts = F.split("line", " ", 2)
    return spark.range(1).select(line).select(parts[1].alias("url"), (parts[0] == "block").cast("double").alias("label"))


def _split_url(urls: DataFrame) -> DataFrame:
    host, path = host_and_path("url")
    return urls.withColumns({"host": host, "path": path})


def _with_characters(pages: DataFrame) -> DataFrame:
    framed = {name: F.concat(F.lit("^"), F.col(name), F.lit("$")) for name in ("host", "path")}
    return pages.withColumns({f"{name}_chars": F.split(text, "") for name, text in framed.items()})


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path, from (url, label)."""
    stages = []
    for name, features in (("host", HOST_FEATURES), ("path", PATH_FEATURES)):
        stages.append(NGram(n=GRAM, inputCol=f"{name}_chars", outputCol=f"{name}_grams"))
        stages.append(HashingTF(numFeatures=features, binary=True, inputCol=f"{name}_grams", outputCol=f"{name}_tf"))
    stages.append(VectorAssembler(inputCols=["host_tf", "path_tf"], outputCol="features"))
    stages.append(LogisticRegression(regParam=0.01, maxIter=100))
    return Pipeline(stages=stages).fit(_with_characters(_split_url(labelled)))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url); other columns are not read.

    Returns page_id, host, path, the rule that decided (or null), the verdict
    and ``block_score``, the classifier's probability that the URL is unwanted.
    A null or malformed URL has an empty host and path, and the classifier
    decides. Repeated rows are judged alike.
    """
    split = _with_characters(_split_url(pages.select("page_id", "url")))
    scored = model.transform(split).withColumn("block_score", vector_to_array("probability")[1])
    rule, verdict = longest_rule(rules)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_score"
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(table(spark, tables_dir, "pages"), train_url_model(labelled_urls(spark)))
