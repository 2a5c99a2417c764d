"""Judges urls: rules for hosts and paths first, then a logistic regression on character n-grams.

The model learns from the short table of labelled examples below, so training costs the same on any input. Scoring is
MLlib in the JVM, one pass over the urls.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Made-up urls of sites that sell, bet, lure or copy.
BLOCKED = """
discount-tablets.example.com/en/1 buy-pills.example.net/order pills-online.example.org/shop/cheap best-pills24.example.com/
casino-royal.example.com/bonus online-casino.example.net/en/play free-casino-spins.example.org/ casino.example.com/slots/free
spam-links.example.com/en/12 link-farm.example.net/page/3 spamblog.example.org/de/77 seo-farm.example.com/links
betting-tips.example.com/win sports-bet.example.net/odds/today bet-now.example.org/fr/5 poker-bonus.example.com/join
quick-loans.example.com/apply payday-loan.example.net/fast cash-loans.example.org/en/9 instant-credit-cash.example.com/now
free-download-crack.example.com/serial warez.example.net/full/crack keygen-hub.example.org/dl torrent-crack.example.com/x
replica-watches.example.com/sale fake-bags.example.net/cheap luxury-replica.example.org/discount cheap-shoes-sale.example.com/
win-prize.example.com/claim free-gift-card.example.net/winner lucky-winner.example.org/prize claim-bonus.example.com/free
viagra-shop.example.com/buy pharmacy-discount.example.net/meds meds-cheap.example.org/en/4 diet-pills.example.com/slim
xxx-cams.example.com/live adult-dating.example.net/meet hot-singles.example.org/near sexy-chat.example.com/free
make-money-fast.example.com/easy get-rich.example.net/crypto crypto-doubler.example.org/invest forex-profit.example.com/signal
click-here-now.example.com/go popup-ads.example.net/ad?id=1 traffic-bot.example.org/hits ad-clicks.example.com/earn
"""

#: Made-up urls of ordinary sites.
ALLOWED = """
www.library.example.org/catalogue/12 news.example.com/en/2021/politics/story blog.gardening.example.net/en/341 docs.example.org/manual/install
university.example.org/research/papers/88 museum.example.com/exhibits/roman www.weather.example.net/forecast/today history.example.org/wiki/rivers
m.recipes.example.com/soup/onion cooking.example.net/de/brot www.travel.example.org/fr/guide/alps hiking.example.com/trails/north
science.example.org/article/physics/light www.health.example.net/advice/sleep hospital.example.org/departments council.example.com/services/waste
blog.bicycles.example.com/en/touring www.carpentry.example.org/joints m.knitting.example.net/patterns/socks pottery.example.com/fr/glazes
allotments.example.org/en/soil www.geology.example.org/minerals.html blog.beekeeping.example.net/de/19 sailing.example.org/knots
books.example.com/review/novel music.example.org/scores/bach www.school.example.net/timetable forum.example.org/thread/1201
code.example.com/project/readme www.maps.example.net/city/lyon archive.example.org/letters/1912 language.example.com/es/gramatica
photos.example.net/album/spring www.sports.example.org/results/rowing chess.example.com/openings/french astronomy.example.org/planets/mars
farmers.example.com/market/apples www.bank.example.net/branches legal.example.org/statutes/12 birds.example.com/species/heron
m.bakery.example.org/en/bread/rye www.orchestra.example.net/season blog.woodland.example.org/es/robles/ genealogy.example.org/parish/44 ferries.example.net/fr/horaires.html
botany.example.org/ferns m.observatory.example.net/en/comets/ www.translation.example.org/fr/glossaire blog.canals.example.org/locks/7 painting.example.net/watercolour
m.geometry.example.org/proofs.html www.harbour.example.net/en/tides/ folklore.example.org/de/sagen blog.weaving.example.net/looms/2 grammar.example.org/en/verbs
railway.example.org/timetable/west www.theatre.example.net/programme poetry.example.com/authors/k philosophy.example.org/en/stoics
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path. Both are empty for null and for texts without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null. A rule fits its host and all subdomains."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _ngrams(text: Column, mark: str) -> Column:
    """All character n-grams, marked so that those of hosts and paths stay apart."""
    text = F.concat(F.lit("^"), F.lower(text), F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*map(of_size, NGRAM_SIZES))


def _with_ngrams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_ngrams", F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p")))


def train(spark: SparkSession, allowed: str = ALLOWED, blocked: str = BLOCKED) -> PipelineModel:
    """Fit the model to labelled urls without their scheme."""
    rows = [(f"http://{url}", float(label)) for label, urls in enumerate((allowed, blocked)) for url in urls.split()]
    labelled = spark.createDataFrame(rows, "url string, _label double").coalesce(1)
    host, path = host_and_path(F.col("url"))
    stages = [HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True),
              LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
                                 predictionCol="_blocked", regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(_with_ngrams(labelled.select(host.alias("host"), path.alias("path"), "_label")))


def judged(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``allow`` or ``block``).

    Urls without a host are judged by the model on empty texts. Input columns with the names of the new ones are replaced.
    """
    host, path = host_and_path(F.col(f"row.{url_col}"))
    rows = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    rows = model.transform(_with_ngrams(rows)).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    added = ["host", "path", "rule", "verdict"]
    return rows.select(*(F.col(f"row.`{c}`") for c in pages.columns if c not in added), "host", "path",
                       F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"))
