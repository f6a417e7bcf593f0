"""URL filtering: explicit rules first, else a classifier of the host's and path's letters.

The classifier is a logistic regression on hashed character n-grams, trained
from the small labelled table below.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.common import read_columns, without

# Labelled URLs, one kind a line: what to block, then what to allow.
BLOCKED_URLS = """
http://cheap-meds.example/buy http://pills-online.example/order/12 https://www.discount-pharmacy.example/viagra http://buy-cheap-pills.example/
https://casino-royal.example/slots http://online-casino.example/bonus https://win-jackpot.example/play http://poker-win.example/en/4
http://free-bets.example/ https://sports-betting.example/odds/7 http://bet-now.example/free https://www.best-bets.example/en/
http://adult-videos.example/watch https://xxx-tube.example/v/33 http://hot-porn.example/ https://adult-chat.example/live http://sex-x.example/cam https://adult.example/18 http://www.adult-pics.example/en/3
http://spam-links.example/out https://link-farm.example/seo/9 http://seo-spam.example/ https://content-farm.example/en/5
https://ads-server.example/click http://ad-track.example/pixel?id=3 https://tracker-ads.example/t/1 http://click-track.example/redirect http://banner-ads.example/
http://free-money.example/fast https://quick-loans.example/apply http://crypto-doubler.example/ https://get-rich-win.example/now
http://free-download-crack.example/keygen https://warez-cracks.example/serial http://torrent-free.example/movie http://replica-watches.example/cheap
"""
ALLOWED_URLS = """
https://www.university.example/research/12 http://library.example/catalogue https://news.example/en/2024/article http://daily-post.example/world
https://blog.gardener.example/en/55 http://blog.thomas.example/post/7.html https://m.weather.example/fr/today https://cooking.example/de/rezepte
http://museum.example/es/visita https://docs.software.example/en/guide/3/ http://forum.motors.example/t/812?page=2 https://www.hospital.example/departments
http://health.example/en/sleep https://travel-notes.example/italy http://history.example/de/1848 https://science-journal.example/issue/9
http://school.example/fr/cours https://city-council.example/minutes http://recipes.example/en/601#top https://www.theatre.example/programme
http://m.another.example/en/17.html https://tutorials.example/python http://www.bookshop.example/es/libros https://blog.nation.example/en/310?utm_source=feed
http://thethe.example/en/44 https://m.ration.example/es/902/ http://others.example/de/5?page=2 https://station.example/fr/71 http://blog.then.example/en/8/
https://mathematics.example/proofs/2 http://birds.example/en/field-guide https://open-data.example/tables/6 http://old-maps.example/
"""
# Rules: verdict, host, path. The longest rule that fits decides.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
GRAMS = (3, 4, 5)
FEATURES = 1 << 12
REGULARISATION, ROUNDS = 0.001, 30


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty for null or text without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule for this host or a domain above it whose path begins the URL's, as (verdict, rule), or null.

    Of equally long rules the earlier one decides.
    """
    fitting = [F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(start),
                      F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule")))
               for verdict, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<verdict:string,rule:string>")


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed n-grams of characters; ``labelled`` has url and label (1 to block)."""
    stages, hashed = [], []
    for part in ("_host", "_path"):
        for n in GRAMS:
            grams, counts = f"{part}_{n}", f"{part}_{n}_counts"
            stages += [NGram(n=n, inputCol=part, outputCol=grams),
                       HashingTF(numFeatures=FEATURES, binary=True, inputCol=grams, outputCol=counts)]
            hashed.append(counts)
    stages += [VectorAssembler(inputCols=hashed, outputCol="_features"),
               LogisticRegression(featuresCol="_features", regParam=REGULARISATION, maxIter=ROUNDS, probabilityCol="_probability",
                                  rawPredictionCol="_raw", predictionCol="_predicted")]
    return Pipeline(stages=stages).fit(_characters(labelled, *url_parts(F.col("url"))))


def _characters(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    """Host and path as single characters between end marks; the path without numbers, which tell nothing."""
    letters = {"_host": host, "_path": F.regexp_replace(path, "[0-9]+", "0")}
    return urls.withColumns({k: F.split(F.concat(F.lit("^"), v, F.lit("$")), "") for k, v in letters.items()})


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(u, 1.0) for u in BLOCKED_URLS.split()] + [(u, 0.0) for u in ALLOWED_URLS.split()]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def filter_urls(pages: DataFrame, classifier: PipelineModel, rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``block_score`` and ``verdict``.

    Without a fitting rule, the verdict is block if the classifier's score is
    over one half.  URLs without a host are judged like any other.  Columns of
    the added names are replaced.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.struct(*pages.columns).alias("_page"), host.alias("_h"), path.alias("_p"))
    judged = classifier.transform(_characters(rows, F.col("_h"), F.col("_p")))
    judged = judged.select("_page", "_h", "_p", matching_rule(F.col("_h"), F.col("_p"), rules).alias("_rule"),
                           vector_to_array("_probability")[1].alias("_score"))
    kept = [F.col("_page")[c].alias(c) for c in without(pages, "host", "path", "rule", "block_score", "verdict").columns]
    by_score = F.when(F.col("_score") > 0.5, "block").otherwise("allow")
    return judged.select(*kept, F.col("_h").alias("host"), F.col("_p").alias("path"), F.col("_rule.rule").alias("rule"),
                         F.col("_score").alias("block_score"), F.coalesce("_rule.verdict", by_score).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = filter_urls(read_columns(spark, data_dir, "pages", "page_id", "url"), train_url_classifier(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")
