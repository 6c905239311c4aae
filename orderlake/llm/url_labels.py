"""A small table of URLs labelled by what their host names announce.

All names are made up for this table and stand under reserved domains. Every name comes with the same
domains and paths, so that only the name tells wanted and unwanted pages apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNWANTED = """
casino-royal best-casino casinoclub online-casino vegas-slots slots-online lucky-slots poker-room pokerstar-bonus bet-today
sports-betting live-bets bets-and-odds betting-tips jackpot-city free-spins big-jackpot win-cash roulette-win bingo-bonus
adult-videos adult-chat adultcams xxx-clips xxx-movies porn-tube free-porn pornhd sex-cams live-sex sexchat hot-escorts
nude-pics erotic-cams buy-pills pills-online cheap-viagra viagra-shop cheap-meds diet-pills cialis-store steroids-shop
spam-mailer spamhost bulk-spam link-farm linkfarm-seo click-farm ad-tracker ads-server adserver popup-ads track-clicks
pixel-track banner-ads payday-loans fast-loans cheap-loans get-rich-quick free-iphone free-gift-win prize-winner
crack-serials warez-zone free-keygen torrent-warez fake-watches cheap-replica replica-bags miracle-cure
""".split()

ORDINARY = """
city-library public-library school-news high-school university-press college-notes museum-guide art-museum garden-club
gardening-tips home-recipes recipes-daily bread-baking weather-report local-weather daily-news evening-news news-archive
history-society old-maps travel-guide train-times bus-routes hiking-trails mountain-club river-watch bird-watching
science-today physics-notes math-lessons chemistry-lab biology-class astronomy-club open-source code-notes linux-help
python-guide database-tips web-standards health-centre city-hospital dental-care pharmacy-guide nursing-school
music-lessons choir-practice jazz-club film-reviews theatre-group book-reviews poetry-corner short-stories writers-room
football-results chess-club tennis-court cycling-tours sailing-school fishing-lake family-farm dairy-farm farmers-market
tree-nursery flower-shop furniture-maker wood-craft bicycle-repair car-workshop house-plans architecture-review
town-council parliament-record law-review tax-advice consumer-rights job-centre housing-office fire-brigade
language-course dictionary-online grammar-help translation-forum parents-forum pet-care dog-training cat-shelter
adult-education free-software fair-trade cheap-flights track-and-field winter-sports tracking-parcels essex-county
better-reading alphabet-book pillow-shop address-book
""".split()

#: What stands before a name, what after it, and the path.
DOMAINS_AND_PATHS = [
    ("", ".example.com", "/en/12"), ("www.", ".example.net", "/de/345.html"), ("m.", ".example.org", "/fr/6789/"),
    ("blog.", ".example.com", "/es/907"), ("www.", ".example.org", "/"), ("", ".example.net", "/news/2024/first"),
]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host, path, blocked`` of the whole table."""
    names = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(int(n in UNWANTED)).alias("blocked")) for n in UNWANTED + ORDINARY]))
    places = F.explode(F.array(*[F.struct(*map(F.lit, place)).cast("struct<before:string,after:string,path:string>") for place in DOMAINS_AND_PATHS]))
    rows = spark.range(1).select(names.alias("n")).select("n", places.alias("p"))
    return rows.select(F.concat("p.before", "n.name", "p.after").alias("host"), "p.path", "n.blocked")
