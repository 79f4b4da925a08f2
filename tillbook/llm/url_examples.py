"""Synthetic labelled URLs, built from typical keywords, for users without a blocklist."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import create_small_df

# Keywords for gambling, adult, pharmacy, scam, piracy and advertising sites.
_BLOCKED_TOPICS = """
casino casinos bet bets betting poker slots jackpot roulette blackjack lottery gambling bingo
porn porno xxx sex nude escort escorts hentai webcams hookup adult
pills viagra cialis steroids meds payday loans giveaway prizes replica spam scam phishing malware
warez keygen crack cracked torrents ads adserver popunder banners affiliate clickbait tracker
""".split()
# Keywords for reference, news, education, community and general-interest sites, plus hard
# negatives that contain a blocked keyword as a substring.
_ALLOWED_TOPICS = """
news science history library museum university school research journal wiki docs manual guide
recipes garden travel weather music books poetry art health medicine law council archive
forum community software developer math physics nature energy sports film language theatre
essex sussex alphabet better diabetes roads downloads cracker adulthood timeslots caterpillar spills
""".split()
# Neutral words that appear in both classes.
_FILLER_WORDS = "free best cheap top online my the world hub now win daily".split()
_URL_TEMPLATES = [
    "https://www.{topic}-{filler}.com/",
    "http://{filler}-{topic}.example.net/en/index.html",
    "https://blog.{topic}.org/{filler}/",
    "https://m.{filler}.example.com/{topic}/1",
]


def generate_url_examples(spark: SparkSession) -> DataFrame:
    """Generate ``url`` rows with a ``blocked`` label; only the topic distinguishes the classes."""
    rows = [
        (template.format(topic=topic, filler=filler), topic in _BLOCKED_TOPICS)
        for topic in _BLOCKED_TOPICS + _ALLOWED_TOPICS
        for filler, template in zip(_FILLER_WORDS, itertools.cycle(_URL_TEMPLATES))
    ]
    return create_small_df(spark, rows, "url string, blocked boolean")
