"""URL verdicts: explicit rules first, then a classifier over segmented host names.

Names such as ``cheappills`` are split into words by Viterbi search under a unigram
model, and a multinomial naive Bayes model scores the words of host and path. Both are
trained on all hosts at hand: one that contains one of a few plainly unwanted words
counts as an example to block, all others as examples to allow, so words that
keep such company are learned as well. Word counts and weights stay in tables that are
joined to the URLs' words, so no word is left out at any input size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.llm.common import bound, stored

# Words that mark a host as unwanted by themselves.
UNWANTED = (
    "adult", "ads", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "phishing", "pills",
    "poker", "porn", "sex", "spam", "viagra", "warez", "xxx",
)
# Everyday words of host names, so that they are recognised inside longer names.
EVERYDAY = (
    "art", "best", "big", "blog", "book", "books", "business", "buy", "car", "cheap", "city", "click", "club", "cloud",
    "code", "data", "deals", "digital", "direct", "family", "farm", "fast", "film", "food", "forum", "free", "fun",
    "game", "games", "garden", "gift", "global", "green", "group", "health", "help", "history", "home", "house", "info",
    "job", "kids", "lab", "learn", "library", "life", "link", "live", "local", "love", "mail", "map", "market", "media",
    "money", "movie", "music", "net", "new", "news", "online", "open", "paper", "park", "people", "photo", "play",
    "press", "prize", "pro", "project", "radio", "real", "review", "school", "science", "search", "shop", "site",
    "smart", "social", "sport", "star", "store", "story", "street", "studio", "super", "team", "tech", "test", "time",
    "top", "track", "travel", "video", "village", "water", "web", "wiki", "win", "work", "world",
)
# Everyday words with an unwanted one inside.
HARMLESS = (
    "adulthood", "alphabets", "downloads", "essex", "heads", "leads", "middlesex", "pokerface", "reads", "roads", "sexton",
    "sussex", "threads", "uploads",
)
# Host parts that name a kind of server or domain, not its content.
PLAIN_PARTS = ("www", "m", "com", "org", "net", "example", "html", "htm", "php")
LONGEST_WORD = 24
# Each listed word counts as seen in so many host names.
LISTED_COUNT = 50
PRIOR = math.log(0.1 / 0.9)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty for NULL or without ``://``."""
    parts = [F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL where none does.

    A rule is ``(verdict, host/path)`` and fits its host and all subdomains where the
    URL's path starts with the rule's.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(action)).otherwise(verdict)
    return found, verdict


def segment(name: str, word_cost: dict[str, float], unknown_cost: float) -> list[str]:
    """The likeliest split of a name into words; unknown stretches stay whole and cost by their length."""
    size, longest = len(name), LONGEST_WORD
    best, cut = [0.0] + [math.inf] * size, [0] * (size + 1)
    for end in range(1, size + 1):
        for start in range(max(0, end - longest), end):
            word = name[start:end]
            cost = best[start] + word_cost.get(word, unknown_cost * (1 + len(word)))
            if cost < best[end]:
                best[end], cut[end] = cost, start
    words, end = [], size
    while end > 0:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def names_in(text: Column) -> Column:
    """The different runs of letters in a host or path, in small letters, without PLAIN_PARTS."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)
    return F.array_sort(F.array_except(found, F.array(*[F.lit(part) for part in PLAIN_PARTS])))


def _stretches(name: Column) -> Column:
    """The different parts of a name that may be words: 3 to LONGEST_WORD letters."""
    def of(size: Column) -> Column:
        starts = F.sequence(F.lit(1), size - 2)
        return F.array_distinct(F.flatten(F.transform(starts, lambda start: F.transform(
            F.sequence(F.lit(3), F.least(F.lit(LONGEST_WORD), size - start + 1)), lambda n: F.substring(name, start, n)
        ))))

    return F.when(F.length(name) >= 3, bound(F.length(name), of))


def split_names(names: DataFrame, hosts: DataFrame) -> DataFrame:
    """``name, words`` for each different ``name``, split by how often words are names in ``hosts`` (``host_names``).

    A name that known words do not fill stays whole: a word found inside an unknown name
    may be there by chance.
    """
    listed = {word: LISTED_COUNT for word in (*UNWANTED, *EVERYDAY, *HARMLESS)}
    telling = [F.contains("word", F.lit(u)) for u in UNWANTED if len(u) >= 4]
    counts = stored(
        hosts.select(F.explode("host_names").alias("word")).where((F.length("word") >= 3) & ~F.greatest(*telling))
        .groupBy("word").count(), "url-names",
    )
    total = sum(listed.values()) + (counts.agg(F.sum("count")).first()[0] or 0)
    names = names.distinct()
    known = names.select("name", F.explode(_stretches(F.col("name"))).alias("word")).join(counts, "word").groupBy(
        "name"
    ).agg(F.collect_list("word").alias("known"), F.collect_list("count").alias("counts"))

    def split(frames):
        unknown = math.log(total) / 3
        base = {word: -math.log(count / total) for word, count in listed.items()}
        for frame in frames:
            words = []
            for name, own, seen in zip(frame["name"], frame["known"], frame["counts"]):
                costs = base
                if own is not None:
                    costs = base | {w: -math.log((listed.get(w, 0) + int(n)) / total) for w, n in zip(own, seen)}
                parts = segment(name, costs, unknown)
                words.append(parts if all(part in costs for part in parts) else [name])
            yield pd.DataFrame({"name": frame["name"], "words": words})

    return stored(names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>"), "url-words")


def _words_of(urls: DataFrame, key: str, segments: DataFrame) -> DataFrame:
    """``key, word, listed`` for the different words of each key; ``listed`` if the host has it and it is unwanted."""
    names = urls.select(key, F.explode("host_names").alias("name"), F.lit(True).alias("in_host")).unionByName(
        urls.select(key, F.explode("path_names").alias("name"), F.lit(False).alias("in_host"))
    ).distinct()
    return names.join(segments, "name").select(key, "in_host", F.explode("words").alias("word")).groupBy(key, "word").agg(
        F.max(F.col("in_host") & F.col("word").isin(*UNWANTED)).alias("listed")
    )


def word_weights(words: DataFrame) -> DataFrame:
    """``word, weight``: log odds towards blocking, from the number of hosts with the word (``host, word, listed``).

    Both classes' rates are steadied by as many further words as there are different
    ones, dealt as in all hosts, so that a word seen once says little either way.
    """
    verdicts = words.groupBy("host").agg(F.max("listed").alias("blocked"))
    counts = stored(words.join(verdicts, "host").groupBy("word").agg(
        F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")
    ), "url-word-counts")
    bad, good, different = (n or 0 for n in counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    usual = (F.col("bad") + F.col("good")) * F.lit(different / max(bad + good, 1))
    rates = [(F.col(own) + usual) / F.lit(float(max(total + different, 1))) for own, total in (("bad", bad), ("good", good))]
    return counts.select("word", (F.log(rates[0]) - F.log(rates[1])).alias("weight"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is the longest fitting rule's, else the classifier's; ``score`` is its
    probability that the URL is unwanted, at least 0.9 if an unwanted word is in the host.
    NULL and malformed URLs have an empty host and path and are allowed. Other columns are
    ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns(
        {"host_names": names_in(F.col("host")), "path_names": names_in(F.col("path"))}
    )
    # URLs with the same names have the same score.
    hosts = stored(urls.select("host", "host_names", "path_names").distinct(), "url-hosts")
    kinds = stored(hosts.select("host_names", "path_names").distinct().withColumn(
        "kind", F.monotonically_increasing_id()
    ), "url-kinds")
    names = kinds.select(F.explode(F.concat("host_names", "path_names")).alias("name"))
    segments = split_names(names, hosts.select("host", "host_names").distinct())
    weights = word_weights(stored(_words_of(hosts, "host", segments), "url-host-words"))
    odds = _words_of(kinds, "kind", segments).join(weights, "word").groupBy("kind").agg(
        (F.sum("weight") + PRIOR).alias("odds"), F.max("listed").alias("listed")
    )
    scores = kinds.join(odds, "kind").select(
        "host_names", "path_names", F.when(F.col("listed"), F.greatest("odds", F.lit(-PRIOR))).otherwise(F.col("odds")).alias("odds")
    )
    scored = urls.join(stored(scores, "url-scores"), ["host_names", "path_names"], "left").withColumn(
        "score", 1 / (1 + F.exp(-F.coalesce("odds", F.lit(PRIOR))))
    )
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "score")
