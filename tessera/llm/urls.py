"""Filter web addresses by rules and, where no rule fits, by the words in them.

*Words of a host.*  Host names run words together.  A unigram model splits them: among all ways to cut a name, the
Viterbi path takes the one whose words are most probable.  The model's words come from the text of all
pages.  Words that make up less than RAREST of all are left to the penalty for unknown words, which bounds the model by 1 / RAREST entries however many pages there are.  Blocked words are always known.

*Verdict.*  Hosts with a word of BLOCK_WORDS (adverts, gambling, adult and spam sites) are the labelled examples.  Multinomial
naive Bayes counts the tokens of all addresses on both sides, in a hashed table of fixed size, and so learns
which other words such addresses use.  An address is blocked if its host and path tokens speak for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path, table_path, write_state

#: Verdict, host and path.  A rule fits its host and all subdomains where the path starts with the rule's.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words that name unwanted sites.
BLOCK_WORDS = frozenset("""
    ad ads adult advert adverts affiliate banner bet bets betting bingo casino clickbait cialis escort gambling hentai jackpot loans
    lottery malware payday phishing pills poker popup porn pharmacy roulette sex slots spam torrent tracker track viagra warez xxx
""".split())
RAREST = 1e-6
LONGEST_WORD = 24
SLOTS = 1 << 18
SMOOTHING = 0.1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for addresses that are null or have no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """rule and verdict of the longest rule that fits; null if none does.  Of equally long ones the first counts."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: -len(r[1] + r[2]))[::-1]:
        fits = ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(of_path))
        found = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_shares(pages: DataFrame) -> DataFrame:
    """word and share for the words of page texts that make up at least RAREST of all."""
    tags = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;"
    text = F.translate(F.regexp_replace("html", tags, " "), UPPER, LOWER)
    counts = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"[^\x00-`{-\x7F]+"), F.lit(0))).alias("word")).where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    path = scratch_path(pages.sparkSession, "url_words")
    write_state(counts, path)
    counts = pages.sparkSession.read.parquet(path)
    total = counts.agg(F.sum("count")).first()[0] or 1
    return counts.where(F.col("count") >= total * RAREST).select("word", (F.col("count") / total).alias("share"))


def segment(name: str, cost: dict[str, float]) -> list[str]:
    """The cheapest way to cut ``name`` into words; ``cost`` has minus the log probability of known words."""
    # An unknown word costs more than any known one, and more for every letter.
    unknown = max(cost.values(), default=0.0) + log(10)
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        ways = ((best[at] + cost.get(name[at:end], unknown + (end - at) * log(10)), at) for at in range(max(0, end - LONGEST_WORD), end))
        total, at = min(ways)
        best.append(total)
        start.append(at)
    words, end = [], len(name)
    while end:
        words.append(name[start[end]:end])
        end = start[end]
    return words[::-1]


def _tokenizer(cost: dict[str, float]) -> Callable[[str, str], tuple[list[str], list[str]]]:
    """A function that gives the words of a host and of a path."""
    @lru_cache(1 << 16)
    def of_host(host: str) -> list[str]:
        return [word for name in re.findall(r"[^\W\d_]+", host) for word in segment(name, cost)]

    return lambda host, path: (of_host(host), re.findall(r"[^\W\d_]+", path.lower()))


def _slot(side: str, word: str) -> int:
    return crc32(f"{side}{word}".encode()) % SLOTS


def _slots(words: tuple[list[str], list[str]]) -> list[int]:
    return [_slot("/", w) for w in words[1]] + [_slot(".", w) for w in words[0]]


def learn_tokens(parts: DataFrame, cost: Broadcast, block_words: frozenset[str]) -> tuple[np.ndarray, float]:
    """What each hashed token adds to the log odds of blocking, and the log odds before any token."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, totals = _tokenizer(cost.value), np.zeros((2, SLOTS + 1), np.int64)  # the last slot counts addresses
        for batch in batches:
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                words = tokens(host, path)
                np.add.at(totals[int(not block_words.isdisjoint(words[0]))], [*_slots(words), SLOTS], 1)
        side, slot = np.nonzero(totals)
        yield pa.record_batch({"side": pa.array(side), "slot": pa.array(slot), "n": pa.array(totals[side, slot])})

    counts = parts.mapInArrow(count, "side long, slot long, n long").groupBy("side", "slot").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((2, SLOTS + 1))
    totals[counts["side"].to_numpy(int), counts["slot"].to_numpy(int)] = counts["n"]
    words, addresses = totals[:, :-1], totals[:, -1]
    smoothing = SMOOTHING * max(1, (words.sum(axis=0) > 0).sum())
    chance = np.log(words + SMOOTHING) - np.log(words.sum(axis=1, keepdims=True) + smoothing)
    # Without labelled examples nothing speaks for blocking.
    before = log(addresses[1] / max(1, addresses[0])) if addresses[1] and addresses[0] else -np.inf if not addresses[1] else np.inf
    return chance[1] - chance[0], before


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, block_words: frozenset[str] = BLOCK_WORDS) -> DataFrame:
    """page_id, host, path, rule, verdict and score for each row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  ``rule`` is null where no rule fits; then ``verdict`` is ``block`` if
    ``score``, the log odds of blocking, is above 0, else ``allow``.  An address without words is allowed
    unless a rule fits.  Null pages and addresses are empty; repeated rows are judged alike.
    """
    spark = pages.sparkSession
    cost = dict.fromkeys(block_words, -log(RAREST)) | {r["word"]: -log(r["share"]) for r in word_shares(pages).toLocalIterator()}
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    shared = spark.sparkContext.broadcast(cost)
    weights, before = learn_tokens(parts, shared, block_words)
    model = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tokens = _tokenizer(shared.value)
        for hosts, paths in batches:
            found = (_slots(tokens(*address)) for address in zip(hosts, paths))
            yield pd.Series([before + model.value[slots].sum() if slots else -np.inf for slots in found], dtype=float)

    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("score", score("host", "path"))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to block or allow by their address."""
    return judge_addresses(spark.read.parquet(table_path(tables_dir, "pages")))
