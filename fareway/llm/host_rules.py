"""Quality rules for documents, with a verdict for whole hosts.

Each document is measured and judged by two base rules. Their failures are added up by host, and each
host's failure rate is shrunk toward the rate of all hosts by a beta prior fitted to the hosts
themselves, so a host with few documents isn't condemned by one of them. The documents of a host
whose shrunk rate is too high fail with it. Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.session import work_path

SPACE = r"[ \t\n\x0B\f\r]"
SYMBOLS = r"[#*$%&|<>]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    inner = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACE}+|{SPACE}+$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"{SPACE}+"))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the list."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.struct(F.xxhash64(*(words[i + k] for k in range(size))).alias("window"), i.alias("at")),
    )

    def covered(found: Column) -> Column:
        by_window = F.sort_array(found)
        repeated = bind(by_window, lambda s: F.filter(
            s, lambda x, i: (F.get(s, i - 1)["window"] == x["window"]).eqNullSafe(True) | (F.get(s, i + 1)["window"] == x["window"]).eqNullSafe(True)))
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("words"))
        step = lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(size), at - done["last"])).alias("words"))
        return F.aggregate(places, start, step)["words"]

    all_differ = lambda found: F.size(F.array_distinct(F.transform(found, lambda x: x["window"]))) == F.size(found)
    return F.when(F.size(words) < size, 0).otherwise(bind(windows, lambda found: F.when(all_differ(found), 0).otherwise(covered(found))))


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text.

    A null text measures 0 everywhere. Duplicate lines are those with a word that equal an earlier
    line; a word is counted as repeated once, however many repeated windows hold it.
    """
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n", -1), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return bind(text_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(full) - F.length(F.regexp_replace(full, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words"),
    ))


def host_rates(judged: DataFrame) -> DataFrame:
    """For each host, its documents, failures and shrunk failure rate.

    ``judged`` has a row per document (host, base_failed), or per such pair with their ``count``.

    The prior's mean is the failure rate of all documents; its weight follows from how much the
    rates of hosts differ beyond what chance explains (method of moments), between 1 and 1000
    documents. Documents without a host form a group of their own.
    """
    rows = F.col("count") if "count" in judged.columns else F.lit(1)
    hosts = judged.groupBy("host").agg(F.sum(rows).alias("documents"), F.sum(F.when(F.col("base_failed"), rows).otherwise(0)).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")).first()
    mean, spread, chance = (value or 0.0 for value in total)
    variance = mean * (1 - mean)
    between = max(spread - variance * chance, variance / 1001)
    weight = max(1.0, variance / between - 1) if between else 1000.0
    shrunk = (F.col("failures") + weight * mean) / (F.col("documents") + weight)
    return hosts.select("host", "documents", "failures", shrunk.alias("rate"))


def fails_by_itself(n_words: Column, n_repeat_words: Column, min_words: int, max_repeated_percent: int) -> Column:
    return (n_words < min_words) | (100 * n_repeat_words > max_repeated_percent * n_words)


def condemned_hosts(judged: DataFrame, max_host_rate: float, path: str) -> DataFrame:
    """Hosts whose shrunk failure rate is too high; stored, so that the planner knows the table's size."""
    bad = host_rates(judged).where(F.col("rate") > max_host_rate)
    bad.select(F.col("host").alias("bad_host"), F.col("rate").alias("host_rate")).write.parquet(path)
    return judged.sparkSession.read.parquet(path)


def judge_documents(documents: DataFrame, *, max_host_rate: float = 0.5, min_words: int = 50, max_repeated_percent: int = 50,
                    id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its id, host, measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document fails by itself with fewer than ``min_words`` words, or if more than
    ``max_repeated_percent`` of them lie in repeated windows; it also fails if its host's shrunk
    rate exceeds ``max_host_rate``. Other columns are ignored. Repeated rows count each; a null text
    has no words. Measures are stored once in the shared checkpoint folder and read for both uses.
    """
    measured = documents.select(F.col(id_column).alias("id"), F.col(host).alias("host"), measures(F.col(text)).alias("m")).select("id", "host", "m.*")
    failed = fails_by_itself(F.col("n_words"), F.col("n_repeat_words"), min_words, max_repeated_percent)
    path = work_path(documents.sparkSession, "host-rules")
    measured.withColumn("base_failed", failed).write.parquet(f"{path}/measures")
    judged = documents.sparkSession.read.parquet(f"{path}/measures")
    bad = condemned_hosts(judged, max_host_rate, f"{path}/hosts")
    joined = judged.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
    kept = ~F.col("base_failed") & F.col("host_rate").isNull()
    return joined.withColumn("kept", kept).drop("bad_host").withColumnRenamed("id", id_column)


def keep_good_documents(documents: DataFrame, *, max_host_rate: float = 0.5, min_words: int = 50, max_repeated_percent: int = 50,
                        text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, with all their columns.

    The rules run once to rate the hosts and again to filter, so that whole texts are never shuffled.
    """

    def failed(measured: Column) -> Column:
        return bind(measured, lambda m: fails_by_itself(m["n_words"], m["n_repeat_words"], min_words, max_repeated_percent))

    full = failed(measures(F.col(text)))
    judged = documents.select(F.col(host).alias("host"), full.alias("base_failed"))
    path = work_path(documents.sparkSession, "host-rules")
    judged.groupBy("host", "base_failed").count().write.parquet(f"{path}/counts")
    bad = condemned_hosts(documents.sparkSession.read.parquet(f"{path}/counts"), max_host_rate, f"{path}/hosts").select("bad_host")
    return documents.where(~full).join(bad, documents[host].eqNullSafe(bad["bad_host"]), "left_anti")
