"""Quality rules for documents, with a verdict on the host they come from.

Counts are taken over whole texts with built-in expressions only, so they run
inside the JVM.  A host's share of failing documents is shrunk toward the
shares of all hosts by a beta prior fitted to them: a host with few documents
is judged by its peers, one with many by itself.  Documents from a bad host
have to meet stricter rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _field(rows: str, i: Column, name: str) -> Column:
    return F.get(F.col(rows), i).getField(name)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the counts of each text in a struct ``counts``.

    ``n_words`` (runs without white space), ``word_chars`` (characters in
    them), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in windows of eight that occur
    twice or more in the text).  A null text counts like an empty one.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    parts = docs.select(
        F.struct(*others).alias("row"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).alias("symbols"), lines.alias("lines"))
    words = F.col("words")
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
    counted = parts.select(
        "row", F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
                   F.array().cast("array<bigint>")).alias("windows"))
    # Texts without a repeated window, nearly all, end here. In others equal windows are sorted next to each other.
    windows = F.col("windows")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    ordered = counted.select("row", *counts, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("sorted"))
    same = lambda i, j: F.coalesce(_field("sorted", i, "hash") == _field("sorted", j, "hash"), F.lit(False))
    repeated = ordered.select("row", *counts, F.when(F.col("sorted").isNotNull(), F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("sorted") - 1),
                 lambda i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0))))),
        lambda i: _field("sorted", i, "at")))).alias("starts"))
    covered = F.when(F.col("starts").isNull(), F.lit(0).cast("long")).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.size("starts") - 1), F.lit(0).cast("long"),
        lambda total, i: total + F.least(F.lit(WINDOW), F.get("starts", i + 1) - F.get("starts", i))))
    return repeated.select("row.*", F.struct(*counts, covered.alias("n_repeat_words")).alias("counts"))


def base_failed(counts: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Whether a text is too short, or too many of its words repeat."""
    return (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])


def doubtful(counts: Column) -> Column:
    """Whether a text breaks a rule that alone doesn't reject it: symbols, repeated lines, odd word lengths."""
    n = counts["n_words"]
    return (counts["n_symbols"] > n) | (10 * counts["n_dup_lines"] > n) | (
        counts["word_chars"] < 2 * n) | (counts["word_chars"] > 20 * n)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution with the mean and variance of the hosts' ``failed / docs``.

    If the shares don't vary, or there are none, the prior weighs like 100
    documents.  Half a failure is added to the mean so that it is never 0 or 1.
    """
    rate = F.col("failed") / F.col("docs")
    n, mean, variance = hosts.agg(F.count(F.lit(1)), F.avg(rate), F.var_pop(rate)).first()
    mean = ((mean or 0.0) * n + 0.5) / (n + 1)
    weight = mean * (1 - mean) / variance - 1 if variance else 100.0
    weight = min(max(weight, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_host_rate: float = 0.3
) -> DataFrame:
    """Each document's id, ``counts``, ``base_failed``, ``host_rate`` and ``kept``.

    A document is rejected if it fails the base rules, or if it is doubtful and
    its host's shrunk failure rate is above ``max_host_rate``.  Documents
    without a host count as one host.  Empty and null texts fail.
    """
    measured = text_counts(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_col), text_col)
    measured = materialize(measured.select(
        "id", "host", "counts", base_failed(F.col("counts")).alias("base_failed"),
        doubtful(F.col("counts")).alias("doubtful")), "quality-counts")
    # Written so that Spark knows its size and, if it is too large to broadcast, can split a busy host in the join.
    hosts = materialize(measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("base_failed") | F.col("doubtful")).alias("failed")), "hosts")
    alpha, beta = beta_prior(hosts)
    rates = hosts.select(
        F.col("host").alias("_host"), ((F.col("failed") + alpha) / (F.col("docs") + alpha + beta)).alias("host_rate"))
    return measured.join(rates, F.col("host").eqNullSafe(F.col("_host"))).select(
        F.col("id").alias(id_col), "counts", "base_failed", "host_rate",
        (~F.col("base_failed") & ~(F.col("doubtful") & (F.col("host_rate") > max_host_rate))).alias("kept"))
