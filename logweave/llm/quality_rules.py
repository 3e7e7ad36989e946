"""Quality filtering by learned decision lists over text statistics, in Spark expressions only.

Sequential covering learns an ordered list of rules from labelled documents. A rule grows by the threshold
that best separates the documents still in it, is pruned on labelled documents kept aside, and is
taken only if it is precise enough there; what it covers is set aside before the next one. All counts come from
grouped aggregates over the labelled rows, so the driver sees one number for each threshold. The
list ends as one conditional expression that names the rule a document broke.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import select_documents, texts_of, word_array
from logweave.session import shared_dir
from logweave.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"
THRESHOLDS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95
MIN_COVERED = 3

_REPEATED = """
case when size(array_distinct(_windows)) = size(_windows) then 0L else
transform(array(array_sort(transform(_windows, (h, i) -> named_struct('h', h, 'i', i)))), s ->
  transform(array(array_sort(transform(
      filter(s, (x, k) -> x.h = get(s, k - 1).h or x.h = get(s, k + 1).h), x -> x.i))), p ->
    aggregate(transform(p, (a, k) -> least(5, coalesce(get(p, k + 1) - a, 5))), 0L, (t, v) -> t + v))[0])[0] end
"""


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with statistics of each whole text in long columns:

    n_words (separated by ASCII white space), word_chars (code points in words), n_symbols (any of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    windows of five that occur twice or more), n_distinct_words, n_upper (letters A-Z), n_marks
    (``!`` and ``?``) and n_digits. A null text counts as empty: all zero.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _SPACE, "")) > 0)
    return (documents.withColumn("_words", word_array(F.col("text"))).withColumn("_lines", lines)
            .withColumn("_windows", F.expr(
                "case when size(_words) < 5 then cast(array() as array<bigint>) else transform(sequence(0, size(_words) - 5),"
                " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2], _words[i + 3], _words[i + 4])) end"))
            .withColumns({k: v.cast("long") for k, v in {
                "n_words": F.size("_words"),
                "word_chars": F.length(F.translate(text, _SPACE, "")),
                "n_symbols": _removed(text, SYMBOLS),
                "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
                "n_repeat_words": F.expr(_REPEATED),
                "n_distinct_words": F.size(F.array_distinct("_words")),
                "n_upper": _removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                "n_marks": _removed(text, "!?"),
                "n_digits": _removed(text, "0123456789"),
            }.items()}).drop("_words", "_lines", "_windows"))


def features() -> dict[str, Column]:
    """What rules may test: shares that do not depend on a text's length."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "word_length": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
        "marks_per_word": share("n_marks", "n_words"), "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"), "distinct_share": share("n_distinct_words", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    """Fixed limits that come before the learned rules."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float
    bin: int

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"

    def of_bins(self, position: int) -> Column:
        value = F.col("bins")[position]
        return value >= self.bin if self.above else value < self.bin


def _holds(rule: list[Condition], names: list[str]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.of_bins(names.index(c.feature))
    return out


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def learn_rules(labelled: DataFrame, min_precision: float = MIN_PRECISION) -> list[list[Condition]]:
    """Learn an ordered list of rules, each a conjunction of thresholds, for rows where ``bad`` is true.

    ``labelled`` has doc_id, the statistics of ``text_statistics`` and a boolean ``bad``; rows without a
    label are left out. Two thirds of the rows grow rules, the rest prunes them and must agree with
    ``min_precision``. Without labelled rows of both kinds the list is empty.
    """
    shared_dir(labelled.sparkSession)
    columns = features()
    names = list(columns)
    rows = labelled.filter("bad is not null").select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), *[v.alias(k) for k, v in columns.items()])
    steps = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    # Both kinds give thresholds, so that a rare kind still has fine ones.
    cuts = {name: set() for name in names}
    for row in rows.groupBy("bad").agg(*[F.percentile_approx(n, steps, 2000).alias(n) for n in names]).collect():
        for name in names:
            cuts[name] |= set(row[name] or [])
    cuts = {name: sorted(values) for name, values in cuts.items()}

    def bin_of(name: str) -> Column:
        return F.size(F.filter(F.lit(cuts[name] or [0.0]), lambda cut: F.col(name) >= cut))

    rest = rows.select("bad", "grow", F.array(*map(bin_of, names)).alias("bins")).groupBy("bad", "grow", "bins").agg(
        F.count("*").alias("n")).checkpoint()
    rules: list[list[Condition]] = []

    def count(df: DataFrame) -> tuple[int, int]:
        row = df.agg(F.sum(F.when(F.col("bad"), F.col("n"))), F.sum(F.when(~F.col("bad"), F.col("n")))).first()
        return row[0] or 0, row[1] or 0

    def grow(inside: DataFrame) -> list[Condition]:
        rule: list[Condition] = []
        p0, n0 = count(inside)
        while p0 and n0 and len(rule) < MAX_CONDITIONS:
            found = (inside.select("bad", "n", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin")
                     .agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("p"), F.sum("n").alias("all")).collect())
            best, top = None, 1e-9
            for k, name in enumerate(names):
                mine = {r.bin: (r.p, r["all"] - r.p) for r in found if r.feature == k}
                p = n = 0
                for at, threshold in reversed(list(enumerate(cuts[name], 1))):
                    p, n = p + mine.get(at, (0, 0))[0], n + mine.get(at, (0, 0))[1]
                    for above, a, b in ((True, p, n), (False, p0 - p, n0 - n)):
                        if (gain := _gain(a, b, p0, n0)) > top:
                            best, top = (Condition(name, above, threshold, at), a, b), gain
            if best is None:
                break
            condition, p0, n0 = best
            rule.append(condition)
            inside = inside.filter(_holds([condition], names))
        return rule

    while len(rules) < MAX_RULES:
        rule = grow(rest.filter("grow"))
        aside = rest.filter("not grow")
        tried = []
        for k in range(len(rule), 0, -1):
            p, n = count(aside.filter(_holds(rule[:k], names)))
            tried.append(((p - n) / max(1, p + n), -k, p, n))
        if not tried:
            break
        _, k, p, n = max(tried)
        if p < MIN_COVERED or p < min_precision * (p + n):
            break
        rules.append(rule[:-k])
        rest = rest.filter(~_holds(rules[-1], names))
    return rules


def broken_rule(rules: list[list[Condition]]) -> Column:
    """The first rule that a row of statistics breaks, as text; null for none."""
    columns, out = features(), F.lit(None).cast("string")
    for rule in reversed(rules):
        test = F.lit(True)
        for c in rule:
            test = test & (columns[c.feature] >= c.threshold if c.above else columns[c.feature] < c.threshold)
        out = F.when(test, " and ".join(map(str, rule))).otherwise(out)
    return out


def judge_quality(documents: DataFrame, labels: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """Statistics and verdict of every document: (doc_id, statistics, base_failed, broken_rule, kept).

    ``documents`` has doc_id and text, ``labels`` doc_id and quality, 0 for bad documents. A document is kept if it
    passes the fixed limits and breaks no learned rule. Null and empty texts fail. Repeated rows
    are judged alike; rows without a doc_id are left out. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    statistics = text_statistics(texts_of(documents)).drop("text").checkpoint()
    rules = learn_rules(_labelled(statistics, labels), min_precision)
    return (statistics.withColumn("base_failed", base_failed()).withColumn("broken_rule", broken_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull()))


def _labelled(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    # Only what the fixed limits let pass has something to learn from.
    return statistics.filter(~base_failed()).join(labels.select("doc_id", (F.col("quality") == 0).alias("bad")), "doc_id")


def keep_good_documents(documents: DataFrame, labels: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    return select_documents(documents, judge_quality(documents, labels, min_precision).filter("kept"))


def quality_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the learned quality verdict of every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rule")
