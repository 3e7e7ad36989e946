"""Credentials in texts, told apart from copied examples by who else has them.

Patterns find candidate credentials with their places. Their values are hashed and counted over the whole
corpus by distinct repositories and owners: a value that one owner alone has looks live, one that
many owners share is an example that was copied around. Opaque random-looking strings are too common
to report by pattern alone, so they count as credentials only if the corpus shows them to be one owner's own. All
work is done by Spark expressions, and counts fold on every task before they are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import shared_dir
from logweave.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """A pattern; ``value`` is the group that holds the credential, ``least`` its shortest length."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1
    also: tuple[str, ...] = ()


#: In the order in which spans with one start are listed.
BASE_KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # Shorter matches can be left out within these two patterns: a run has no second start that is longer.
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", also=("[0-9]", "[A-Z]", "[a-z]"))
LIVE_REPOSITORIES = 5

# Appending copies an array, so starts are gathered in groups of 256 and the groups are joined at the end.
_STARTS = """
case when size({m}) = 0 then cast(array() as array<int>) else
transform(array(split({text}, '{pattern}')), parts -> aggregate(sequence(0, (size({m}) - 1) div 256),
  named_struct('at', 0, 'out', cast(array() as array<array<int>>)),
  (t, g) -> aggregate(sequence(int(g * 256), int(least(g * 256 + 255, size({m}) - 1))),
    named_struct('at', t.at, 'out', cast(array() as array<int>)),
    (u, i) -> named_struct('at', u.at + length(parts[i]) + length({m}[i]),
                           'out', array_append(u.out, u.at + length(parts[i]))),
    u -> named_struct('at', u.at, 'out', array_append(t.out, u.out))),
  t -> flatten(t.out)))[0] end
"""


def _candidates(kind: Kind, number: int) -> Column:
    """Matches of a kind as structs (start, number, stop, kind, value), from ``_m<number>``."""
    pattern = kind.pattern.replace("\\", "\\\\").replace("'", "\\'")
    starts = F.expr(_STARTS.format(m=f"_m{number}", text="_text", pattern=pattern))

    def candidate(match: Column, start: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value) if kind.value else match
        return F.struct(start.alias("start"), F.lit(number).alias("number"), (start + F.length(match)).alias("stop"),
                        F.lit(kind.name).alias("kind"), value.alias("value"))

    def passes(c: Column) -> Column:
        out = F.length(c.value) >= kind.least
        for part in kind.also:
            out = out & c.value.rlike(part)
        return out

    return F.filter(F.zip_with(F.col(f"_m{number}"), starts, candidate), passes)


def _listed(spans: Column) -> Column:
    """``kind:start:stop`` of spans by start, then kind as listed."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda c: F.concat_ws(
        ":", c.kind, c.start.cast("string"), c.stop.cast("string"))))


def find_secrets(documents: DataFrame, repository: Column, owner: Column, content: Column | None = None) -> DataFrame:
    """Credentials of every text: (doc_id, n_<kind> of the base kinds, base_spans, spans, n_live, n_copied).

    ``documents`` has a unique doc_id and text. Places are code points, the end exclusive. Base kinds are always in ``spans``;
    opaque strings are if one owner alone has them, in at most ``LIVE_REPOSITORIES`` repositories.
    n_live and n_copied count the document's distinct spans on either side of these limits. A
    repository belongs to its owner; null counts as one owner or repository. A null or empty text has no span.

    Documents of equal ``content`` are mirrors and count as one, which any of their owners may have written.
    Without it every document counts.
    """
    content = F.col("doc_id") if content is None else content
    shared_dir(documents.sparkSession)
    kinds, about = (*BASE_KINDS, OPAQUE), ("doc_id", "repository", "owner", "content")
    rows = documents.select("doc_id", repository.alias("repository"), owner.alias("owner"), content.alias("content"),
                            F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumns({f"_m{i}": F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0))
                             for i, k in enumerate(kinds)})
    rows = rows.select(*about, *[_candidates(k, i).alias(k.name) for i, k in enumerate(kinds)])
    hashed = lambda c: F.struct(c.start.alias("start"), c.number.alias("number"), c.stop.alias("stop"),
                                c.kind.alias("kind"), F.sha2(c.value, 256).alias("value"))
    rows = rows.select(*about, *[F.transform(k.name, hashed).alias(k.name) for k in kinds]).checkpoint()
    found = rows.select(*about, F.inline(F.concat(*[F.col(k.name) for k in kinds])))
    contents = (found.groupBy("value", "content").agg(F.lit(1).alias("one"))
                .groupBy("value").agg(F.count("*").alias("contents")))
    # The owner with most of a value's contents is its only one if that is all of them.
    most = (found.groupBy("value", "owner", "content").agg(F.min("repository").alias("repository"))
            .groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
            .groupBy("value", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
            .groupBy("value").agg(F.min(F.struct((-F.col("n")).alias("less"), "repositories")).alias("most")))
    shared = (most.join(contents, "value")
              .select(F.concat("value", F.lit("")).alias("value"),
                      ((F.col("most.less") == -F.col("contents")) & (F.col("most.repositories") <= LIVE_REPOSITORIES)).alias("live")))
    span = F.struct("start", "number", "stop", "kind")
    judged = (found.join(shared, "value").groupBy("doc_id")
              .agg(F.collect_set(F.when(F.col("live") | (F.col("kind") != OPAQUE.name), span)).alias("spans"),
                   F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied")))
    base = F.concat(*[F.col(k.name) for k in BASE_KINDS])
    return (rows.join(judged, "doc_id", "left")
            .select("doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
                    _listed(base).alias("base_spans"),
                    F.when(F.col("spans").isNull(), "").otherwise(_listed(F.col("spans"))).alias("spans"),
                    *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_live", "n_copied")]))


def secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document. Documents come without repositories, so each stands for its
    own, owned by its source; exact copies of a text are mirrors."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), F.col("doc_id"), F.col("source"), F.sha2("text", 256))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "n_live", "n_copied")
