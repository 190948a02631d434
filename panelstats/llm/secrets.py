"""Secret scans over a ledger of text blobs.

Every version of a text is addressed by the hash of its content. The ledger lists
which blob was scanned under which version of which rule, with the spans found. A scan
looks only at pairs the ledger doesn't have, then joins the findings of old and new
pairs back to every path that holds the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.session import materialize
from panelstats.sources.tables import read_table

LEDGER_SCHEMA = "blob binary, kind string, version int, spans array<struct<start:bigint,stop:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has at least ``least`` characters.

    ``hint`` is a cheaper pattern that every text with a match contains.
    """

    kind: str
    version: int
    pattern: str
    hint: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1,
         r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"""(?i:passw|secret|token|api_?key)[a-zA-Z]*["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", r"AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, r"[0-9a-f]{16,}", r"[0-9a-f]{16}"),
)


def _pieces(rule: Rule, text: Column) -> Column:
    """Per match, the length of the text before it, its own length and whether it counts."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    row = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part")), lambda x: F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), x["gap"].alias("gap"),
        F.length(x["whole"]).alias("length"), (F.length(x["part"]) >= rule.least).alias("counts")))
    none = F.array().cast("array<struct<kind:string,version:int,gap:int,length:int,counts:boolean>>")
    return F.when(text.rlike(rule.hint), row).otherwise(none)


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows of ``blobs`` (``blob``, ``text``, ``todo`` kinds); empty spans where nothing is found.

    Spans are code points, end exclusive: the matches of one kind and the text between
    them follow each other, so their running lengths are the positions.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<kind:string,version:int,gap:int,length:int,counts:boolean>>")
    pieces = [F.when(F.array_contains("todo", r.kind), _pieces(r, text)).otherwise(none) for r in rules]
    # A blob that comes more than once gives the same pieces each time.
    found = blobs.select("blob", F.posexplode(F.concat(*pieces)).alias("at", "m")).select("blob", "at", "m.*").distinct()
    order = Window.partitionBy("blob", "kind").orderBy("at")
    stop = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(order)
    return (found.withColumn("stop", stop).where("counts")
            .groupBy("blob", "kind", "version")
            .agg(F.sort_array(F.collect_list(F.struct((F.col("stop") - F.col("length")).alias("start"), "stop")))
                 .alias("spans")))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES,
                  path_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Findings of every path, and the ledger rows this scan adds.

    Findings have one row per input row: the path, its ``blob`` address and ``found``,
    an array of (start, order, kind, stop) in text order, empty for a clean text. Null
    texts count as empty. Append the second result to the ledger (``LEDGER_SCHEMA``)
    that is passed next time; it also lists clean blobs, so they aren't scanned again.
    A rule is scanned anew once its version changes. Repeated paths keep all their rows.
    """
    text = F.coalesce(versions[text_col], F.lit(""))
    rows = materialize(versions.select(versions[path_col].alias("_path"),
                                       F.unhex(F.sha2(text, 256)).alias("blob")), "secret-blobs")
    blobs = rows.groupBy("blob").agg(F.min(F.struct("_path")).alias("_one"))
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is None:
        ledger = versions.sparkSession.createDataFrame([], LEDGER_SCHEMA)
        unseen = blobs.withColumn("todo", F.transform(wanted, lambda r: r["kind"]))
    else:
        unseen = (blobs.withColumn("r", F.explode(wanted)).select("blob", "_one", "r.*")
                  .join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
                  .groupBy("blob").agg(F.min("_one").alias("_one"), F.collect_set("kind").alias("todo")))
    # One path stands for its blob; a repeated path may hold other texts, so the address is compared too.
    unseen = materialize(unseen.select(F.col("_one._path").alias("_path"), F.col("blob").alias("_blob"), "todo"),
                         "secret-unseen")
    sources = versions.select(versions[path_col].alias("_p"), text.alias("text"))
    texts = (sources.join(unseen, F.col("_p").eqNullSafe(F.col("_path")))
             .where(F.unhex(F.sha2("text", 256)) == F.col("_blob"))
             .select(F.col("_blob").alias("blob"), "text", "todo"))
    hits = materialize(scan_blobs(texts, rules).dropDuplicates(["blob", "kind", "version"]), "secret-hits")

    pairs = unseen.select(F.col("_blob").alias("blob"), F.explode("todo").alias("kind"))
    version = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    new = (pairs.withColumn("version", version[F.col("kind")]).join(hits, ["blob", "kind", "version"], "left")
           .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,stop:bigint>>"))))

    current = reduce(lambda a, b: a | b, [(F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules])
    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    known = ledger.where(current).select(hits.columns).unionByName(hits).select("blob", "kind", F.explode("spans").alias("s"))
    found = known.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        F.col("s.start").alias("start"), rank[F.col("kind")].alias("order"), "kind",
        F.col("s.stop").alias("stop")))).alias("found"))
    empty = F.array().cast("array<struct<start:bigint,order:int,kind:string,stop:bigint>>")
    findings = rows.join(found, "blob", "left").select(
        F.col("_path").alias(path_col), "blob", F.coalesce("found", empty).alias("found"))
    return findings, new.select("blob", "kind", "version", "spans")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and the spans as text."""
    findings, _ = scan_versions(read_table(spark, folder, "documents"))
    spans = F.array_join(F.transform("found", lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, r.kind)) for r in RULES]
    return findings.select("doc_id", *[n.alias(f"n_{r.kind}") for n, r in zip(counts, RULES, strict=True)],
                           F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
