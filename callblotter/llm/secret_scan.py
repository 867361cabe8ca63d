"""Finding credentials, and telling copied examples from live ones by who holds them. Built-in functions only.

A value that many owners have comes from a tutorial or a template. One that a single owner has, and that looks
random, is probably real. So every candidate is hashed, and each hash is counted by distinct repositories and
owners over the whole corpus. Only hashes and positions leave the scan, never a secret or a text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from callblotter.llm.frames import short_digest, clean_text
from callblotter.operators.joins import join_group_summary
from callblotter.plans.evaluation import with_columns_once
from callblotter.plans.workspace import checkpoint

EXAMPLE_OWNERS = 3


class Detector(NamedTuple):
    """A pattern, the group of it that is the secret, and a pattern that this value must contain to count."""

    kind: str
    pattern: str
    group: int = 0
    check: str = ""


# Matches of these are reported whoever holds them.
HIGH_CONFIDENCE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        check=".{6}",
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)

# Any long string of mixed case and digits. That says little by itself, so only live-looking ones are reported.
OPAQUE_DETECTOR = Detector(
    "opaque", "[A-Za-z0-9+_-]{24,}", 0, "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
)

_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|password|secret|your|x{4}|123456|^(.)\1*+$"


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """For each row its `doc_id` and its `findings`, in the order of the text.

    A finding has `start` and `end` in code points, `kind`, `value_hash`, `n_repositories`, `n_owners` and a
    `verdict`: `example` if at least `example_owners` owners have the value, else `placeholder` if it reads like
    one, else `shared` if more than one has it, else `live`.

    A null or empty text has no findings, and a text of any length is read whole. A null repository or owner is
    not counted. Repeated rows each get a row but add nothing to the counts; rows that share only their id, or
    have none, are judged apart. Findings at one place are ordered by end and kind. Other columns are ignored,
    and no rows give no rows.
    """
    named = docs.select("doc_id", clean_text(), repository, owner).toDF(
        "doc_id", "text", "repository", "owner"
    )
    scanned = checkpoint(_scan(named))
    matches = scanned.filter(size("matches") > 0).select(
        "digest", "repository", "owner", inline("matches")
    )

    holders = (
        matches.filter("is_valid")
        .select("value_hash", "repository", "owner")
        .distinct()
    )
    spread = holders.groupBy("value_hash").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(col("is_placeholder"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    judged = join_group_summary(
        _locate_matches(matches.drop("repository", "owner").distinct()),
        spread,
        ["value_hash"],
    )
    reported = judged.withColumn("verdict", verdict).filter(
        (col("kind") != OPAQUE_DETECTOR.kind) | (verdict == "live")
    )

    value_hash = lower(F.hex("value_hash")).alias("value_hash")
    finding = struct(
        "start", "end", "kind", value_hash, "n_repositories", "n_owners", "verdict"
    )
    per_text = reported.groupBy("digest").agg(
        array_sort(collect_list(finding)).alias("findings")
    )
    with_findings = join_group_summary(
        scanned.select("doc_id", "digest"), per_text, ["digest"], "left"
    )
    return with_findings.select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Replace `text` by its `digest` and its `matches`. A match knows the `gap` to the one of its kind before it."""
    detectors = (*HIGH_CONFIDENCE_DETECTORS, OPAQUE_DETECTOR)
    text = col("text")
    found = {
        each.kind: regexp_extract_all(text, lit(each.pattern), 0) for each in detectors
    }
    gaps = {
        f"{each.kind}_gaps": when(size(each.kind) > 0, split(text, each.pattern))
        for each in detectors
    }

    def described(detector: Detector) -> Column:
        def describe(match: Column, number: Column) -> Column:
            value = regexp_extract(match, detector.pattern, detector.group)
            return struct(
                lit(detector.kind).alias("kind"),
                number.alias("number"),
                length(col(f"{detector.kind}_gaps")[number]).alias("gap"),
                length(match).alias("length"),
                short_digest(value).alias("value_hash"),
                value.rlike(detector.check).alias("is_valid"),
                value.rlike(_PLACEHOLDER).alias("is_placeholder"),
            )

        return transform(detector.kind, describe)

    return with_columns_once(with_columns_once(docs, **found), **gaps).select(
        "doc_id",
        "repository",
        "owner",
        short_digest(text).alias("digest"),
        concat(*map(described, detectors)).alias("matches"),
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """The valid matches with `start` and `end`, less the opaque strings that overlap a certain match."""
    so_far = Window.partitionBy("digest", "kind").orderBy("number")
    by_text = matches.repartition("digest")
    ended = by_text.withColumn(
        "end", F.sum(col("gap") + col("length")).over(so_far).cast("int")
    )
    valid = ended.withColumn("start", col("end") - col("length")).filter("is_valid")

    is_certain = col("kind") != OPAQUE_DETECTOR.kind
    in_text = Window.partitionBy("digest")
    reach_before = F.max(when(is_certain, col("end"))).over(in_text.orderBy("start"))
    next_start = F.min(when(is_certain, col("start"))).over(
        in_text.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (reach_before > col("start")) | (next_start < col("end")), lit(False)
    )
    return valid.withColumn("stays", is_certain | ~overlaps).filter("stays")
