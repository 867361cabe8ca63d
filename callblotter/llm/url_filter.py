"""URL filtering with a small set of host rules and a blocklist of any size.

The blocklist is encoded as a blocked Bloom filter of bounded size, which is broadcast. All of a URL's bits fall
in one 512-bit block, so a single lookup rules out nearly every URL without a shuffle. Only candidate matches are
shuffled into an exact join on the canonical URL's hash, which removes false positives. A blocklist too large for
the filter raises the false positive rate but does not affect the verdicts.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from callblotter.llm.frames import short_digest
from callblotter.operators.joins import join_group_summary
from callblotter.plans.evaluation import with_columns_once
from callblotter.plans.workspace import checkpoint

BITS_PER_URL = 16
MAX_BLOCKS = 2**18

_WORDS_PER_BLOCK = 8
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = "^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid)(=|$)"


class UrlRule(NamedTuple):
    """An `allow` or `block` rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `is_listed` for each page.

    Both inputs need a `url` column. The longest matching rule applies, and `block` takes precedence on ties. If
    no rule matches, a URL is blocked when its canonical form is in the blocklist and allowed otherwise.

    A URL that is null or lacks `://` has an empty host and path and is allowed; in the blocklist it is ignored.
    URLs are never truncated. Duplicate pages are preserved, with or without an id, and duplicate blocklist entries
    have no effect. Other columns are ignored. An empty blocklist blocks nothing, and empty `pages` gives no rows.
    """
    entries = (
        _parse_urls(blocklist.select("url"))
        .filter(col("canonical_url").isNotNull())
        .select("digest")
    )
    entries = checkpoint(entries.distinct())
    n_blocks = min(
        max_blocks,
        1 + math.ceil(entries.count() * BITS_PER_URL / (64 * _WORDS_PER_BLOCK)),
    )
    probed = with_bloom_test(
        _parse_urls(pages.select("page_id", "url")),
        checkpoint(build_bloom_filter(entries, n_blocks)),
        n_blocks,
    )

    candidates = join_group_summary(
        probed.filter("may_be_listed"),
        entries.withColumn("is_listed", lit(True)),
        ["digest"],
        "left",
    )
    all_pages = candidates.unionByName(
        probed.filter("NOT may_be_listed"), allowMissingColumns=True
    )
    is_listed = col("is_listed").isNotNull()
    rule = _match_rule(rules)
    return all_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("is_listed"),
    )


def build_bloom_filter(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over `digest`, with one row of 64-bit `words` per non-empty `block`."""
    words = array(*(bit_or(mask) for mask in _bloom_bit_masks()))
    return entries.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(
        words.alias("words")
    )


def with_bloom_test(df: DataFrame, bloom_filter: DataFrame, n_blocks: int) -> DataFrame:
    """Add `may_be_listed`, which is true for every `digest` in the filter and for a few false positives."""
    with_block = df.withColumn("block", _bloom_block_index(n_blocks)).join(
        broadcast(bloom_filter), "block", "left"
    )
    bit_checks = [
        col("words")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(_bloom_bit_masks())
    ]
    may_be_listed = coalesce(
        reduce(Column.__and__, bit_checks, col("digest").isNotNull()), lit(False)
    )
    return with_block.withColumn("may_be_listed", may_be_listed).drop("block", "words")


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_blocks))


def _bloom_bit_masks() -> list[Column]:
    """Return a single-bit mask for each word of the block, each derived from six bits of a second hash."""
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64(digest, 1), {6 * word}) & 63))")
        for word in range(_WORDS_PER_BLOCK)
    ]


def _parse_urls(df: DataFrame) -> DataFrame:
    """Replace `url` with its `host`, `path`, `canonical_url` and the canonical URL's `digest`.

    Canonicalisation strips the scheme, user info, default port, `www.`, fragment, tracking parameters, and
    repeated or trailing slashes. The remaining query parameters are sorted.
    """
    url = coalesce(make_valid_utf8("url"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parsed = with_columns_once(
        df, host=translate(host, upper, upper.lower()), path=path, query=query
    )

    canonical_host = regexp_replace("host", r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    canonical_path = regexp_replace(regexp_replace("path", "/+", "/"), r"/\z", "")
    params = F.filter(
        split("query", "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    canonical_query = nullif(array_join(sort_array(params), "&"), lit(""))
    canonical_url = when(
        url.contains("://"),
        concat_ws("?", concat(canonical_host, canonical_path), canonical_query),
    )
    canonicalised = with_columns_once(parsed, canonical_url=canonical_url)
    return with_columns_once(canonicalised, digest=short_digest("canonical_url")).drop(
        "url", "query"
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block.")
    host, cases = concat(lit("."), "host"), []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    ):
        is_match = host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
        cases.append(
            when(is_match, struct(lit(rule.host + rule.path), lit(rule.verdict)))
        )
    return coalesce(*cases, lit(None)).cast("struct<name string, verdict string>")
