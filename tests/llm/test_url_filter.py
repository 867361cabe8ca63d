import pytest
from pyspark.sql.functions import col, count_if

from callblotter.catalog import discover_jobs
from callblotter.cli import main
from callblotter.llm import jobs
from callblotter.llm.frames import short_digest
from callblotter.llm.url_filter import (
    MAX_BLOCKS,
    UrlRule,
    build_bloom_filter,
    classify_urls,
    with_bloom_test,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns
from tests.samples import make_df

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "net", "/es/"),
    UrlRule("block", "net", "/es/"),
]


def judge(spark, urls, block_list=(), **options):
    pages_df = make_df(spark, enumerate(urls), "page_id bigint, url string")
    return classify_urls(
        pages_df,
        make_df(spark, [(url,) for url in block_list], "url string"),
        **options,
    )


def test_longest_matching_rule_overrides_block_list(spark):
    cases = {
        "https://A.Example.COM/en/x?q=/de/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://x.net/es/": ("example.com", "", None, "block"),
        "http://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
        "://É.example.net:81/es/": ("É.example.net:81", "/es/", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = judge(spark, cases, cases, rules=RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        result_df, [(page_id, *case) for page_id, case in enumerate(cases.values())]
    )


def test_block_list_matches_normalised_urls(spark):
    equivalent_urls = [
        "HTTPS://WWW.Bad.example:443/a//b/?y=2&utm_source=z&x=1#top",
        "ftp://me@bad.example./a/b?x=1&&y=2",
    ]
    different_urls = [
        "http://bad.example/a/B?x=1&y=2",
        "http://bad.example/a/b",
        "http://m.bad.example/a/b?x=1&y=2",
    ]
    result_df = judge(
        spark, equivalent_urls + different_urls, ["http://bad.example/a/b?x=1&y=2"]
    ).select("page_id", "verdict")
    assert_same_rows(result_df, list(enumerate(["block"] * 2 + ["allow"] * 3)))


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_verdicts_are_exact_regardless_of_bloom_filter_saturation(
    spark, no_broadcasts, max_blocks
):
    urls = [f"http://site.example/{page_id}" for page_id in range(6000)]
    blocked_df = judge(spark, urls, urls[::3], max_blocks=max_blocks).filter(
        "verdict = 'block' AND is_listed"
    )
    assert sorted(collect_rows(blocked_df.select("page_id"))) == [
        (page_id,) for page_id in range(0, 6000, 3)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests_df = spark.range(110_000).withColumn(
        "digest", short_digest(col("id").cast("string"))
    )
    candidates_df = with_bloom_test(
        digests_df, build_bloom_filter(digests_df.filter("id < 10000"), 313), 313
    ).filter("may_be_listed")
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 10_000), count_if(col("id") >= 10_000)
    ).first()
    assert true_positives == 10_000 and false_positives < 300


def test_handles_edge_case_rows(spark):
    long_url = f"http://{'h' * 300_000}.example/{'a/' * 300_000}?{'k=v&' * 50_000}"
    pages_df = make_df(
        spark,
        [(1, long_url), (1, long_url), (None, "http://x.example/")],
        "page_id bigint, url string",
    )
    result_df = classify_urls(
        with_clashing_columns(pages_df),
        with_clashing_columns(pages_df.filter("page_id = 1")),
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        [(1, "block"), (1, "block"), (None, "allow")],
    )


def test_handles_empty_input(spark):
    assert judge(spark, [], ["http://x.example/"]).count() == 0
    assert collect_rows(judge(spark, ["http://x.example/"]).select("verdict")) == [
        ("allow",)
    ]


def test_cli_filters_pages_using_text_file_block_list(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("callblotter.cli.build_session", lambda _settings: spark)
    pages_df = make_df(
        spark,
        [(1, "http://a.example/"), (2, "http://b.example/")],
        "page_id bigint, url string",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "block_list.txt").write_text(
        "# Made up for the test\nhttps://www.b.example\n"
    )
    main(
        ["filter_pages", "--data", str(tmp_path), "--save", f"{tmp_path}/judged"],
        discover_jobs(jobs),
    )
    result_df = spark.read.parquet(f"{tmp_path}/judged")
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(1, "allow"), (2, "block")]
    )
