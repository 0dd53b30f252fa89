import re

import pytest
from pyspark.sql.functions import col, create_map, format_string, lit, when

from playtally.llm import jobs
from playtally.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLarge,
    build_cascade,
)
from playtally.llm.url_filter import classify_urls
from tests.llm.corpus import (
    preserves_clashing_columns,
    sample_rows,
    with_clashing_columns,
)
from tests.support import sample_dir, make_table

RULE_SCHEMA = "verdict string, host string, path string"


def reference_verdict(url, rules, blocklist):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
    return (
        host,
        path,
        *(
            max(matching_rules)[2:]
            if matching_rules
            else (None, "block" if is_blocklisted else "allow")
        ),
    )


def test_multilevel_cascade_is_exact_for_all_known_keys(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    members = universe.filter("id % 20 = 0")
    cascade = build_cascade(members, universe)
    assert len(cascade.levels) >= 4
    assert universe.filter(
        cascade.contains(col("key")) != (col("id") % 20 == 0)
    ).isEmpty()
    with pytest.raises(CascadeTooLarge, match="1000 bytes"):
        build_cascade(members, universe, max_bytes=1000)


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0], ids=["cascades", "joins"])
def test_edge_case_urls_match_reference(spark, max_bytes):
    rules = [
        *jobs.URL_RULES,
        ("allow", "a.io", "/x"),
        ("block", "io", "/xyz"),
        ("allow", "net", "/es/"),
    ]
    blocklist = ["bad.org", "spam.example.com"]
    urls = [
        None,
        "",
        "example.com/en/",
        "http://example.com",
        "http://example.com?x=/en/",
        "HTTP://WWW.Example.COM/en/a#b",
        "http://a.www.example.com/en/",
        "http://xexample.com/en/",
        "http://m.example.com/en/?next=http://net/es/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "://É.net/es/\n",
        "http://a.io/xyz",
        "http://sub.bad.org",
        "http://notbad.org/",
        "http://spam.example.com/de/",
        "http://" + "a." * 100_000 + "net/fr/" + "b" * 100_000,
    ]
    pages = with_clashing_columns(
        make_table(spark, "url string, host int", [(url, 1) for url in urls * 2])
    )
    rule_table = make_table(spark, RULE_SCHEMA, [*rules, ("block", None, "/")])
    domains = make_table(
        spark, "domain string", [(domain,) for domain in [*blocklist, None]]
    )
    classified = classify_urls(pages, rule_table, domains, max_bytes=max_bytes)
    assert classified.count() == 2 * len(urls) and preserves_clashing_columns(
        classified
    )
    for row in classified.collect():
        assert (row.host, row.path, row.rule, row.verdict) == reference_verdict(
            row.url, rules, blocklist
        )
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert bool(re.search("Join|Exchange", plan)) == (max_bytes == 0)

    assert (
        classify_urls(pages.limit(0), rule_table, domains, max_bytes=max_bytes).count()
        == 0
    )
    assert (
        classify_urls(pages, rule_table.limit(0), domains.limit(0))
        .filter("verdict != 'allow'")
        .isEmpty()
    )


def test_handles_blocklist_over_cascade_limit_with_skewed_host(spark, no_broadcast):
    site_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    pages = spark.range(900).select(
        "id",
        format_string("http://www.site%d.org/", site_id).alias("url"),
        create_map(lit("status"), lit(200)).alias("headers"),
    )
    even_sites = spark.range(0, 2_000, 2).select(format_string("site%d.org", "id"))
    rules = make_table(spark, RULE_SCHEMA, [("allow", "site2.org", "/")])
    rows = classify_urls(
        pages, rules, even_sites.toDF("domain"), max_bytes=100
    ).collect()
    assert sorted(row.id for row in rows) == list(range(900))
    for row in rows:
        is_blocklisted = row.id % 3 == 0 or row.id % 2 == 0
        assert row.listed_domain == (
            row.host.removeprefix("www.") if is_blocklisted else None
        )
        assert row.verdict == ("block" if is_blocklisted and row.id != 2 else "allow")


def test_sample_verdicts_match_reference(spark):
    urls = {page["page_id"]: page["url"] for page in sample_rows("pages", "sf0.1")}
    blocklist = {
        match[0]
        for url in urls.values()
        if (match := re.search(r"\w+-\w+\.example\.\w+", url))
    }
    classified = jobs.url_verdicts(spark, sample_dir("sf0.1")).collect()
    assert len(classified) == len(urls) and blocklist
    for row in classified:
        assert row[1:5] == reference_verdict(
            urls[row.page_id], jobs.URL_RULES, blocklist
        )
