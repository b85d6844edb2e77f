import random
import re

from duebook.llm import queries, queries_sql
from duebook.llm.url_filter import filter_urls
from duebook.sizing import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    run_corpus_sql,
    assert_same_rows,
    with_conflicting_columns,
)
from tests.support import largest_partition_share

RULES_DDL = "host string, path string, verdict string"
PAGES_DDL = "page_id long, url string"


def brute_force(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_nested_rules_match_brute_force_with_skewed_host(spark, as_if_large):
    rng = random.Random(0)

    def random_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", "a0", ""], k=rng.randint(1, 4))
        )

    def random_path():
        return "".join(
            rng.choices(["/", "/a", "/ab", "/b\n", "/É"], k=rng.randint(0, 3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"http://{rng.choice([random_host(), random_host().upper(), 'a.b'])}{random_path()}"
        for _ in range(1500)
    ]
    urls += [None, "", "a.b/a", "://", "x://a?q=/a", "x://a#/a", "x://a/b?c://d"]
    urls.append("x://a:80/" * 9000)
    pages_df = create_local_df(spark, list(enumerate(urls)), PAGES_DDL).repartition(3)
    result_df = filter_urls(pages_df, create_local_df(spark, rules, RULES_DDL)).drop(
        "url"
    )
    assert_same_rows(
        result_df,
        [(page_id, *brute_force(url, rules)) for page_id, url in enumerate(urls)],
    )


def test_handles_edge_case_rules_and_rows(spark):
    edge_case_rules = [("ORG", None, "block"), (None, "/", "block"), ("com", "/", None)]
    rules_df = create_local_df(spark, edge_case_rules, RULES_DDL)
    rows = [(None, "x://a.org"), (None, "x://a.org"), (2, "x://a.com/")]
    pages_df, _ = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_DDL), "host", "verdict"
    )
    result_df = filter_urls(pages_df, rules_df).select(
        "page_id", "rule", "verdict", "key"
    )
    assert_same_rows(
        result_df, [*[(None, "org", "block", "key")] * 2, (2, None, "allow", "key")]
    )
    assert_same_rows(
        filter_urls(pages_df, rules_df.limit(0), "block").select("verdict"),
        [("block",)] * 3,
    )
    assert filter_urls(pages_df.limit(0), rules_df).count() == 0


def test_query_matches_sql(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    assert_same_rows(
        queries.url_verdicts(spark, folder),
        run_corpus_sql(folder, queries_sql.URL_VERDICTS),
    )


def test_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    pages_df = spark.range(0, 6000, 1, 32).selectExpr(
        "'http://www.example.com/en/' AS url"
    )
    rules_df = spark.sql(
        "SELECT 'example.com' AS host, '/en/' AS path, 'block' AS verdict"
    )
    result_df = filter_urls(pages_df, rules_df)
    assert result_df.where("verdict = 'block'").count() == 6000
    assert largest_partition_share(result_df) < 0.5
