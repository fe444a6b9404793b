import itertools
import re

import pytest

from stationlake.llm.url_rules import apply_url_rules
from stationlake.operators.frames import create_local_dataframe
from stationlake.session import session_options
from tests.llm.corpus import in_order, rows_of

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en/é", "block"),
    ("example.net", "/en/é/x", "allow"),
    ("A.Example.net", None, "allow"),
    ("net", "/en/a/very/long/path", "block"),
    ("org", "/fr/", "allow"),
    ("org", "/fr/", "block"),
    ("b.org", "/f", "allow"),
    (None, "/", "block"),
    ("com", "/", None),
]
HOSTS = "net example.net a.example.net x.A.EXAMPLE.net examples.net".split()
HOSTS += "example.net:80 b.org ab.org com É.net .net net.".split()
PATHS = ["", "/", "/en", "/en/", "/EN/", "/en/é/x?q=/", "/en/éa#x", "/fr/1", "?/en/"]
PATHS += ["/en/a/very/long/path/"]


def reference_rule_match(page_id, url) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    rules = [(h.lower(), p or "", verdict) for h, p, verdict in RULES if h and verdict]
    matches = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return page_id, host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def judged(spark, rows, rules=RULES) -> list[tuple]:
    pages_df = create_local_dataframe(spark, rows, "page_id bigint, url string")
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS verdict")
    rules_df = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return rows_of(apply_url_rules(pages_df, rules_df))


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_verdicts_match_brute_force_reference(spark, n_ranges):
    urls = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.net/en/",
        "://",
        "a://b://net/",
        "http://net/" + "x" * 100_000,
    ]
    rows = [*enumerate(urls), (None, urls[1]), (1, urls[1])]
    with session_options(spark, {"spark.sql.shuffle.partitions": n_ranges}):
        assert judged(spark, rows) == in_order(
            reference_rule_match(*row) for row in rows
        )


def test_empty_tables(spark):
    assert judged(spark, []) == []
    assert judged(spark, [(1, "http://net/")], rules=[]) == [
        (1, "net", "/", None, "allow")
    ]
