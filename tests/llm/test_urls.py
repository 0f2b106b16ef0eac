"""URL parts, rules and the learned judgement of URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from kpiforge.llm import urls

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow"}


def test_parts_and_rules(spark):
    long = "a" * 50_000
    cases = {
        "https://WWW.Shop.com/en/1?x=/y#z": ("www.shop.com", "/en/1", "www.shop.com/en/"),
        "https://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/"),
        "https://myshop.com/en/": ("myshop.com", "/en/", "com/"),
        "https://shop.com/EN/": ("shop.com", "/EN/", "com/"),
        "https://shop.com": ("shop.com", "", None),
        "https://shop.com?u=http://a.org/b": ("shop.com", "", None),
        "ftp://É.ORG\n/b\nc": ("É.org\n", "/b\nc", None),
        f"http://x.com/{long}": ("x.com", f"/{long}", "com/"),
        "shop.com/en/": ("", "", None), "": ("", "", None), None: ("", "", None), "://": ("", "", None),
    }
    rows = [(i, url, "clash", "clash") for i, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, verdict string")
    found = urls.judge(pages, RULES).collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        assert (row["host"], row["path"], row["rule"]) == cases[row["url"]]
        assert row["verdict"] == (RULES[row["rule"]] if row["rule"] else row["verdict"])
        assert row["verdict"] in ("allow", "block")
    assert urls.judge(pages.limit(0), RULES).isEmpty()


def test_the_model_judges_urls_it_has_not_seen(spark):
    made_up = spark.range(600).select(
        (F.col("id") % 2 == 0).alias("bad"),
        F.concat(F.when(F.col("id") % 2 == 0, "casino-").otherwise("garden-"), F.hex(F.hash("id")), F.lit(".org")).alias("host"),
        F.concat(F.lit("/p/"), F.hex(F.hash("id", F.lit(2)))).alias("path"), "id")
    labelled = made_up.filter("id < 300").select(
        "host", "path", F.when(F.col("bad"), "block").otherwise("allow").alias("verdict"))
    unseen = made_up.filter("id >= 300").select("bad", F.concat(F.lit("http://"), "host", "path").alias("url"))
    found = urls.judge(unseen, {}, labelled)
    assert found.filter("bad != (verdict = 'block')").count() <= 6
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_without_both_verdicts_nothing_is_learned(spark):
    labelled = spark.createDataFrame([("a.org", "/", "allow"), (None, None, None)], "host string, path string, verdict string")
    assert not any(urls.train(labelled))
