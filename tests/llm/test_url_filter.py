"""Verdicts of the language model on URLs that it was not trained on. All URLs are made up for the test."""

import random

from parcelspark.llm.url_filter import Rule, filter_urls

GOOD = "garden river history bread letters museum library weather forest music".split()
BAD = "win7x casino88 xxcash b0nus slotz freepillz hotdealz4u bett1ng".split()


def test_urls_without_a_rule(spark):
    random.seed(1)

    def url(words, end):
        return f"https://{random.choice(words)}-{random.choice(words)}.{end}/{'/'.join(random.choices(words, k=3))}"

    known = [(url(GOOD, "org"), "") for _ in range(300)] + [(url(BAD, "biz"), "") for _ in range(300)]
    unknown = [(url(GOOD, "info"), "allow") for _ in range(100)] + [(url(BAD, "info"), "block") for _ in range(100)]
    pages = spark.createDataFrame([(i, u, want) for i, (u, want) in enumerate(known + unknown)], "page_id long, url string, want string")
    rules = [Rule("allow", "org", "/"), Rule("block", "biz", "/")]
    found = {r.id: r for r in filter_urls(pages, rules).collect()}
    right = [found[i].verdict == want for i, (_, want) in enumerate(known + unknown) if want]
    assert all(found[i].rule is None for i in range(600, 800)) and sum(right) > 0.97 * len(right)
