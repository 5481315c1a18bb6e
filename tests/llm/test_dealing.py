"""Shards and URL verdicts."""

from bridgescope.llm import sharding, url_filter


def test_shards_are_numbered_and_grow_by_moving_in(documents, odd_documents):
    for docs in (documents, odd_documents, odd_documents.limit(0)):
        rows = sharding.shard_documents(docs, 8).collect()
        assert len(rows) == docs.count()
        for shard in range(8):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
        assert all(r.grown_shard in (r.shard, 8) for r in rows)


def test_longest_rule_wins_and_templates_judge_the_rest(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    # Made-up addresses.
    urls = ["http://Example.COM/en/1?q", "https://a.www.example.com/en/2", "http://x.com/", "http://x.com",
            "http://notexample.com/en/3", "example.com/en/", None, "http://other.org/a/b/c/d/e/f#top"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[k].rule for k in range(8)] == [
        "example.com/en/", "www.example.com/en/", "com/", None, "com/", None, None, None]
    assert [found[k].verdict for k in range(3)] == ["block", "allow", "allow"]
    assert (found[0].host, found[0].path) == ("example.com", "/en/1")
    assert (found[6].host, found[6].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_only_evidence_of_its_own_blocks_a_template(spark):
    rules = [("block", "net/es/"), ("block", "shop.org/item/1"), ("block", "few.org/item/1")]
    # Made-up addresses: blocked and unlisted branches, a host without labels, and numbered items.
    urls = [f"http://a.net/{lang}/{k}" for lang in ("es", "en", "de") for k in range(40)]
    urls += [f"http://b.org/en/{k}" for k in range(40)]
    urls += [f"http://shop.org/item/{k}" for k in range(10, 30)]
    urls += [f"http://few.org/item/{k}" for k in range(17, 30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    blocked = {(r.host, r.path.split("/")[1]) for r in found if r.verdict == "block" and not r.rule}
    assert blocked == {("shop.org", "item")}
    assert not {r.template for r in found if "/es/" in r.path} & {r.template for r in found if "/en/" in r.path}
