"""Page addresses and page texts, made up for these tests."""

import pytest

from eventlens.llm.pagetext import main_text
from eventlens.llm.urls import judge_urls

LONG = "word " * 39 + "word"


@pytest.mark.parametrize("page,text", [
    ('<article><p>Text here. <span class="ad">Buy now</span></p><p>More</p></article>', "Text here. More"),
    ('<article><p>pre<span class="share">fix</span>ed word</p></article>', "preed word"),
    ('<article><p>a <span class="ad">x</p><p>The rest stays.</p></article>', "a The rest stays."),
    ('<article><p>a <i class="ad">x <i>y</i> z</i> b</p></article>', "a b"),
    ('<article><div class="legal-history"><p>The law of 1900.</p></div><div class="share-buttons">Post it</div></article>', "The law of 1900."),
    (f"<article><p>{LONG}</p><ul><li><a href=1>Other story</a></li><li><a href=2>One more story</a></li><li><a href=3>Third story here</a></li></ul></article>", LONG),
    (f"<div><a href=x>Home</a></div><div><a href=y>News</a></div><h1>Short title</h1><p>{LONG}</p><h2>Next part</h2><p>{LONG}</p><p>Not so.</p><p>{LONG}</p>",
     f"Short title {LONG} Next part {LONG} Not so. {LONG}"),
])
def test_main_text_of_small_pages(page, text):
    assert main_text(page) == text


def _verdicts(spark, groups, rules):
    urls = [(f"http://{path}/{i}{end}", "old", 7) for path, n, end in groups for i in range(n)]
    found = judge_urls(spark.createDataFrame(urls, "url string, verdict string, known int"), rules).collect()
    assert len(found) == len(urls) and {r.known for r in found} == {7}
    return {(path, end): {r.verdict for r in found if r.url.startswith(f"http://{path}/") and r.url.endswith(end)} for path, _, end in groups}


def test_templates_tell_deep_paths_apart(spark):
    deep = "a.example/x/y/z/w"
    rules = [(f"{deep}/bad/known/", "block"), (f"{deep}/good/known/", "allow")]
    groups = [(f"{deep}/{kind}/{part}", 30, "p") for kind in ("bad", "good") for part in ("known", "new")]
    assert _verdicts(spark, groups, rules) == {
        (path, end): {"block" if "/bad/" in path else "allow"} for path, _, end in groups}


def test_verdicts_do_not_change_with_the_size_of_the_site(spark):
    rules = [("b.example/shop/spam/", "block"), ("b.example/shop/fine/", "allow")]
    for size in (12, 120):  # many different neighbours don't hide a segment that tells pages apart
        groups = [(f"b.example/shop/{kind}", size, "p") for kind in ("spam", "fine")]
        groups += [(f"b.example/shop/v{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}", 2, "p") for i in range(size // 2)]
        found = _verdicts(spark, groups, rules)
        assert found["b.example/shop/spam", "p"] == {"block"} and found["b.example/shop/fine", "p"] == {"allow"}
        assert len({tuple(v) for (path, _), v in found.items() if "/v" in path}) == 1


def test_no_addresses_and_no_labels(spark):
    empty = spark.createDataFrame([], "url string")
    assert judge_urls(empty, [("net/", "block")]).count() == 0
    found = judge_urls(spark.createDataFrame([("http://a.b/c",), (None,)], "url string"), []).collect()
    assert {r.verdict for r in found} == {"allow"}
