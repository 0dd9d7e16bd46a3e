"""Text statistics, outliers, languages, toxicity, URL rules, page text and archives on small rows."""

import re
from collections import Counter

import numpy as np

from shoplens.llm import html_text, language_id, quality, toxicity, url_filter, warc

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")]


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k + o for k, w in enumerate(windows) if often[w] > 1 for o in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_brute_force_and_odd_texts_fail(spark):
    long = " ".join(str(k % 7) for k in range(20_000))
    texts = [None, "", " \n\t", "one", "a\na\n a\n\n\n", "x y z " * 9, "é#* <b> 日 " * 3, long, "a b c d e f g h", "same", "same"]
    df = spark.createDataFrame([(k, t, "en", None, "x") for k, t in enumerate(texts)], "doc_id int, text string, lang string, source string, kept string")
    for row in quality.judge_quality(df).collect():
        assert tuple(row[name] for name in quality.STATISTICS) == brute_statistics(texts[row.doc_id])
        assert row.base_failed and row.kept is False
    assert quality.judge_quality(df.limit(0)).count() == 0


def test_outliers_go_and_the_rest_stays(spark):
    # Made-up texts: 300 plain ones and three full of signs.
    rng = np.random.default_rng(1)
    plain = [" ".join("abcdefgh"[: n] + str(k) for k, n in enumerate(rng.integers(2, 8, 60))) for _ in range(300)]
    noisy = [" ".join(f"w{k}***" for k in range(60)) for _ in range(3)]
    df = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(plain + noisy)], "doc_id int, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge_quality(df).collect() if not r.kept} == {300, 301, 302}


def test_languages_of_unseen_rows(spark):
    # Made-up words of two invented languages.
    rng = np.random.default_rng(2)
    stems = {"aa": ["ka", "lo", "mi"], "bb": ["tur", "sen", "vog"]}
    rows = [(k, " ".join("".join(rng.choice(stems[lang], 3)) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_languages(df)
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", None), (-3, "", None)], "doc_id long, text string, lang string")
    for row in language_id.identify_language(df.union(odd), filters).collect():
        assert row.lang_pred == (row.lang or "und") and 0 <= row.score <= 1
    assert language_id.learn_languages(odd) is None
    assert {r.lang_pred for r in language_id.identify_language(df, None).collect()} == {"und"}


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts; those with a word that starts with "zorg" are marked toxic.
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("pla", "ko", "mi", "tra") for b in ("nen", "sor", "vit", "lum", "dak")]
    texts, marks = [], []
    for k in range(600):
        text = list(rng.choice(words, 25))
        if k % 3 == 0:
            text[int(rng.integers(25))] = "zorg" + str(rng.choice(words))
        texts.append(" ".join(text))
        marks.append(int(k % 3 == 0))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(1000, None), (1001, " ")], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[1000] == scores[1001] == 0
    assert np.mean([(scores[k] >= 0.5) == marks[k] for k in range(600)]) > 0.95
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None


def brute_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[3]) if fits else (host, path, None, "allow")


def test_url_verdicts_equal_brute_force(spark):
    urls = [None, "", "x", "http://WWW.Example.COM/en/a?b", "http://com", "http://com/", "a://b://c.net/fr/", "http://xcom/",
            "http://example.com/en/\nz", "://", "http://é.com/ñ", "http://example.com/en/", "http://example.com/en/", "http://" + "a." * 3000 + "net/fr/"]
    urls += [f"http://s{k}.{d}/{p}/{k}" for k in range(60) for d in ("example.com", "other.net") for p in ("en", "fr")]
    df = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, RULE string")
    rules = spark.createDataFrame(RULES, url_filter.RULE_SCHEMA)
    for row in url_filter.judge_urls(df, rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == brute_verdict(row.url)
    assert {r.verdict for r in url_filter.judge_urls(df, rules.limit(0)).collect()} == {"allow"}


def test_main_text():
    page = (
        "<title>t</title><script>var a='</p>';</script><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use them</div>"
        "<article><h1>A &amp; B</h1><p>One<br>two  <b>three</b><p>Four<div class=ad>Buy</div></article>"
        "<section id='comments'><p>Nice text this was, I read it all and it is the best of the year</p></section><footer>&copy;"
    )
    assert html_text.main_text(page) == "A & B\n\nOne two three\n\nFour"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> <") .strip("<") == ""
    plain = "<body><p>" + "the cat sat on the mat and it was the best " * 3 + "<p>Short.</body>"
    assert html_text.main_text(plain).endswith("Short.")


PROSE = "the cat sat on the mat and it was the best of the year for all of us"


def test_sections_of_an_article_stay_whatever_their_names():
    for name in ("id='discussion'", "class='related-work'", "class='social-history'", "class='ad-hoc-query'", "class=noticeBoards"):
        page = f"<article><h1>Title</h1><p>{PROSE}</p><section {name}><h2>Part</h2><p>{PROSE}</p></section></article>"
        assert html_text.main_text(page) == f"Title\n\n{PROSE}\n\nPart\n\n{PROSE}"
    links = "<li><a href=x>One more story</a></li>" * 3
    for part in (f"<div class='related-posts'><h2>More</h2><ul>{links}</ul></div>", f"<div id=ad-slot><p>Buy now, {PROSE}</div>",
                 f"<div class='comment-list'><p>I read that {PROSE}</div>", f"<ul>{links}</ul>", "<div class='social'>Share this</div>",
                 f"<div class=sidebarWidget><p>{PROSE}</div>"):
        assert html_text.main_text(f"<article><p>{PROSE}</p>{part}<p>{PROSE}</p></article>") == f"{PROSE}\n\n{PROSE}"


def test_densities_decide_on_plain_pages(monkeypatch):
    # A made-up page without elements for its parts.
    links = "".join(f"<div><a href=x>Topic number {k} of the site</a></div>" for k in range(6))
    numbers = "<div>" + " ".join(f"{k},50" for k in range(20)) + "</div>"
    page = f"<div>{links}</div><div><div>Title</div><div>{PROSE}</div><div>{PROSE}, <a href=x>they say</a></div><div>End.</div></div>{numbers}<div>{links}</div>"
    text = f"Title\n\n{PROSE}\n\n{PROSE}, they say\n\nEnd."
    assert html_text.main_text(page) == text
    for limit, value in (("MOST_LINK_SHARE", 1.0), ("MOST_LINK_SHARE", 0.01), ("LEAST_FUNCTION_SHARE", 0.0), ("LONG_WORDS", 500)):
        with monkeypatch.context() as changed:
            changed.setattr(html_text, limit, value)
            assert html_text.main_text(page) != text


def test_articles_that_only_tease_do_not_hide_the_text():
    teasers = "<article><h2>Another story</h2></article>" * 3
    assert html_text.main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div><aside>{teasers}</aside>") == f"{PROSE}\n\n{PROSE}"
    assert PROSE in html_text.main_text(f"<div><p>{PROSE}</p></div>{teasers}")


def test_wrappers_do_not_decide_for_the_article():
    text = "the cat sat on the mat and it was the best of the year"
    for start in ("<div class='content-sidebar-wrap'>", "<div class=has-sidebar>", "<form>", "<form><div id=has-sidebar>"):
        for page in (f"<main><p>{text}</main>", f"<article><p>{text}</article>", f"<div><p>{text}</div>"):
            assert html_text.main_text(f"{start}{page}<div class=sidebar><p>More of the same and the other</div>") == text
    comments = f"<div class=comments><article><p>I read {text}</article></div>"
    assert html_text.main_text(f"<article><p>{text}{comments}</article>") == text


def test_unseen_elements_without_an_end_tag():
    for part in ("<svg width='1'/>", "<svg/>", "<math />", "<datalist><option value=a></datalist>", "<datalist><option>x<option>y</datalist>",
                 "<button>", "<canvas>", "<svg><svg/><title>x</title></svg>", "<object>"):
        for later in ("", "<svg>x</svg><button>x</button><canvas>x</canvas><object>x</object><select><option>x</option></select>"):
            assert html_text.main_text(f"<main><p>One</p>{part}<p>Two</p>{later}</main>") == "One\n\nTwo"
    assert html_text.main_text("<main><p>One</p><script>var a = '<p>Two</p>'") == "One"


def test_pages_in_languages_without_function_words():
    russian = "Вчера вечером мы долго гуляли по старому городу и смотрели на реку, пока не стемнело"
    polish = "Wczoraj wieczorem długo spacerowaliśmy po starym mieście i patrzyliśmy na rzekę, aż zrobiło się ciemno"
    for text in (russian, polish):
        assert html_text.main_text(f"<div><h1>2024</h1><p>{text}</p><p>{text}</p></div>") == f"2024\n\n{text}\n\n{text}"


def test_archives_hold_every_row(spark, scratch):
    pages = [
        (1, "http://a/", "same"), (4, "http://b/\r\nx", "same"), (2, None, None), (3, "", ""), (7, "u", "WARC/1.1\r\n\r\n\r\né"),
        (7, "u", "WARC/1.1\r\n\r\n\r\né"), (7, "u", "same"), (7, "v", "other"), (None, "n", "same"), (None, None, "alone"), (None, None, None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    warc.write_archives(df, f"{scratch}/a", "2025-01-01T00:00:00Z")
    rows = {r.capture_id: r for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/a")).collect()}
    assert len(rows) == len(pages) and all(r.request.record_id and r.metadata.record_id for r in rows.values())

    def page(r):
        number = (r.metadata.fields or {}).get("page-id")
        return int(number) if number else None

    found = []
    for r in rows.values():
        target = rows[r.response.refers_to] if r.response.record_type == "revisit" else r
        assert target.response.record_type == "response"
        assert (target.response.payload_digest, target.response.payload_bytes) == (r.response.payload_digest, r.response.payload_bytes)
        found.append((page(r), bytes(target.response.payload).decode(), r.response.record_type, page(target)))
    largest = {}
    for number, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), number or -1)
    key = lambda x: tuple(map(str, x))
    assert sorted(((n, html) for n, html, _, _ in found), key=key) == sorted(((n, html or "") for n, _, html in pages), key=key)
    assert all((to if to else -1) == largest[html] for _, html, _, to in found)
    assert sum(kind == "response" for _, _, kind, _ in found) == len(largest)
