"""Test wrapper induction and article extraction on synthetic sites."""

from __future__ import annotations

import random
import re
from functools import reduce
from html import unescape

import pytest

from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from yardmark.llm import queries
from yardmark.llm.html_tokens import tokenize
from yardmark.llm.main_text import (
    extract_article_text,
    extract_main_text,
    infer_wrappers,
)
from yardmark.llm.wrappers import generalise, build_page_expression

PAGES_SCHEMA = "page_id long, url string, html string"

# Only the first two layouts use semantic tags or descriptive names. The rest require comparing pages from the same host.
LAYOUTS = {
    "semantic": "<header><h1>{site}</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<footer>{teaser}</footer></article><section id=comments>{comments}</section></main><aside>{teaser}</aside>",
    "named": "<div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=post><h1>{title}</h1>"
    "<div class='ad-box'>{teaser}</div>{body}</div><div class=sidebar><p>{teaser}</div><form>{notice}</form></div>",
    "obscure": "<div class=x1>{menu}</div><div class=x2><div class=x3><h1>{title}</h1><div class=x9>{advert}</div>"
    "{body}<div class=x4>{notice}</div></div><div class=x5>{comments}</div></div><div class=x6><p>{teaser}</div>",
    "bare": "<div>{menu}</div>{maybe_notice}<div><h1>{title}</h1>{body}</div><div>{comments}</div>"
    "<div><p>{notice}</div>",
    "titled": "<div class=a>{menu}</div><div class=b><h1>{title}</h1><div class=c>{body}</div><div class=d>{menu}</div>"
    "<div class=e>{comments}</div></div><p>{notice}</p>",
    "table": "<table><tr><td colspan=3>{site}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}"
    "<tr><td>{notice}</table>",
    "split": "<div>{menu}</div><div><h1>{title}</h1>{lead}</div><div class=k>{advert}</div><div>{rest}</div>"
    "<div>{comments}</div>",
    "lead": "<div class=a><h1>{title}</h1><p class=b>{lead_text}<div class=c>{rest}</div></div>"
    "<div class=d><p>{teaser}",
    "flat": "{menu}<h1>{title}</h1>{body}<div>{comments}</div><p>{notice}</p>",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(40), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    block_templates = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    blocks = [random_text(8, 60) for _ in range(rng.randint(1, 9))]
    comments = (
        f"<div><div>{random_text(2, 2)}</div><p>{random_text(5, 70)}</p></div>"
        for _ in range(rng.randrange(6))
    )
    html = LAYOUTS[layout].format(
        site="The Daily Yard",
        title=title,
        body=f"<p>{blocks[0]}"
        + "".join(rng.choice(block_templates).format(block) for block in blocks[1:]),
        lead=f"<p>{blocks[0]}",
        lead_text=blocks[0],
        rest="".join(f"<p>{block}" for block in blocks[1:]),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>{random_text(1, 4)}</a>" for n in range(6))
        + "</ul>",
        comments="".join(comments),
        teaser=random_text(10, 30),
        advert=generate_text(rng.randrange(3), 25),
        notice=generate_text(50, 60),
        maybe_notice=f"<div>{generate_text(51, 40)}</div>" * (seed % 2),
    )
    return html, " ".join([title, *blocks])


def test_extracts_articles_from_every_layout(spark):
    sites = [(layout, layout) for layout in LAYOUTS]
    sites += [(layout, "mixed") for layout in ("semantic", "obscure", "titled")]
    pages = [
        (f"https://{host}.example/{n}", *generate_page(layout, n))
        for n, (layout, host) in enumerate(sites * 40)
    ]
    result_df = extract_main_text(
        create_df(
            spark,
            PAGES_SCHEMA,
            [(n, url, html) for n, (url, html, _) in enumerate(pages)],
        )
    )
    assert_same_rows(
        result_df, [(n, url, text, len(text)) for n, (url, _, text) in enumerate(pages)]
    )


@pytest.mark.parametrize("n_adverts, n_pages", [(300, 1200), (2200, 6000)])
def test_removes_rotating_ads_regardless_of_ad_count(spark, n_adverts, n_pages):
    layout = "<div class=x3><h1>{}</h1><div class=x9>{}</div><p>{}</div>"
    page_fields = [
        (f"title {n}", f"offer {n % n_adverts}", generate_text(n, 20))
        for n in range(n_pages)
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, "http://a.example/", layout.format(*fields))
            for n, fields in enumerate(page_fields)
        ],
    )
    expected = [
        (n, f"{title} {body}") for n, (title, _, body) in enumerate(page_fields)
    ]
    assert_same_rows(
        extract_main_text(pages_df.repartition(3)).select("page_id", "text"), expected
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_learns_all_host_layouts_regardless_of_layout_count(spark, partitions):
    layout = "<div class=v{}><h1>{}</h1><p>{}</p><div class=x4>printed on recycled paper</div></div>"
    page_fields = [(n // 5, f"title {n}", generate_text(n, 20)) for n in range(750)]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, "http://a.example/", layout.format(*fields))
            for n, fields in enumerate(page_fields)
        ],
    )
    expected = [
        (n, f"{title} {body}") for n, (_, title, body) in enumerate(page_fields)
    ]
    assert_same_rows(
        extract_main_text(pages_df.repartition(partitions)).select("page_id", "text"),
        expected,
    )


def test_wrapper_excludes_page_specific_classes_without_changing_text(spark):
    comments = (
        "<div class=r><div class=u{0}>reader {0}</div><p>remark {0}</p></div>" * 2
    )
    layout = (
        "<div class=a><h1>title {0}</h1><p>{1}<p class=q{0}>end {0}</p><div class=b>"
        + comments
        + "</div></div>"
    )
    rows = [
        (n, "http://a.example/", layout.format(n, generate_text(n, 20)))
        for n in range(60)
    ] * 2
    pages_df = create_df(spark, PAGES_SCHEMA, rows).repartition(3)
    wrappers_df = infer_wrappers(pages_df)
    assert set(re.findall(r"\.(\w+)>", wrappers_df.first().expression)) == {
        "a",
        "b",
        "r",
    }
    expected = [(n, f"title {n} {generate_text(n, 20)} end {n}") for n, *_ in rows]
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df).select("page_id", "text"), expected
    )


def test_extracted_text_matches_article_element_on_sample_data(spark, data_root):
    expected = []
    for row in read_sample_rows(data_root, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        expected.append(
            (
                row["page_id"],
                " ".join(unescape(re.sub("<[^>]*>", " ", article)).split()),
            )
        )
    assert_same_rows(
        queries.page_articles(spark, f"{data_root}/sf0.01").select("page_id", "text"),
        expected,
    )


def test_near_duplicates_do_not_cause_titles_to_be_treated_as_boilerplate(spark):
    page_fields = [(f"title {n}", generate_text(n, 20)) for n in range(100)]
    page_fields += [
        ("one title", f"{generate_text(-500, 20)} edit {n}") for n in range(300)
    ]
    rows = [
        (n, "http://a.example/", "<div><h1>{}</h1><p>{}</div>".format(*fields))
        for n, fields in enumerate(page_fields)
    ]
    result_df = extract_main_text(create_df(spark, PAGES_SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(n, " ".join(fields)) for n, fields in enumerate(page_fields)]
    )


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><ul><li>b</ul><dl><dt>c<dd>d</dl>",
        "<h1>e</h1><p>f</p><ul><li>g<li>h</ul><dl><dt>i<dd>j<dt>k<dd>l</dl>",
    ]
    assert str(
        reduce(generalise, (build_page_expression(tokenize(page)) for page in pages))
    ) == (
        "<h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul><dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl>"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain  text", "plain text"),
        (
            "<P>a&amp;b&nbsp;&lt;i&gt; &#233;<BR>c<b>d</b>\n e<p>1 < 2 <3",
            "a&b <i> é cd e 1 < 2 <3",
        ),
        (
            "<title>t</title><script>s='</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>z",
            "z",
        ),
        (
            "<p>see <a href=x>this</a><span class=ad>buy <span>it</span> now</span> too",
            "see this too",
        ),
        ("<p>stray</div></p><p hidden>no", "stray"),
        (
            "<article><h1>a</h1><section><h2>b</h2><p>c</section><section><h2>d</h2><p>e</section>",
            "a b c d e",
        ),
        (
            "<div><div class=a>one</div><div class=b>two</div><div class=c>three</div></div>",
            "one two three",
        ),
        pytest.param(
            f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="long references"
        ),
        ("<p>cut<script>off", "cut"),
        ("<p>cut<a href='off", "cut"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>a" * 20_000, " ".join("a" * 20_000), id="long"),
        pytest.param("<p>a" + "<a " * 50_000, "a", id="unclosed"),
    ],
)
def test_single_page_extraction_handles_malformed_html(html, text):
    assert extract_article_text(html) == text


def test_extracts_articles_from_edge_case_and_duplicate_rows(spark):
    html, text = generate_page("named", 1)
    rows = [(n % 5, "http://copies.example/", html) for n in range(10)] + [
        (None, None, html),
        (20, "::", None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "host", "wrapper", "text"
    )
    assert_same_rows(
        extract_main_text(pages_df).drop("n_chars"),
        [(*row[:2], text if row[2] else "") for row in rows],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_wrappers_apply_to_new_pages_and_lose_no_text_when_truncated(spark):
    crawl_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, "http://a.example/", generate_page("obscure", n)[0]) for n in range(30)],
    )
    for layout, max_terms in (("obscure", 500), ("named", 2)):
        html, text = generate_page(layout, 99)
        new_page_df = create_df(
            spark, PAGES_SCHEMA, [(1, "http://www.a.example/new", html)]
        )
        assert collect_tuples(
            extract_main_text(new_page_df, infer_wrappers(crawl_df, max_terms)), "text"
        ) == [(text,)]
