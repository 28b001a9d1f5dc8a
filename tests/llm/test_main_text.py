"""Test that main text extraction recovers each article exactly. All pages are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from scoreloom.llm import main_text
from scoreloom.llm.main_text import (
    ExtractionConfig,
    extract_main_text,
    extract_host_texts,
)
from scoreloom.llm.queries import page_main_text
from tests.llm.corpus import generate_text
from tests.samples import sort_rows, collect_sorted_rows

QUOTE = generate_text(1, 30)
LAYOUTS = {
    "semantic": """<head><title>Site</title><style>p {{}}</style></head><header><h1>Site</h1>
        {slogan}</header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}
        <footer>{advert}</footer></article><section id="comments"><article><p>{comment}</p>
        </article></section></main><aside>{teaser}</aside><form><p>{slogan}</form>""",
    "classes": """<div class="page has-sidebar"><div class="site-header">{slogan}</div>
        <div class="mainNav">{menu}</div><div class="post"><h1>{title}</h1>{body}
        <div class="ad-slot">{advert}</div></div><div class="comment-list"><p>{comment}</div>
        <div id=sidebar>{teaser}</div></div><script>write("</div><p>no")</script>""",
    "anonymous": """<div class="a">{slogan}</div><div class="b">{menu}</div><div class="c">
        <div class="d"><h1>{title}</h1>{body}<div class="e">{advert}</div><p>{slogan}</p></div>
        <div class="f"><h3>Replies</h3><p>{comment}</p></div></div>""",
    "table": """<form><table><tr><td>{menu}<td class="x"><h1>{title}</h1>{body}<tr><td>{slogan}
        </table></form>""",
}


def make_article(seed):
    paragraphs = [
        generate_text(100 * seed + i, 25 + 9 * i) for i in range(2 + seed % 3)
    ]
    quotes = [QUOTE] * (seed % 3 == 0)
    return [generate_text(5000 + seed, 6), *paragraphs, *quotes, f'R&D <é{seed}> "x"']


def render_page(layout, seed):
    title, *paragraphs = map(html.escape, make_article(seed))
    return LAYOUTS[layout].format(
        title=title,
        body="".join(
            f"<p>\n {text.replace(' ', ' <b> ', 1)}</b></p>" for text in paragraphs
        ),
        slogan=generate_text(2, 12),
        menu="".join(
            f'<a href="/?a>{word}">{word}</a> ' for word in generate_text(3, 6).split()
        ),
        advert=generate_text(4 + seed % 2, 15),
        comment=generate_text(70_000 + seed, 40),
        teaser=generate_text(80_000 + seed, 20),
    )


def extract_texts(pages, config=ExtractionConfig()):
    return [text for text, _ in extract_host_texts(pages, config)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_preserves_articles_with_shared_quotes_and_duplicate_pages(layout):
    seeds = [*range(1, 13), 5, 5]
    pages = [render_page(layout, seed) for seed in seeds]
    assert extract_texts(pages) == ["\n\n".join(make_article(seed)) for seed in seeds]


@pytest.mark.parametrize("layout", ["semantic", "classes"])
def test_extracts_single_page_and_near_duplicates_from_markup_alone(layout):
    text = "\n\n".join(make_article(1))
    assert extract_texts([render_page(layout, 1)]) == [text]
    near_duplicates = [
        render_page(layout, 1).replace("R&amp;D", f"copy{n}") for n in range(8)
    ]
    assert extract_texts(near_duplicates) == [
        text.replace("R&D", f"copy{n}") for n in range(8)
    ]


def test_preserves_repeated_short_headings_and_list_items_inside_articles():
    template = """<div><div class="entry-header"><h1>{}</h1></div><p>{}<h2>{}</h2><ul><li>{}</ul>
        <p>{}</div><div class="z"><p>{}</div>"""
    articles = [
        (
            generate_text(n, 5),
            generate_text(n + 20, 40),
            f"part{n % 2}",
            f"item{n % 2}",
            generate_text(n + 40, 40),
        )
        for n in range(10)
    ]
    pages = [
        template.format(*blocks, generate_text(n + 60, 50))
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(pages) == ["\n\n".join(blocks) for blocks in articles]


def test_removes_repeated_boilerplate_without_markup_hints():
    template = "<div>{}</div><div><div>{}</div></div><div>Seen {} times. {}</div>"
    pages = [
        template.format(
            generate_text(2, 9), generate_text(n, 50), n, generate_text(3, 20)
        )
        for n in range(10, 14)
    ]
    results = extract_host_texts(pages, ExtractionConfig(use_markup=False))
    assert [text for text, _ in results] == [
        generate_text(n, 50) for n in range(10, 14)
    ]
    assert all(n_repeated_chars > 200 for _, n_repeated_chars in results)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain < text &amp &#x41;&#" + "0" * 5000 + "66;", "plain < text & AB"),
        ("<P>a<BR>b&nbsp; c<p>d</P></p></div>e<!-- cut off", "a b c\n\nd\n\ne"),
        (
            "<ul><li>a<li><i>b<li>c</i>d</ul><p hidden>e<p>f<svg><g>x</svg><img",
            "a\n\nb\n\ncd\n\nf",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav><script>never closed", ""),
    ],
)
def test_handles_malformed_html(markup, text):
    assert extract_texts([markup]) == [text]


def create_pages_df(spark, rows):
    schema = pa.schema(
        {"page_id": "int64", "url": "string", "html": "string", "host": "string"}
    )
    records = [dict(zip(schema.names, (*row, "clash"))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def test_shards_large_host_and_handles_edge_case_rows(spark):
    long_text = generate_text(7, 60_000)
    edge_case_rows = [
        (None, None, None),
        (900, "no host", ""),
        (901, None, long_text),
        (901, None, long_text),
    ]
    rows = [
        (n, f"HTTP://www.big.example/{n}", render_page("anonymous", n))
        for n in range(1, 121)
    ]
    texts = [(n, "\n\n".join(make_article(n))) for n, *_ in rows] + [
        (n, markup or "") for n, _, markup in edge_case_rows
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, rows + edge_case_rows), shard_bytes=70_000
    )
    expected = sort_rows((n, text, len(text)) for n, text in texts)
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == expected
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


@pytest.mark.parametrize("shard_pages", [1, 7, 1000])
def test_extracted_text_is_independent_of_shard_size(spark, shard_pages):
    template = '<div class="s">{}</div><div class="t"><p>{}</div>'
    rare_pages = [
        template.format(generate_text(8, 30), generate_text(n, 50))
        for n in (10, 11, 12)
    ]
    pages = [
        *rare_pages,
        *(render_page("anonymous", n) for n in [*range(1, 31), 5, 5]),
        f"{rare_pages[0]} ",
        "",
        "a",
    ]
    rows = [(n, f"http://big.example/{n}", markup) for n, markup in enumerate(pages)]
    other_host_row = (99, "http://other.example", rare_pages[0])
    expected = [(n, *result) for n, result in enumerate(extract_host_texts(pages))]
    assert [text for _, text, _ in expected[:3]] == [
        generate_text(n, 50) for n in (10, 11, 12)
    ]
    assert expected[3][1] == "\n\n".join(make_article(1))
    expected += [expected[0], (99, *extract_host_texts(rare_pages[:1])[0])]
    extracted_df = extract_main_text(
        create_pages_df(spark, [*rows, rows[0], other_host_row]),
        shard_pages=shard_pages,
    )
    assert collect_sorted_rows(
        extracted_df, "page_id", "text", "n_repeated_chars"
    ) == sort_rows(expected)


def test_splits_window_shuffle_across_passes_without_changing_text(spark, monkeypatch):
    shuffle_sizes = []
    window_totals = main_text._window_totals

    def spy_window_totals(*args):
        totals = window_totals(*args)
        shuffle_sizes.append(sum(len(row.counts) for row in totals.frame.collect()))
        return totals

    monkeypatch.setattr(main_text, "_window_totals", spy_window_totals)
    monkeypatch.setattr(main_text, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(main_text, "_MAX_PASSES", 3)
    pages = [
        render_page("anonymous", 1 + n % 30) + " " * (n // 30) for n in range(45)
    ] + ["", "a"]
    rows = [(n, f"http://big.example/{n}", markup) for n, markup in enumerate(pages)]
    extracted_df = extract_main_text(create_pages_df(spark, rows), shard_pages=7)
    expected = [(n, *result) for n, result in enumerate(extract_host_texts(pages))]
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_repeated_chars")
        == expected
    )
    assert 2 * max(shuffle_sizes) < sum(shuffle_sizes)


@pytest.mark.parametrize("small_hosts", [1, 64])
def test_tokenizes_pages_only_in_passes_for_their_host(spark, monkeypatch, small_hosts):
    tokenized_counts = []
    map_partitions = main_text.map_partitions

    def spy_map_partitions(df, *args):
        if "weight" in df.columns:
            tokenized_counts.append(df.count())
        return map_partitions(df, *args)

    monkeypatch.setattr(main_text, "map_partitions", spy_map_partitions)
    monkeypatch.setattr(main_text, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(main_text, "_MAX_PASSES", 3)
    monkeypatch.setattr(main_text, "_SMALL_HOSTS_PER_PASS", small_hosts, raising=False)
    rows, expected = [], []
    for host in range(9):
        pages = [render_page("anonymous", host + n) for n in range(1, 7)]
        rows += [(n, f"http://h{host}", markup) for n, markup in enumerate(pages)]
        expected += [
            (n, f"http://h{host}", *result)
            for n, result in enumerate(extract_host_texts(pages))
        ]
    extracted_df = extract_main_text(
        create_pages_df(spark, sorted(rows)).coalesce(2), shard_pages=12
    )
    assert collect_sorted_rows(
        extracted_df, "page_id", "url", "text", "n_repeated_chars"
    ) == sort_rows(expected)
    assert len(tokenized_counts) == 3
    assert len(rows) <= sum(tokenized_counts) <= len(rows) + 2 * 6


def test_reads_html_twice_and_counts_duplicates_once_regardless_of_pass_count(
    spark, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(markup):
        read_count.add(1)
        return markup

    monkeypatch.setattr(main_text, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(main_text, "_MAX_PASSES", 2)
    seeds_by_host = {"many": [*range(1, 9), 5, 5], "copies": [1] * 6, "lone": [2]}
    rows, expected = [], []
    for host, seeds in seeds_by_host.items():
        pages = [render_page("anonymous", seed) for seed in seeds]
        rows += [(n, f"http://{host}", markup) for n, markup in enumerate(pages)]
        expected += [
            (n, f"http://{host}", *result)
            for n, result in enumerate(extract_host_texts(pages))
        ]
    instrumented_df = (
        create_pages_df(spark, sorted(rows))
        .coalesce(1)
        .withColumn("html", count_reads("html"))
    )
    extracted_df = extract_main_text(instrumented_df, shard_pages=4)
    assert collect_sorted_rows(
        extracted_df, "page_id", "url", "text", "n_repeated_chars"
    ) == sort_rows(expected)
    assert read_count.value == 2 * len(rows)


def test_splitting_shard_across_partitions_preserves_counts(spark, monkeypatch):
    window_totals = main_text._window_totals

    def compute_repartitioned_totals(streams_df, *args):
        repartitioned_df = streams_df.repartitionByRange(4, "row").sortWithinPartitions(
            "shard", "row"
        )
        return window_totals(repartitioned_df, *args)

    monkeypatch.setattr(main_text, "_window_totals", compute_repartitioned_totals)
    pages = [render_page("anonymous", 1 + n % 12) for n in range(15)]
    rows = [(n, "http://big.example", markup) for n, markup in enumerate(pages)]
    extracted_df = extract_main_text(
        create_pages_df(spark, rows).coalesce(1), shard_pages=10
    )
    expected = [(n, *result) for n, result in enumerate(extract_host_texts(pages))]
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_repeated_chars")
        == expected
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = sort_rows(
        (row["page_id"], row["url"], extract_article(row["html"])) for row in rows
    )
    assert (
        collect_sorted_rows(page_main_text(spark, sample_dir), "page_id", "url", "text")
        == expected
    )
