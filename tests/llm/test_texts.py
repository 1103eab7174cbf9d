"""Page text, personal data, quality scores, archives and tokens."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procurelens.llm import bpe, html_text, pii, quality_model, warc
from procurelens.llm.stored import stored
from procurelens.sources.storage import shared_scratch
from tests.llm.conftest import prose

ARTICLE = "<h1>Head &amp; line</h1><p>First <b>bo</b>ld   text.<br>More<p class=ad>Buy now<p>Short.<ul><li>one<li>two</ul>"


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body><nav>Home</nav></body></html>", ""),
        ("no tags at all", "no tags at all"),
        (f"<header>Site</header><nav><a>x</a></nav><article>{ARTICLE}</article><footer>&copy; me</footer>", None),
        (f"<main><div class='post'>{ARTICLE}</div></main><aside>{prose(1, 300)}</aside>", None),
        (f"<article>{ARTICLE}<section id='comments'><p>{prose(2, 90)}</section></article>", None),
        (f"<div id='cookieBanner'>We use cookies</div><div id='page'><div class='text'>{ARTICLE}</div></div>", None),
        (f"<div class='content-sidebar-wrap'><main><article>{ARTICLE}</article></main><div class=sidebar>{prose(3, 90)}</div></div>", None),
        (f"<div id=page class=has-sidebar><article>{ARTICLE}</article><div class=related><article>More</article></div></div>", None),
        (f"<main><div class=elementor-widget>{ARTICLE}</div><div id=comments>{prose(4, 90)}</div></main>", None),
        (f"<article>{ARTICLE}<form>Name <input></form><script>var a='</p>';</script></article", None),
    ],
)
def test_main_text(page, text):
    want = "Head & line First bold text. More Short. one two" if text is None else text
    assert html_text.main_text(page) == want


def test_no_part_of_an_article_is_cut_off():
    long, short = prose(5, 170), prose(6, 17)
    assert html_text.main_text(f"<body><h2>Title</h2><p>{long}</p><p>{short}</p></body>") == f"Title {long} {short}"
    both = f"<article><p>{long}</p></article><article><p>{short}</p></article>"
    assert html_text.main_text(f"<main>{both}</main>") == html_text.main_text(both) == f"{long} {short}"


MENU = "<div><a href=1>Home</a> <a href=2>Our shop</a></div><ul><li><a href=3>News</a><li><a href=4>About us</a></ul>"


@pytest.mark.parametrize("page", ["<body>{0}<h1>Title</h1>{1}{0}</body>", "<article><h1>Title</h1>{1}{0}</article>"])
def test_menus_without_a_telling_name_are_known_by_their_ratio(page, monkeypatch):
    prose_lines = [prose(7, 60), prose(8, 40), "See <a href=5>the first</a> and <a href=6>the second</a> report."]
    body = "".join(f"<p>{line}</p>" for line in [*prose_lines, prose(9, 50), "Short.", prose(10, 70), "Bye.", "So long.", "The end."])
    want = re.sub("<[^>]+>", "", page.format("", f" {body.replace('</p>', ' ')}").replace("</h1>", " "))
    assert html_text.main_text(page.format(MENU, body)) == " ".join(want.split())
    monkeypatch.setattr(html_text, "content_lines", lambda lengths, tags: np.ones(len(lengths), bool))
    assert "Our shop" in html_text.main_text(page.format(MENU, body))


def test_page_texts_in_a_table(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (2, f"<article>{ARTICLE}</article>")], "page_id long, html string")
    texts = pages.select("page_id", html_text.extracted(F.col("html")).alias("text")).collect()
    assert Counter(len(r.text) for r in texts) == Counter({0: 2, 48: 1})


# Made-up personal data.
TEXTS = [
    "mail ann.b+c@mail.example.com, x@y or @z.de; a@b.c@d.e",
    "at 10.0.0.1 and 1.2.3.4.5 not 300.1.1.1 nor 1.2.3",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111114111111111111111",
    "call +1 (555) 010-9999 now, +12 not, +1 1.1.1.1.1",
    "9" * 50_000,
]


def plain_patterns(text):
    found = [(0, m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and pii.luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def labelled(seed, count):
    """Made-up windows around a number or address, with its span."""
    draw = np.random.default_rng(seed)
    out = []
    for n in range(count):
        digits = "".join(map(str, draw.integers(0, 10, 16)))
        value, kind = [(f"{prose(n, 1)}@host{n % 9}.example.com", 0), ("10.2.33.{}".format(n % 250), 1), (digits, 2), ("+1 (55{}) 010-{}".format(n % 10, digits[:4]), 3)][n % 4]
        before = prose(seed + n, 4) + " "
        text = f"{before}{value} {prose(seed + 2 * n, 12)}"[: pii.WINDOW]
        out.append((text, [(kind, len(before), min(len(before) + len(value), pii.WINDOW))]))
    return out


def test_personal_data(spark, docs, odd_texts):
    assert [pii.patterns(t) for t in TEXTS[:4]] == [plain_patterns(t) for t in TEXTS[:4]]
    assert pii.patterns(TEXTS[4]) == []
    tagger = pii.trained(labelled(1, 1200))
    held_out = labelled(5000, 100)
    ids = np.stack([pii.classes(text, pii.WINDOW) for text, _ in held_out])
    found = {(row, kind, start, end) for row, kind, start, end in pii.tagged(tagger.decode(ids))}
    assert sum((row, *span) in found for row, (_, spans) in enumerate(held_out) for span in spans) >= 90
    pairs = [*odd_texts, *enumerate(TEXTS, 100)]
    for model in (None, tagger):
        rows = pii.personal_data(docs(pairs), model).collect()
        assert len(rows) == len(pairs)
        base = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern] for r in rows}
        for n, text in enumerate(TEXTS[:4], 100):
            assert base[n] == [(pii.KINDS[k], a, b) for k, a, b in plain_patterns(text)]
        for r in rows:
            ends = sorted((s.start, s.end) for s in r.spans if not s.by_pattern)
            assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:], strict=False))
    assert pii.trained(pii.training_windows(docs([(1, None), (2, "none")]))) is None


def test_copied_windows_are_learnt_from_once(docs):
    copies = docs([(n, TEXTS[0]) for n in range(40)]).repartition(4)
    windows = [window for window, _ in pii.training_windows(copies.union(docs([(50, TEXTS[3])])))]
    assert windows and len(windows) == len(set(windows))


def test_tagger_slopes_match_differences():
    tagger = pii.Tagger.new(5)
    draw = np.random.default_rng(0)
    ids, labels = draw.integers(0, 9, (3, 7)), draw.integers(0, 5, (3, 7))
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}

    def loss():
        scores, move = tagger.emissions(ids)[0].astype(float), tagger.weights["move"]
        total = 0.0
        for row in range(3):
            ahead = scores[0, row]
            path = scores[0, row, labels[row, 0]]
            for t in range(1, 7):
                ahead = scores[t, row] + np.log(np.exp(ahead[:, None] + move).sum(axis=0))
                path += scores[t, row, labels[row, t]] + move[labels[row, t - 1], labels[row, t]]
            total += np.log(np.exp(ahead).sum()) - path
        return total / 3

    slopes = tagger.slopes(ids, labels)
    for name, value in tagger.weights.items():
        at = tuple(0 if name != "ahead_x" and name != "back_x" else int(ids[0, 0]) if n == 0 else 1 for n in range(value.ndim))
        value[at] += 0.01
        above = loss()
        value[at] -= 0.02
        below = loss()
        value[at] += 0.01
        assert abs((above - below) / 0.02 - slopes[name][at]) < 2e-3, name


def test_quality_model_learns_and_scores_everything(spark, docs, odd_texts):
    good = [(n, prose(n, 60 + n)) for n in range(150)]
    bad = [(n, " ".join(w + "%%" for w in prose(n, 60).split())) for n in range(150, 300)]
    labels = spark.createDataFrame([(n, int(n < 150)) for n in range(300)] + [(1, None), (None, 1), (999, 0)], "doc_id long, quality int")
    table = docs(good + bad)
    trees = quality_model.fitted(table, labels.where("doc_id % 4 <> 2 OR doc_id IS NULL"), "doc_id", "quality")
    scores = {r.doc_id: r.score for r in quality_model.scored(table, trees, {"doc_id": F.col("doc_id")}).collect()}
    assert all((scores[n] > 0.7) == (n < 150) for n in range(2, 300, 4))
    odd = quality_model.scored(docs(odd_texts), trees, {"doc_id": F.col("doc_id")}).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.score <= 1 for r in odd)
    blank = quality_model.fitted(table, labels.limit(0), "doc_id", "quality")
    assert {r.score for r in quality_model.scored(table, blank, {"doc_id": F.col("doc_id")}).collect()} == {0.5}


def test_archives_give_every_page_back(spark):
    big = "é" * 70_000 + "WARC/1.1\r\n" + "x" * 50_000 + "WARC/1.1"
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "u", None), (4, "u", ""), (5, "u", "a" * 99), (6, "u", "a" * 99), (7, "u", "WARC/1.1"), (8, "u", "b" * 100), (8, "u", "b" * 100)]
    path = shared_scratch(spark, "test-archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(spark, table, path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(pages) and all(r.intact for r in rows)
    for key, _, html in pages:
        own = [r for r in rows if r.record_id == f"<urn:page:{key}>"][0]
        assert own.payload_bytes == len((html or "").encode())
        assert (own.record_type, own.refers_to) == (("revisit", "<urn:page:1>") if key == 2 else ("response", None))
        assert own.payload is None if key == 2 else bytes(own.payload) == (html or "").encode()
    text = spark.read.text(path, wholetext=True)
    cut = shared_scratch(spark, "test-archives")
    text.select(F.regexp_replace("value", "x{9000}", "")).write.text(cut)
    assert any(not r.intact for r in warc.read_archives(spark, cut).collect())
    empty = shared_scratch(spark, "test-archives")
    warc.write_archives(spark, table.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_long_pages_with_one_key_stay_apart(spark):
    long = [letter * 90_000 for letter in "abcd"]
    pages = [(1, long[0]), (1, long[0]), (2, long[1]), (2, long[2]), (None, long[2] + "x"), (None, long[3]), (3, long[2])]
    path = shared_scratch(spark, "test-archives")
    table = spark.createDataFrame([(key, "u", html) for key, html in pages], "page_id long, url string, html string")
    warc.write_archives(spark, table, path)
    rows = warc.read_archives(spark, path).collect()
    assert len({r.record_id for r in rows}) == len(pages) and all(r.intact for r in rows)
    assert Counter(bytes(r.payload).decode() for r in rows if r.payload) == Counter(html for _, html in pages[:-1])
    target = next(r.refers_to for r in rows if r.record_type == "revisit")
    assert [bytes(r.payload).decode() for r in rows if r.record_id == target] == [long[2]]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")


def test_tokens_match_the_tokenizer_library(docs, odd_texts, ranks):
    pairs = [*odd_texts, (50, "<|endoftext|> we'll 'tis 12½ 　\n \n end  "), (51, "'s's'd''re ' 're")]
    rows = bpe.encode(docs(pairs), ranks, verify=True).withColumn("text", bpe.decoded(F.col("ids"), ranks)).collect()
    library = bpe.encoder(ranks)
    got = Counter((r.doc_id, bytes(r.ids), bytes(r.text)) for r in rows)
    want = Counter((k, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for k, t in pairs)
    assert got == want
    assert bpe.encode(docs(pairs).limit(0), ranks).count() == 0


def test_repeated_blocks_are_answered_once(ranks):
    """Blocks of equal content are encoded and sent back once, whatever their number."""
    texts = pa.RecordBatch.from_pydict({"text": ["one two three"]})
    [sent] = bpe.sent_words([texts])
    answers = bpe.encoded_words([pa.concat_batches([sent, sent]), sent], ranks)
    assert [batch.num_rows for batch in answers] == [sent.num_rows, 0]


def test_crowded_buckets_are_split(spark, docs, ranks):
    """A bucket larger than a task should read goes to several, with the same ids."""
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    pairs = [(n, prose(n, 3_000)) for n in range(40)]
    library = bpe.encoder(ranks)
    texts = stored(spark, docs(pairs).repartition(20), "texts")
    spark.conf.set(setting, "10k")
    try:
        got = {r.doc_id: bytes(r.ids) for r in bpe.encode(texts, ranks).collect()}
    finally:
        spark.conf.unset(setting)
    assert got == {n: np.array(library.encode_ordinary(text), "<u4").tobytes() for n, text in pairs}
