"""Operators that judge or encode one text at a time. All texts are made up for the tests."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlark.llm import bpe, decontaminate, licenses, pages, quality, secret_scan

TEXT = "doc_id long, text string, secrets string, score string"


def texts(spark, values):
    """Documents with two more columns whose names clash with those that operators add."""
    return spark.createDataFrame([(n, v, "x", "y") for n, v in enumerate(values)], TEXT)


ODD_TEXTS = [None, "", " \n\t ", "It's 12 o'clock", "naïve 漢字 ☃️ \x1c \x85", "<|endoftext|>", "ab" * 30_000, "a", "a"]


def test_token_ids_are_those_of_the_vocabulary_and_decode_exactly(spark):
    ranks = bpe.load_rank_file()
    known = {token: n for n, token in enumerate(bpe.parse_ranks(ranks))}
    judge = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    frame = bpe.decode_ids(bpe.encode_texts(texts(spark, ODD_TEXTS), ranks), ranks)
    for row in frame.collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == judge.encode_ordinary(text)
        assert row.decoded == text.encode()
    assert bpe.encode_texts(texts(spark, []), ranks).count() == 0


def test_notices_and_phrases(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files"
    rows = licenses.find_notices(
        texts(spark, [None, "", "All rights reserved. ALL RIGHTS, reserved", "CC BY-NC 4.0", mit, "general license public", "all"])
    ).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert found[0] == found[1] == (0, 0, None, None, "", "")
    assert found[2] == (6, 2, 0, 3, "reserved", "reserved")
    assert found[3] == (5, 1, 0, 0, "cc-by", "cc-by,cc-by-nc")
    assert found[4][1:] == (0, None, None, "", "mit")
    assert found[5][1:] == found[6][1:] == (0, None, None, "", "")
    assert all(0 <= r.score <= 1 for r in rows)


def test_benchmark_passages_with_edits(spark):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly box with six jugs of ale."
    edited = passage.upper().replace("SEVEN ", "").replace(" ", "\n", 3).replace("FOX", "FIX")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "too short"), (10, passage)], "item_id long, text string")
    frame = texts(spark, [None, "", passage, "so: " + edited + " end", passage[:50], passage.replace("o", "u").replace("e", "i")])
    found = decontaminate.find_leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 7), (2, 10), (3, 7), (3, 10)}
    assert {(r.edits, r.start_char, r.end_char) for r in found if r.doc_id == 2} == {(0, 0, len(passage))}
    assert {(r.edits, r.start_char, r.end_char) for r in found if r.doc_id == 3} == {(7, 4, 4 + len(edited))}
    assert decontaminate.find_leaks(frame, benchmark.where("item_id = 9")).count() == 0


def test_short_benchmark_passages(spark):
    items = ["Why is the sky blue?", "水はなぜ青いのですか。", "天空为什么是蓝色", "光是什么", "Why me?", "ton", "2+2"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    values = ["so: why is the sky  blue?", "問い水はなぜ青いのですか。", "请问天空为什么是蓝色呢", "请问光是什么呢", "WHY ME? A ton.", "tons, 12+2, wonton", "2+2", ""]
    found = decontaminate.find_leaks(texts(spark, values), benchmark).collect()
    places = {(r.doc_id, r.item_id): (r.edits, r.start_char, r.end_char) for r in found}
    assert set(places) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 5), (6, 6)}
    assert places[0, 0][0] == 1 and places[3, 3] == (0, 2, 6) and places[4, 5] == (0, 10, 13)
    assert {r.doc_id for r in decontaminate.find_leaks(texts(spark, values), benchmark.where("item_id = 5")).collect()} == {4}


def test_alignment_agrees_with_a_full_table():
    random = np.random.default_rng(1)
    for _ in range(30):
        passage, text = random.integers(1, 4, 12), random.integers(1, 4, 20)
        row = np.zeros(21, int)
        for n, code in enumerate(passage, 1):
            old, row = row, np.full(21, n)
            for at in range(1, 21):
                row[at] = min(old[at - 1] + (text[at - 1] != code), old[at] + 1, row[at - 1] + 1)
        assert decontaminate.align(passage, text, -12, 34)[0] == row.min()


#: Invented credentials.
LINES = [f"the {w} password={zlib.crc32(str(n).encode()):08x}{n:04d}ab was set" for n, w in enumerate("abcdefgh" * 12)]


def test_secret_patterns_and_tagger(spark):
    plain_lines = [f"call 555-01{n:02d} before {n} May 2024 or mail person{n}@example.com" for n in range(99)]
    tagger = secret_scan.fit_tagger(LINES + plain_lines)
    held_out = "new password=0123abcd4567ef was set\ncall 555-0199 before 7 May 2024"
    assert [held_out[a:b] for a, b in tagger.spans(held_out)] == ["password=0123abcd4567ef"]
    wordy = [line.translate(str.maketrans("0123456789", "GHIJKLMNOP")) for line in LINES]
    held_out = "call us\nthe DB_PWD=CorrectHorseBattery was set"
    assert [held_out[a:b] for a, b in secret_scan.fit_tagger(wordy + plain_lines).spans(held_out)] == [held_out[12:38]]
    values = [None, "", "token=abc", "é API_KEY: 'abcdef' x", "AKIA" + "Z9" * 8, "AKIA1", "secret=" + "0a" * 12]
    rows = secret_scan.find_secrets(texts(spark, values), tagger).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in rows}
    assert [spans[n] for n in (0, 1, 2, 5)] == [[]] * 4
    assert spans[3] == [("assign", 2, 18)]
    assert spans[4] == [("access", 0, 20)]
    assert spans[6] == [("assign", 0, 31), ("hex", 7, 31)]


def test_the_tagger_learns_from_each_line_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(secret_scan, "fit_tagger", seen.extend)
    plain_lines = [f"plain line {n}" for n in range(50)]
    secret_scan.learn_tagger(texts(spark, ["\n".join(LINES[:20] * 300), "\n".join(["a copied line"] * 3000 + plain_lines), None]))
    assert sorted(seen) == sorted([*LINES[:20], "a copied line", *plain_lines])


def test_quality_is_learned_from_labels(spark):
    words = "the old house stood by a quiet river and nobody came there for many years".split()
    random = np.random.default_rng(3)
    good = [" ".join(random.permutation(words)).capitalize() + "." for _ in range(80)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    frame = texts(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(n, int(n < 80)) for n in range(0, 160, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    rows = quality.score_quality(frame, quality.learn_quality(frame, labels)).collect()
    held_out = [(r.score >= 0.5) == (r.doc_id < 80) for r in rows if r.doc_id % 2 and r.doc_id < 160]
    assert np.mean(held_out) > 0.95
    assert len(rows) == 162 and all(0 <= r.score <= 1 for r in rows)
    with pytest.raises(ValueError):
        quality.learn_quality(frame, labels.where("false"))


def test_every_labelled_document_takes_part_in_the_quality_model(spark):
    """The only bad documents among many good ones all meet all of these, in whichever block they are."""
    width = len(quality.text_features(""))
    rows = spark.range(9000).select(
        F.xxhash64("id").alias("draw"), (F.col("id") >= 3).alias("good"), F.array(*[F.col("id").cast("double")] * width).alias("features")
    )
    blocks = quality.preference_blocks(rows, 8997, 3).collect()
    assert sorted(row[0] for block in blocks for row in block.good) == list(range(3, 9000))
    assert len(blocks) > 30 and all([row[0] for row in block.bad] == [0, 1, 2] for block in blocks)


def test_rare_labels_are_learned_from(spark):
    """Made-up texts: a sample of some thousands would hold hardly any of the few bad ones."""
    frame = spark.range(20_000).selectExpr("id as doc_id", "if(id % 2000 = 7, 'BUY!! NOW!! ', 'a calm line of text ') || id as text")
    model = quality.learn_quality(frame, frame.selectExpr("doc_id", "int(doc_id % 2000 != 7) as quality"))
    scored = quality.score_quality(frame, model)
    assert scored.where("(score >= 0.5) != (doc_id % 2000 != 7)").count() == 0


def test_page_text(spark):
    article = (
        '<html><header>Site</header><nav>menu</nav><div class="cookie-notice">ok?</div><article><header><h1>A &amp; B</h1>'
        "</header><p>One <b>two</b>\n three<p>Four</p></article><div id=comments><p>nice</p></div><footer>f"
    )
    page = "<body><p>Our shop</p><p>{}</p><p>Call us</p></body>"
    rows = [(1, "http://a.example/x", article), (2, None, None), (3, "bad url", "")]
    rows += [(n, f"http://b.example/p{n}", page.format(f"Story {n}")) for n in range(4, 9)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_main_text(frame).collect()}
    assert found == {1: "A & B\nOne two three\nFour", 2: "", 3: "", **{n: f"Story {n}" for n in range(4, 9)}}


def test_names_of_elements_do_not_hide_an_article():
    page = (
        '<div class="overlay">Close<main class="content has-sidebar search"><h2 id="search">Search</h2>'
        '<section id="related-work"><p>Earlier work</p></section><div class="widget"><article>Inner</article></div>'
        '<div class="wide ad">Buy</div><div id="comments"><article class="comment">nice</article></div></main></div>'
    )
    assert pages.page_lines(page) == (["Search", "Earlier work", "Inner"], True)
    assert pages.page_lines('<div class="site_footer">f</div><div id="search-algorithms">Sorting</div>') == (["Sorting"], False)
    assert pages.page_lines("<p>a super<wbr>man<br>and<img src=x>roid") == (["a superman android"], False)


def test_pages_that_mark_no_article_or_only_a_teaser(spark):
    """Made-up site: its frame goes, also where versions and near copies of a page lie next to it."""
    frame = "<div>Our shop</div>{}<div>Call us</div>"
    story = "<p>{0} was opened by the mayor.</p><p>{0} is long, and many people came to see it.</p>"
    dated = story.format("The bridge") + "<p>Seen on day {}</p>"
    bodies = {
        "/a": story.format("The arena") + "<article>Read on</article>",
        "/bridge": dated.format(1),
        "/bridge?from=feed": dated.format(2),
        "/bridge-copy": dated.format(3),
        "/castle": story.format("The castle"),
    }
    rows = [(n, "http://c.example" + path, frame.format(body)) for n, (path, body) in enumerate(bodies.items())]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    kept = {r.page_id: r.text.split("\n") for r in found}
    for n, name in enumerate(["The arena", "The bridge", "The bridge", "The bridge", "The castle"]):
        assert kept[n][:2] == [f"{name} was opened by the mayor.", f"{name} is long, and many people came to see it."]
        assert not {"Our shop", "Call us"} & set(kept[n])
    assert [kept[n][2:] for n in (1, 2, 3)] == [["Seen on day 1"], ["Seen on day 2"], ["Seen on day 3"]]


def test_a_short_article_in_a_long_frame_is_kept_whole(spark):
    """Made-up site whose frame is longer than its articles, which end alike."""
    frame = "<p>" + "We sell garden chairs. " * 9 + "</p>{}<p>Call us</p>"
    rows = [
        (n, f"http://d.example/{name}", frame.format(f"<article><p>The {name} opened.</p><p>More soon.</p></article>"))
        for n, name in enumerate(["arena", "bridge", "castle"])
    ]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        n: f"The {name} opened.\nMore soon." for n, name in enumerate(["arena", "bridge", "castle"])
    }


def test_digest_of_no_spans_is_that_of_an_empty_text(spark, tables_root):
    row = secret_scan.document_secrets(spark, f"{tables_root}/sf0.001").where("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()
