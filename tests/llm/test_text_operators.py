"""Personal data, page text, benchmark passages, tokens and near duplicates against plain Python versions."""

from __future__ import annotations

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from vaultline.llm import decontamination, near_duplicates, page_text, personal_data, tokens
from vaultline.llm.minimum_cut import minimum_cut

# All addresses and numbers in this module are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or "", re.A):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_pattern_spans_equal_the_plain_patterns(spark):
    texts = [None, "", "a@b.c+d@e.f x@y", "é😀 ann@mail.example.org, 10.0.0.256 10.0.0.255.7 0010.1.1.1",
             "4111 1111 1111 1111 and 4111-1111-1111-1112 or 41111111111111111111111", "+49 (30) 1234-567 +1 2 +4930123456789012",
             "card 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 spaced", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1",
             "10.0.0.1@host.example.com 4111111111111111@host.example.com", "10.0.0.1 a@b.c " * 20000,
             "1 " * 5000, "7" * 20000, "a" * 20000, "4111 1111 1111 1111." * 50]
    rng = random.Random(3)
    texts += ["".join(rng.choice("0123456789 .-+@ab()") for _ in range(60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", personal_data.span_list(personal_data.pattern_spans(F.col("text"))).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_revealing_words_are_removed_everywhere(spark):
    rows = [(i, f"On day {i} the plumber Quibbleton wrote from q@mail.example.org about pipe {chr(97 + i) * 4}.") for i in range(12)]
    rows += [(20 + i, "the plumber wrote about the pipe on a day from here") for i in range(20)]
    rows += [(50, "Nobody knows quibbleton."), (51, None), (51, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    clean = {r["doc_id"]: r["c"] for r in found.select(
        "doc_id", personal_data.sanitised(F.col("text"), F.col("spans")).alias("c")).collect()}
    assert clean[50] == "Nobody knows ." and clean[51] is None
    assert clean[0] == "On day 0 the plumber  wrote from [EMAIL] about pipe aaaa."
    assert clean[22] == rows[14][1] and found.count() == len(rows)


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 8)
        bias = [rng.uniform(-4, 4) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 4) for i, j in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(labels):
            return (sum(abs(b) for b, kept in zip(bias, labels) if (b > 0) != kept)
                    + sum(c for (i, j), c in edges.items() if labels[i] != labels[j]))

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(minimum_cut(bias, edges)) == pytest.approx(best)


def test_page_text(spark):
    page = ("<head><title>t</title></head><body><header class='site-header'><h1>Site</h1></header><nav><ul><li><a>Home</a></ul></nav>"
            "<div id=content><h2>Title &amp; more</h2><p>Some\n text <b>here<p>Short.<div class=newsletter-signup>Join<form><input>"
            "</form></div><script>var a='</p>'</script><p>1 < 2 holds.</div><section id=comments><p>I am a reader who says a lot "
            "about it.</section><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, page)], "id int, html string")
    found = {r["id"]: r["t"] for r in rows.select("id", page_text.extract_text(F.col("html")).alias("t")).collect()}
    text = "Title & more\nSome text here\nShort.\n1 < 2 holds."
    assert found == {1: text, 2: "", 3: "", 4: "", 5: text}


LAYOUTS = ["%s", "<div>%s</div>", '<div class="page has-sidebar">%s</div>', '<div class="content-sidebar-wrap">%s</div>',
           '<main class="no-sidebar">%s</main>', '<article class="post comments-open">%s</article>', "<article>%s</article>",
           "<form id=page-form action=/x>%s</form>", '<div class="site-header-banner">%s</div>', "<table><tr><td>%s</table>",
           '<div class="main-content right">%s</div>', "<div class=header>%s</div>", "<section id=story>%s</section>",
           "<center><font size=2>%s</font></center>", '<div role="main"><div class="row"><div class="col">%s</div></div></div>',
           '<div class="search-enabled menu-open">%s</div>', "<blockquote>%s</blockquote>", '<div id="left-nav">%s</div>',
           '<div class="widget">%s</div>', "<fieldset>%s</fieldset>", '<div class="entry hentry"><div class="inner">%s</div></div>']


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_in_any_layout(layout):
    """Pages made up for this test: the same article within different elements, with boilerplate around or beside it."""
    lines = [f"Paragraph {i} of the article tells enough about its subject to be taken for running text." for i in range(3)]
    article = "".join(f"<p>{line}</p>" for line in lines)
    before = "<nav><a href=/>Home</a> <a href=/a>News</a></nav>"
    after = ("<div id=comments><p>I am a reader who has a lot to say about this article, and I go on and on about it here.</p></div>"
             "<footer><p>© A company, all rights reserved, with a long legal text that nobody reads at all, here or there.</p></footer>")
    assert page_text.main_text(f"<body>{before}{layout % article}{after}</body>") == "\n".join(lines)
    assert page_text.main_text(f"<body>{layout % (before + article + after)}</body>") == "\n".join(lines)


def test_formulas_stay_in_their_paragraph():
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be.</p></article>"
    assert page_text.main_text(page) == "Let x=2 be."


@pytest.mark.parametrize("most_shared", [decontamination.MOST_SHARED, 0])
def test_benchmark_words_equal_a_plain_search(spark, most_shared):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    rng = random.Random(5)
    vocabulary = ["Ab", "c1", "É", "é", "ΣΑΣ", "x", "y"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([14, 12, 3, 10, 1, 5])] + [(9, None), (8, " - ")]
    items += [(77, items[0][1]), (4, "unique")]
    items[4] = (4, "single")
    texts = [" ".join(rng.choices(vocabulary, k=40)) for _ in range(60)] + [None, "", "-SINGLE-"]
    texts += [f"Start, {items[0][1].upper() if items[0][1].isascii() else items[0][1]}! end", items[3][1], texts[0], texts[0]]
    windows = {}
    for item, text in items:
        own = split(text)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i:i + n]), set()).add(str(item))
    expected = {}
    for key, text in enumerate(texts):
        own, hit, held = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i + 1, i + n + 1))
                    held |= windows[tuple(own[i:i + n])]
        expected[key] = (len(own), sorted(hit), sorted(held))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_words(docs, benchmark, most_shared=most_shared).collect()
    assert {r["doc_id"]: (r["overlap"]["n_words"], r["overlap"]["hit"], r["overlap"]["items"]) for r in found} == expected
    if most_shared:
        clean = decontamination.decontaminate(docs, benchmark)
        assert {r["doc_id"] for r in clean.collect()} == {k for k, x in expected.items() if not x[1]}
        cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, benchmark, remove="spans").collect()}
        assert all(len(split(cut[k])) == x[0] - len(x[1]) for k, x in expected.items())


def test_token_counts_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("needs TOKENIZER_DIR")
    from tokenizers import Tokenizer
    path = os.path.join(folder, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = [None, "", " \n", "The cat's  CAT, don't!", "a<|endoftext|>b <|startoftext|> c", "ΟΔΟΣ Σ x y\x1cz \x85",
             "é é 12345 ½", "x" * 5000, "word " * 3000, "日本語 テスト", "🙂🙂 a‍b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs, path).collect()}
    assert found == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_near_duplicates_equal_all_exact_comparisons(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "one two", "one  two", "one two three"]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([6, 40, 300]))]
        for _ in range(rng.choice([1, 3, 30])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    linked = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
              for i, a in enumerate(sets)}
    root = {i: i for i in linked}
    while True:
        lower = {i: min([root[i], *[root[j] for j in linked[i]]]) for i in root}
        if lower == root:
            break
        root = lower
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (root[i], len(linked[i])) for i in root}
    kept = near_duplicates.first_of_each_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(root.values())
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_longer_texts_with_the_same_passage(spark):
    def own(text, n):
        return " ".join(f"t{text}w{i}" for i in range(n))

    # Two texts share 396 of 484 shingles; thousands of longer ones hold the same passage.
    passage = own("shared", 400)
    texts = [f"{passage} {own(i, 44 if i in (700, 1900) else 300)}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).where("n_links > 0 or class_id != doc_id").collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {(700, 700, 1), (1900, 700, 1)}


@pytest.mark.parametrize("size", [40, near_duplicates.BLOCK * 2 + 30])
def test_similar_texts_meet_across_blocks_of_a_shared_prefix(spark, size):
    rng = random.Random(size)
    same = bytes(near_duplicates.DEPTH)
    rows = [(i, i, same + rng.randbytes(near_duplicates.BRANCHES * near_duplicates.DEPTH - len(same))) for i in range(size)]
    # The last text resembles the first, and the one before it already has the family of the second.
    rows[-1] = (size - 1, size - 1, rows[0][2][:-30] + rng.randbytes(30))
    rows[-2] = (size - 2, 1, rows[1][2])
    texts = spark.createDataFrame(rows, "node long, family long, signature binary")
    found = near_duplicates.bucket_edges(texts, 0.8, 0.9999).collect()
    assert {tuple(sorted(r)) for r in found} == {(0, size - 1)}
