"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strideline.llm import chat_format, decontamination, exact_dedup, html_text, language_id, mixing, simhash, substring_dedup, toxicity, url_filter
from strideline.llm.common import sample_classes
from strideline.llm.components import connected_components

DOC = "doc_id long, text string, source string, _id string, _text string, size string"


def docs(spark, texts, first=0):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", None, "y") for i, t in enumerate(texts, first)], DOC).repartition(3)


def prose(seed, n, letters="abcdef"):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(rng.randint(30, 120))) for _ in range(n)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


ODD = [None, "", " \n ", "One", "one two", "É b  c\td", "x" * 20000, "word " * 9000]


def fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = prose(1, 12)
    texts = ODD + base + [t.upper() for t in base[:4]] + [t + " end" for t in base] + base[:3]
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.simhash_groups(docs(spark, [])).count() == 0


def test_links_survive_cutting_large_buckets(spark):
    chain = [sum(1 << k for k in range(n)) for n in range(0, 40, 2)]
    distinct = spark.createDataFrame([(x,) for x in chain], "_fp long")
    links = simhash.fingerprint_links(distinct, 3, cell=2)
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == len(chain) - 1


def test_repeated_passages_equal_brute_force(spark):
    base = prose(2, 10)
    texts = ODD + base + [base[0] + " tail", "head " + base[1][5:], base[2] + " " + base[2], *base[3:5]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            run = tuple(w[k : k + 20])
            if run in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    rows = substring_dedup.remove_repeated_passages(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in rows)
    assert substring_dedup.remove_repeated_passages(docs(spark, [])).count() == 0


def test_exact_duplicates_equal_grouping_by_text(spark):
    base = prose(3, 6) + [" ".join(prose(4, 60))]
    texts = ODD + base + [t.upper() for t in base] + ["É", "é"] + base[:2]
    normal = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    rows = exact_dedup.exact_duplicates(docs(spark, texts), carry={"sha": F.sha2("_text", 256)}).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(normal) if t == normal[r.doc_id]]
        digest = hashlib.sha256(normal[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.sha) == (max(same), len(same), r.doc_id == max(same), digest)
    repeated = docs(spark, ["a"]).unionAll(docs(spark, ["a"]))
    assert sorted(r.kept for r in exact_dedup.exact_duplicates(repeated).collect()) == [False, True]
    assert exact_dedup.exact_duplicates(docs(spark, [])).count() == 0


def test_leaks_are_found_edited_or_not(spark):
    items, texts = prose(5, 8, "ghijklmno"), prose(6, 20)
    edited = items[1].split()
    edited[10::9] = ["changed"] * len(edited[10::9])
    texts += [texts[0] + " " + items[0].upper() + " " + texts[1], "start " + " ".join(edited), None, ""]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, items[0])], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs(spark, texts), bench).collect()}
    assert set(rows) == {(20, 0), (20, 92), (21, 1)}
    exact = rows[20, 0]
    assert exact.score == 1 and texts[20].split()[exact.start : exact.end] == items[0].upper().split()
    assert 0.5 <= rows[21, 1].score < 1
    assert decontamination.find_leaks(docs(spark, []), bench).count() == 0
    assert decontamination.find_leaks(docs(spark, texts), bench.limit(0)).count() == 0


def test_edited_copies_in_many_documents_are_leaks(spark):
    """One edited copy in 50 documents, alone and beside exact copies."""
    items = [" ".join(f"{name}{k}" for k in range(40)) for name in "ab"]
    edited = [" ".join("changed" if k % 5 == 4 else w for k, w in enumerate(item.split())) for item in items]
    texts = [f"{before} {edited[i % 2]}" for i, before in enumerate(prose(21, 100))] + [items[1]] * 3
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs(spark, texts), bench).collect()}
    assert set(found) == {(i, i % 2) for i in range(100)} | {(i, 1) for i in range(100, 103)}
    for (doc, item), r in found.items():
        assert texts[doc].split()[r.start] == f"{'ab'[item]}0"


def test_leaks_equal_aligning_all_pairs_beside_a_phrase_that_all_share(spark):
    """One phrase stands in every item and document; copies lose up to a third of their words."""
    rng, common = random.Random(22), "answer the following question in short "
    items = [common + t for t in prose(23, 40, "pqrstuv")] + [common + "please"] * 2
    texts = [common + t for t in prose(24, 60)]
    for i in range(30):
        copy = [w if rng.random() > i / 90 else "other" for w in items[i].split()]
        texts[i] += " " + " ".join(copy)
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, texts + texts[:3]), bench)
    words_of = lambda t: tuple(decontamination.WORD.findall(t.lower()))
    want = {(d, i) for d, t in enumerate(texts + texts[:3]) for i, item in enumerate(items) if decontamination.align(words_of(t), words_of(item))[0] >= 0.5}
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= want and len(got) >= 0.9 * len(want) and {d for d, _ in got} == {d for d, _ in want}


def test_the_filter_passes_all_seeds_and_little_else(spark):
    rng = random.Random(25)
    seeds = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    bits = decontamination._seed_filter(spark.createDataFrame([(s,) for s in seeds], "_hash long"))
    passed = lambda values: len(decontamination._possible(np.array(values, np.int64).view(np.uint64), bits))
    assert passed(seeds) == 3000 and passed([rng.getrandbits(64) - 2**63 for _ in range(100_000)]) < 300


def test_common_phrases_cause_no_search(spark):
    placed = [(i, 40, 0, 7) for i in range(20)] + [(i, 40, 9, 100 + i) for i in range(20)] + [(50, 6, p, 7) for p in range(3)]
    seeds = decontamination._rare_seeds(spark.createDataFrame(placed, "_item long, _size int, _place int, _hash long"), 4, 0.5, 8)
    assert {tuple(r) for r in seeds.collect()} == {(i, 100 + i) for i in range(20)} | {(50, 7)}


def test_toxicity_on_texts_not_learned_from(spark):
    texts, labels = prose(7, 400), []
    for i in range(0, 400, 4):
        w = texts[i].split()
        w[5:5] = [f"zorg{'aeiou'[i % 5]}ck!", f"zorg{'uoiea'[i % 5]}m"]
        texts[i] = " ".join(w)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(299, None)], "doc_id long, toxic int")
    train = docs(spark, texts).where("doc_id < 300")
    model = toxicity.train_toxicity_model(train, labels)
    rows = toxicity.score_toxicity(docs(spark, texts + ODD), model).collect()
    assert len(rows) == 408 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    fresh = [r for r in rows if 300 <= r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in fresh) >= 98
    hit = next(r for r in fresh if r.predicted)
    assert any("zorg" in texts[hit.doc_id][s.start : s.end] for s in hit.spans)
    untaught = toxicity.train_toxicity_model(train, labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(docs(spark, ODD), untaught).collect()} == {0}


def test_chain_marginals_equal_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    evidence, moves = rng.normal(size=9), rng.normal(size=(2, 2))
    begins = np.zeros(9, bool)
    begins[[0, 4]] = True
    total, chance = 0.0, np.zeros(9)
    for path in itertools.product((0, 1), repeat=9):
        steps = sum(moves[path[t - 1], path[t]] for t in range(1, 9) if not begins[t])
        weight = np.exp(evidence @ path + steps)
        total, chance = total + weight, chance + weight * np.array(path)
    assert np.allclose(toxicity.chain_marginals(evidence, begins, moves)[0], chance / total)
    long = rng.normal(size=1000)
    starts = np.arange(1000) % 250 == 0
    whole = toxicity.chain_marginals(long, starts, moves)[0]
    assert np.allclose(whole[250:500], toxicity.chain_marginals(long[250:500], starts[250:500], moves)[0])


def test_languages_on_texts_not_learned_from(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "klmnopqé"}
    rows = [(i * 10 + k, t, lang) for k, (lang, used) in enumerate(letters.items()) for i, t in enumerate(prose(k, 60, used))]
    table = spark.createDataFrame(rows + [(9000, "abc", None), (9001, None, "aa")], "doc_id long, text string, lang string")
    model = language_id.train_language_model(table.where("doc_id < 400 OR doc_id >= 9000"))
    found = {r.doc_id: r for r in language_id.identify_languages(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and all(0 <= r.score <= 1 for r in found.values())
    odd = language_id.identify_languages(docs(spark, [None, "", "12 +!"]), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    empty = language_id.train_language_model(table.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(table, empty).collect()} == {"und"}


def filled(sizes, weights, repeats):
    """Share the total by weight, cap, and share the excess again until no source is above its cap."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] >= repeats * sizes[s]}
        if not over:
            return target | share
        target |= {s: repeats * sizes[s] for s in over}
        left -= sum(repeats * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_its_targets(spark):
    texts = [t for k in range(6) for t in prose(k, 60)] + ["few words here"] * 3 + ODD
    rows = [(i, t, None if i >= 360 else f"s{(i % 7) // 3}") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(table, block_words=16).collect()
    assert {r.doc_id: r.size for r in got} == {i: len(words(t)) for i, t in enumerate(texts)}
    sizes = {}
    for i, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len(words(t))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5)))
    target = filled(sizes, weights, 3)
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target[source]) and mine[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in mine) - target[source]) <= 16 * 6
    assert all(r.taken <= 3 * r.size for r in got)
    assert sorted(got) == sorted(mixing.mix_sources(table.repartition(5), block_words=16).collect())
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    for sizes in ((40, 9000, 9000), (30, 20, 10)):
        rows = [(10000 * s + k, "word " * 10, f"s{s}") for s, size in enumerate(sizes) for k in range(size // 10)]
        got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        for source, size in enumerate(sizes):
            mine = [r for r in got if r.source == f"s{source}"]
            assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(6, size / 15)


def test_urls_by_rules_and_list(spark):
    rules = [("org", "/", "allow"), ("a.org", "/es/", "block"), ("a.org", "/en/1", "block"), ("com", "/de/", "block"), (None, "/", "block")]
    urls = {
        "http://x.A.org/es/9?q#f": ("a.org/es/", "block"), "http://a.org/en/12": ("a.org/en/1", "block"), "http://ba.org/es/": ("org/", "allow"),
        "https://b.com/de/": ("com/de/", "block"), "https://b.com/fr?x=/de/": (None, "allow"), "ftp://bad.net/p?x": (None, "block"), "ftp://bad.net/q": (None, "allow"),
        "http://a.org": (None, "allow"), "a.org/es/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    listed = spark.createDataFrame([("bad.net", "/p"), ("a.org", "/zz"), (None, None)], "host string, path string")
    ruled = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, ruled, listed).collect()}
    assert got == dict(enumerate([*urls.values(), *urls.values()]))
    assert {r.verdict for r in url_filter.judge_urls(pages, ruled.limit(0), listed.limit(0)).collect()} == {"allow"}


def test_chats_read_back_from_their_windows(spark):
    control = "<|im_end|>\n<|im_start|>assistant \\ \\<| ok\\"
    rng = random.Random(3)
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], " ".join(["word"] * rng.randint(0, 90)) + control) for c in range(6) for t in range(12)]
    rows += [(7, 0, None, None), (7, None, "assistant", "late"), (7, 1, "assistant", "é" * 5000), (7, 1, "assistant", "é" * 5000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_chats(table, budget_tokens=300, history_tokens=100)
    for r in chat_format.read_chats(windows).collect():
        mine = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is None, x[1], x[2] or "", x[3] or ""))
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in mine]
        assert r.loss_text == "".join(x[3] or "" for x in mine if x[2] == "assistant")
    own = re.compile(r"<\|im_start\|>")
    for w in windows.collect():
        size = len(re.findall(r"\w+|[^\w\s]", chat_plain(w.formatted))) + 4 * len(own.findall(w.formatted))
        assert size <= 300 or len(own.findall(w.formatted[w.context_chars :])) == 1
        assert w.conv_id % 2 == 0 or w.conv_id == 7 or w.formatted.startswith("<|im_start|>system")
    assert chat_format.format_chats(table.limit(0)).count() == 0


def chat_plain(formatted):
    """The texts of a window without markers and escapes."""
    return " ".join(re.sub(r"(?s)\\(.)", r"\1", t) for t in re.findall(r"(?s)<\|im_start\|>[^\n]*\n(.*?)<\|im_end\|>", formatted))


def test_main_text_of_pages(spark):
    shell = '<html><head><title>t</title><style>p{}</style></head><body><nav><a>m</a></nav><div class="ad">buy</div>%s<footer>&copy; f</footer></body></html>'
    shared = "<div>read our weekly letter about nothing at all</div>"
    pages = {
        shell % "<article><h1>A &amp; B</h1><p>x <b>y</b>z\n w<br>v<script>if (a</p>)</script><section id='comments'>no</section><p>end</article>": "A & B x yz w v end",
        shell % f"<div>only one page says this</div>{shared}": "only one page says this",
        shell % f"{shared}<p>unique &lt;words&gt;</p>": "unique <words>",
        None: "", "": "", "plain &eacute; text": "plain é text", "<p": "",
    }
    table = spark.createDataFrame([(i, "http://h.org/a", h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, _page string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(table).collect()}
    assert {i: got[i] for i in range(6)} == dict(enumerate(list(pages.values())[:6]))
    assert html_text.extract_main_text(table.limit(0)).count() == 0


def test_mirrored_pages_and_phrases_keep_their_text(spark):
    body, phrase = prose(41, 3), "as far as we know today"
    long = " ".join(f"term{k}" for k in range(60))
    pages = {
        f"<p>{body[0]}</p><p>{body[1]}</p>": f"{body[0]} {body[1]}",
        f"<div><p>{body[0]}</p><p>{body[1]}</p></div>": f"{body[0]} {body[1]}",
        f"<p>one {phrase} is so</p><p>all rights of this site are reserved</p>": f"one {phrase} is so",
        f"<p>two {phrase} is not</p><p>all rights of this site are reserved</p>": f"two {phrase} is not",
        f"<p>three {long}</p>": "three", f"<p>four {long}</p>": "four",
    }
    table = spark.createDataFrame([(i, "http://h.org/a", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_main_text(table).collect()} == dict(enumerate(pages.values()))


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div class='content has-sidebar'><article>the text</article></div>", "the text"),
        ("<div class='sidebar'>menu<article>the text</article></div>", "the text"),
        ("<article>the text</article><div class='related'><article>teaser</article></div>", "the text"),
        ("<div><p class='notice'>old browser<p>the text<p>goes on</div>", "the text goes on"),
        ("<ul><li class='ad'>buy<li>one<ul><li>two</ul><li>three</ul>", "one two three"),
        ("<table><tr><td class='ad'>buy<td>one<tr><td>two</table>", "one two"),
        ("<article>the text<div class='comment-list'>so true</div><p id='cookieBanner'>we use cookies</p></article>", "the text"),
        ("<div class='site-footer'>f</div><div class='ad-slot'>buy</div><div id='disqus_thread'>me too</div><p class='admin header2'>the text</p>", "the text"),
        ("<div class='no-sidebar with-ads-left'>the text</div>", "the text"),
    ],
)
def test_marks_cover_their_own_element_only(html, text):
    blocks = html_text.page_blocks(html)
    wanted = "main" if any(zone == "main" for zone, _ in blocks) else "other"
    assert " ".join(t for zone, t in blocks if zone == wanted) == text


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    items = prose(9, 3, "ghijk")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ODD + prose(8, 30) + prose(8, 5) + [items[0]]
    table = spark.createDataFrame([(i, t, "aa", f"s{i % 2}", 1, "q") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int, score string")
    for start in (table, table.limit(0)):
        current = start
        for name, stage in corpus_pipeline.STAGES:
            current = stage(spark, current, str(tmp_path)).checkpoint()
            assert current.columns[: len(table.columns)] == table.columns
        left = {r.doc_id for r in current.collect()}
        assert not left & {0, 1, 2, len(texts) - 1}
        assert bool(left) == (start is table)


def test_pipeline_tells_rows_with_equal_or_missing_ids_apart(spark, tmp_path):
    import corpus_pipeline

    items, clean = prose(9, 3, "ghijk"), prose(31, 6)
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, clean[0]), (None, clean[1]), (None, "123"), (None, items[0]), (5, clean[2]), (5, clean[2]), (5, clean[3]), (6, clean[4]), (7, clean[4] + " end")]
    table = spark.createDataFrame([(i, t, "aa", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    stages = dict(corpus_pipeline.STAGES)

    def left(*names):
        current = table
        for name in names:
            current = stages[name](spark, current, str(tmp_path))
            assert current.columns == table.columns
        return sorted(((r.doc_id, r.text) for r in current.collect()), key=str)

    assert left("language_id") == sorted((r for r in rows if r[1] != "123"), key=str)
    assert left("exact_dedup") == sorted(set(rows), key=str)
    near = left("near_dedup")
    assert near.count((5, clean[2])) == 1 and {(None, clean[0]), (None, clean[1]), (5, clean[3])} <= set(near)
    assert left("decontaminate") == sorted((r for r in rows if r[1] != items[0]), key=str)
    mixed = stages["mix_sources"](spark, spark.createDataFrame([(1, "a b " * 64, "s")] * 4, "doc_id long, text string, source string"), str(tmp_path))
    assert [r.mix_words for r in mixed.collect()] == [128] * 4


def test_texts_stay_where_no_language_is_known(spark):
    import corpus_pipeline

    texts = [None, "", "12 !", "word", "слово", "字 1"]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {3, 4, 5}


def test_samples_hold_the_ids_with_the_smallest_hashes(spark):
    """A large class, a small one, repeated rows and an empty table."""
    rows = spark.range(30000).selectExpr("id AS _id", "IF(id % 1000 = 0, 'rare', 'common') AS lang")
    hashed = rows.withColumn("h", F.xxhash64("_id")).collect()
    for each in (1, 20, 100):
        expected = {(r["lang"], r["_id"]) for c in ("rare", "common") for r in sorted((r for r in hashed if r["lang"] == c), key=lambda r: r["h"])[:each]}
        found = sample_classes(rows.union(rows), "lang", each).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert sample_classes(rows.where("_id < 0"), "lang", 5).isEmpty()
