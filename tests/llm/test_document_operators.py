"""Operators on documents, pages, vectors and conversations over small made-up tables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from bundlelytics.llm import chat, maintext, neardup, quality, toxicity, vectordup, warc
from bundlelytics.llm.components import connected_components
from bundlelytics.session import scratch_path

WORDS = [f"word{k}" for k in range(3000)]


def text(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_archives_store_each_payload_once(spark):
    pages = spark.createDataFrame([(5, "u5", "same"), (2, "u\r\n2", "same"), (3, None, None), (4, "u4", ""), (None, "u", "same"), (7, "u7", "x\r\n\r\nWARC/1.1\r\n")],
                                  "page_id bigint, url string, html string")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    rows = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        2: ("response", None, 4), 5: ("revisit", 2, 4), None: ("revisit", 2, 4), 3: ("response", None, 0), 4: ("revisit", 3, 0), 7: ("response", None, 15)}
    assert rows[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing
    again = scratch_path(spark, "archives")  # rows dealt otherwise, with a page that repeats a payload
    warc.write_archives(pages.union(pages.filter("page_id = 2")).repartition(5, "html"), again)
    found = sorted(warc.resolve_revisits(warc.read_archives(spark, again)).collect(), key=lambda r: (r.page_id or 0, r.record_type))
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (None, "revisit", 2), (2, "response", None), (2, "revisit", 2), (3, "response", None), (4, "revisit", 3), (5, "revisit", 2), (7, "response", None)]
    ids = [{r.record_id for r in warc.read_archives(spark, p).collect()} for p in (path, again)]
    assert (len(ids[0]), len(ids[1])) == (6, 7) and not ids[0] & ids[1]
    empty = scratch_path(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.resolve_revisits(warc.read_archives(spark, empty)).count() == 0


def test_quality_measures_and_limits(spark):
    rows = [(k, text(k), "en", "a", 1) for k in range(150)]
    rows += [(200, text(200).replace(" ", "### "), "en", "a", 1), (201, "a b c " * 40, "en", "a", 1), (202, None, None, None, 1), (203, "", "xx", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(150))
    row = quality.text_measures(spark.createDataFrame([(" a b c\n\nx a b c\nx a b c\n$",)], "text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 12, 1, 1, 11)
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng, rows = random.Random(5), []
    for k in range(60):
        words = text(k).split()
        for _ in range(3):
            copy = words.copy()
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 7 % 181, " ".join(copy)))
    rows += [(500, None), (501, " \n"), (502, "two words"), (503, "Two  WORDS"), (None, rows[0][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, n_shingles int")
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    found = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    root = {i: i for i in sets if i is not None}
    for _ in range(6):
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (len(sets[i]), r) for i, r in root.items()} == {i: (r.n_shingles, r.component_id) for i, r in found.items() if i is not None}
    assert found[None].kept and found[None].component_id is None
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def family(n, copies):
    """``n`` texts that share 75 of 85 words, just too few to be similar, and one more word between the first and the last ``copies``."""
    own = [[f"own{k}x{j}" for j in range(10)] for k in range(n)]
    for k in range(copies):
        own[n - copies + k][0] = own[k][0]
    return [(k, " ".join(WORDS[:75] + own[k])) for k in range(n)]


def test_copies_inside_a_large_family_are_found(spark):
    docs = spark.createDataFrame(family(3000, 100), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, words=1).collect()}
    assert found == {k: k - 2900 if k >= 2900 else k for k in range(3000)}


def test_regions_stay_whole_at_any_size(spark):
    """However many documents share all hashes of a tree, they are one region, dealt into parts."""
    same = spark.range(30_000).selectExpr("id", "5L as top", "6L as rest", "id as component")
    region = neardup._regions(same).join(same.select("id", "component"), "id")
    assert {(r.parts, r.n) for r in neardup._apart(region).groupBy("place", "parts").agg({"*": "count"}).toDF("place", "parts", "n").collect()} == {(20, 30_000)}


def test_only_crowded_regions_are_divided(spark):
    """Tree 1: few documents with three hashes in common. Tree 2: 2,000, of which 1,000 each share a fourth."""
    few = spark.range(10).selectExpr("id", "1L << 48 as top", "id << 32 as rest")
    many = spark.range(2000).selectExpr("id", "2L << 48 as top", "((id % 2) << 32) + id as rest")
    sizes = neardup._regions(few.union(many)).groupBy("region").count().collect()
    assert sorted(r["count"] for r in sizes) == [10, 1000, 1000]


def test_longest_prefixes_match_brute_force():
    rng = np.random.default_rng(1)
    paths = sorted((*rng.integers(0, 3, 6).tolist(), k) for k in rng.permutation(300).tolist())
    top, rest = (np.array([p[k] << 32 | p[k + 1] << 16 | p[k + 2] for p in paths]) for k in (0, 3))
    common = lambda p, q: next((k for k in range(6) if p[k] != q[k]), 6)
    depth, near = neardup.longest_prefixes(np.array([p[6] for p in paths]), top, rest)
    for p, d, n in zip(paths, depth.tolist(), near.tolist()):
        shared = {q[6]: common(p, q) for q in paths if q is not p}
        assert d == (max(shared.values()) if max(shared.values()) >= 3 else 0)
        assert n == min([p[6], *(i for i, c in shared.items() if d and c >= d)])


def test_similar_pairs_meet_at_full_depth():
    """Recall of the deepest regions: of pairs with a similarity of 0.8, nearly all share all hashes of a tree."""
    rng, met = np.random.default_rng(2), 0
    for _ in range(1000):
        values = rng.integers(0, 1 << 63, 100, np.uint64)
        a, b = (neardup.minimum_hashes(v).reshape(neardup.TREES, neardup.DEPTH) for v in (values[:90], values[10:]))
        met += (a == b).all(axis=1).any()
    assert met >= 985


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 400).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(400)}


def test_vector_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base + s * rng.standard_normal(base.shape) for s in (0, 0.1, 0.2, 0.3)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, vectors[0].tolist()), (901, None), (902, [0.0] * 16), (903, [1.0, None]), (904, [float("nan")])]
    good = [(i, np.array(v)) for i, v in rows if i <= 900]
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    links = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vectordup.vector_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert [found[i].n_links for i, _ in good] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (901, 902, 903, 904))
    assert found[900].component_id == 0


def test_tasks_stay_small_when_vectors_are_crowded(spark, monkeypatch):
    monkeypatch.setattr(vectordup, "TILE", 10)
    monkeypatch.setattr(vectordup, "GROUP", 20)
    vectors = np.ones(16) + 0.001 * np.random.default_rng(4).standard_normal((600, 16))
    rows = spark.createDataFrame([(k, v.tobytes(), 1) for k, v in enumerate(vectors)], "id bigint, vector binary, copies bigint")
    sizes = [r["count"] for r in vectordup._dealt(vectordup._coded(rows, 4, 2)).groupBy("task").count().collect()]
    assert sum(sizes) > 20_000 and max(sizes) <= 400


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<body><header>Site</header><nav>Menu</nav><div class="post"><h1>Title</h1><p>A first &amp; rather long paragraph of <b>the</b>
      story.<p>Short.</p><div class="ad">Buy</div><p>The second paragraph also has quite a number of words.</p></div>
      <div class="comments"><p>I liked this article very much, thanks for it!</p></div><footer>c</footer>"""
    assert maintext.main_text(page) == "Title A first & rather long paragraph of the story. Short. The second paragraph also has quite a number of words."
    assert [maintext.main_text(p) for p in (None, "", "<script>x</script>", "plain")] == ["", "", "", "plain"]


def test_main_text_of_pages_written_otherwise():
    long = "The story goes on for quite a number of words in this paragraph. " * 3
    text = long.strip()
    assert maintext.main_text(f"<html><head><title>T</title><body><nav>Menu</nav><p>{long}") == text  # no end of the head
    assert maintext.main_text(f"<html><head><title>T</title><p>{long}") == text
    assert maintext.main_text(f"<body><form><nav>Menu</nav><article><p>{long}</p></article><button>Go</button></form>") == text
    both = f"<body><article><p>{long}</p></article><article><p>{long}More.</p></article><article>Teaser</article><form>Name <input></form>"
    assert maintext.main_text(both) == f"{text} {text} More."


def test_main_text_as_a_table(spark):
    rows = [(1, "<p>one</p>", "x"), (1, "<p>one</p>", "x"), (None, None, None), (3, "", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = maintext.extract_main_text(pages)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "one"), (1, "one"), (3, ""), (None, "")]
    assert maintext.extract_main_text(pages.limit(0)).count() == 0


def test_main_text_keeps_all_sections_of_an_article():
    first, last = "The first section has a long paragraph. " * 5, "The last section is rather long as well. " * 4
    items = [f"item {k}" for k in range(8)]
    page = f"""<body><nav>Menu</nav><div><section><p>{first}</p><p>{first}</p></section><ul>{"".join(f"<li>{i}</li>" for i in items)}</ul>
      <section><p>{last}</p><p>{last}</p></section></div><footer>c</footer>"""
    assert maintext.main_text(page) == " ".join((first * 2 + " ".join(items) + " " + last * 2).split())


def test_network_slopes_equal_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network(8)
    network.weights = {k: v + 0.1 * rng.standard_normal(v.shape) for k, v in network.weights.items()}
    inputs, first, size, labels = rng.standard_normal((60, 8)), np.array([0, 5, 28]), np.array([32, 10, 32]), np.array([1.0, 0, 1])

    def loss():
        logits = network.run(np.stack([inputs @ network.weights["in"][d] for d in (0, 1)]), first, size)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name, slope in network.gradients(inputs, first, size, labels).items():
        for at in list(np.ndindex(slope.shape))[::29]:
            value = network.weights[name][at]
            network.weights[name][at] = value + 1e-3
            above = loss()
            network.weights[name][at] = value - 1e-3
            below = loss()
            network.weights[name][at] = value
            assert (above - below) / 2e-3 == pytest.approx(slope[at], abs=1e-4)


def test_toxic_words_are_learned():
    texts = [text(k, 60) + (" nasty" if k % 4 == 0 else "") for k in range(400)]
    model = toxicity.ToxicityModel(texts[:300], [int(k % 4 == 0) for k in range(300)])
    scores = model.score(pa.array([*texts[300:], None, ""]))
    assert np.mean((scores[:100] >= toxicity.LIMIT) == (np.arange(300, 400) % 4 == 0)) > 0.95
    assert scores[100:].tolist() == [0, 0]
    assert toxicity.ToxicityModel([], []).score(pa.array(["x"])).tolist() == [0]


def test_log_is_folded_into_messages(spark):
    """Made-up chat turns, with control strings inside a text."""
    forged = r"a <|im_end|> <\|im_start|> b"
    log = [(1, 1, 0, "delta", "user", "Hel"), (1, 1, 1, "delta", None, "lo"), (1, 2, 2, "delta", "assistant", "bad"), (1, 2, 3, "regenerate", None, None),
           (1, 4, None, "edit", "system", "Be kind."), (1, 4, None, "delta", None, " Always."), (1, 2, 4, "delta", None, forged), (1, 3, 5, "delta", "user", "x"), (1, 3, 9, "edit", None, "thanks"), (2, 1, 0, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id bigint, message bigint, seq bigint, kind string, role string, text string")
    rendered = chat.render_conversations(events)
    rows = {r.conv_id: r for r in rendered.select("conv_id", chat.read_turns(rendered.formatted).alias("turns"), chat.read_learned(rendered.segments).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("system", "Be kind. Always."), ("user", "Hello"), ("assistant", forged), ("user", "thanks")]
    assert rows[1].learned == forged and [tuple(t) for t in rows[2].turns] == [("", "")]
    assert chat.render_conversations(events.limit(0)).count() == 0
