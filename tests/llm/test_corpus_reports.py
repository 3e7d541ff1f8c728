"""Shared lines, source divergence and conversation repair over small made-up tables."""

import heapq
import random
from string import ascii_letters

import duckdb
import numpy as np
import pytest

from bundlelytics.llm import chatrepair, commonlines, sourceaudit


def rows_of(docs, sql):
    """The rows of reference SQL over a small table of documents."""
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return sorted(con.execute(sql).fetchall())


def test_common_lines_match_sql(spark):
    rng = random.Random(1)
    pool = ["Share this", " share THIS \t", "", "  ", "é", "É", *ascii_letters[:30]]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randint(1, 9))), "x") for k in range(60)] + [(60, None, "x"), (61, "", None), (62, "menu\n" * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string")
    out = commonlines.drop_common_lines(docs)
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    found = {r.doc_id: r for r in out.collect()}
    want = {r[0]: r[1:3] for r in rows_of(docs, commonlines.COMMON_LINES_SQL)}
    assert {k: (r.n_lines, r.n_dropped) for k, r in found.items()} == want and sum(r.n_dropped for r in found.values()) > 50
    assert found[60].text is None and found[62].text == "menu\n" * 3000
    assert commonlines.drop_common_lines(docs.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 12 + [(None, "c\nd")] * 12 + [(None, f"e\n{k}") for k in range(10)], "doc_id bigint, text string")
    texts = [r.text for r in commonlines.drop_common_lines(docs).collect()]
    assert texts.count("a\nb") == 12 and texts.count("c\nd") == 12 and sorted(texts)[:10] == [str(k) for k in range(10)]


def test_source_divergence_matches_sql(spark, monkeypatch):
    monkeypatch.setattr(sourceaudit, "BLOCK", 3)  # several blocks of terms and sources
    rng = random.Random(2)
    words = ["the", "The", "naïve", "don't", "x1y", "日本", *("w" + a for a in ascii_letters[:20])]
    rows = [(k, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=20)), rng.choice(["en", "de", None]), rng.choice("abcdefg")) for k in range(400)]
    rows += [(400, None, "en", "empty"), (401, "alone", "fr", None), (402, "alone", "fr", "b"), (403, "1 2", "", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = sorted(map(tuple, sourceaudit.source_divergence(docs.withColumn("value", docs.text)).collect()))
    assert found == rows_of(docs, sourceaudit.SOURCE_DIVERGENCE_SQL) and len(found) > 200
    assert sourceaudit.source_divergence(docs.limit(0)).count() == 0


def test_joint_tables_give_summed_differences():
    prices = np.random.default_rng(1).integers(0, 9, (30, 7)) * 10**9
    assert (sourceaudit.joint_differences(prices[:, :4], prices) == np.abs(prices[:, :4, None] - prices[:, None]).sum(axis=0)).all()


def cheapest(turns):
    """The cheapest edits of turns (role, text, fault) by trying all, and the turns they leave."""
    follows, queue, seen = {"": "su", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, [tuple(t) for t in out]
        if (at, last) in seen:
            continue
        seen.add((at, last))
        ways = [(2, "I", at, r, ((r, ""),)) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            late = int(fault == "truncated")
            ways.append((3, "D", at + 1, None, ()))
            if fault not in ("blank", "duplicate"):
                ways += [(late, "K", at + 1, role, ((role, text),))] + [(2 + late, "R", at + 1, r, ((r, text),)) for r in ("user", "assistant")]
        for more, edit, then, role, left in ways:
            if role is None or role[:1] and role[0] in follows[last]:
                heapq.heappush(queue, (cost + more, audit + edit, then, last if role is None else role[0], out + left))


def test_repaired_conversations_are_the_cheapest(spark):
    """Made-up chat turns with all kinds of faults."""
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut off", " \n", "Why? ", None, "So"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choices(roles, [5, 5, 1, 1, 1])[0], f"{rng.choice(texts)}" if rng.random() < 0.9 else None) for c in range(150) for _ in range(rng.randint(1, 9))]
    rows += [(999, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(2000)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, place int")
    report, repaired = chatrepair.repair_conversations(turns)
    faults, left = {}, {}
    for r in sorted(chatrepair.turn_faults(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        faults.setdefault(r.conv_id, []).append((r.role, r.text, r.fault))
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: (r.cost, r.audit, left.get(r.conv_id, [])) for r in report.collect()}
    assert found == {c: cheapest(t) for c, t in faults.items()} and found[999][0] == 0
    assert chatrepair.repair_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("texts, faults", [(["Hi.", "Hi.", " ", "Hi"], [None, "duplicate", "blank", "truncated"])])
def test_first_fault_of_a_turn_counts(spark, texts, faults):
    turns = spark.createDataFrame([(1, k, "user", t) for k, t in enumerate(texts)], "conv_id bigint, turn bigint, role string, text string")
    found = sorted(chatrepair.turn_faults(turns).collect(), key=lambda r: r.place)
    assert [r.fault for r in found] == faults and [r.illegal for r in found] == [False, True, True, True]
