"""Quality counts against a plain loop over made-up documents."""

import random
import re

from ticklake.llm.quality import RULES, judge_quality, order_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_match_a_plain_loop(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a a a a a a a", "é ü # $ 𝒳\x0bx \x1c y", "x\n x\nx\n\n\nx",
             "same words in a row " * 3]
    for _ in range(60):
        words = [f"w{rng.randint(0, rng.choice([3, 500]))}{rng.choice(['', '', '#', '|'])}" for _ in range(rng.randint(0, 120))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\r\n"]) for w in words + words[: rng.randint(0, 30)]))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, words int, kept string")
    rows = judge_quality(docs).select("row.doc_id", "*").collect()
    assert {r.doc_id: tuple(r[2:8]) for r in rows} == {i: expected(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows)


def test_rules_keep_prose_and_reject_junk(spark):
    # Made-up prose and made-up junk.
    prose = " ".join(f"Sentence {i} tells {i * 2} things." for i in "abcdefghijklmnop")
    junk = ["word### " * 3 + " ".join(f"w{i}$$" for i in range(30)), " ".join(str(i) for i in range(50)),
            "\n".join(["again and again"] * 3 + [f"- {i} other" for i in range(3)]), "\n".join(f"- item {i}" for i in range(30)),
            "one one two two three three four four five five six six"]
    docs = spark.createDataFrame(list(enumerate([prose, *junk])), "doc_id long, text string")
    assert [r.kept for r in judge_quality(docs).orderBy("row.doc_id").collect()] == [True] + [False] * 5
    assert sorted(order_rules(docs, RULES)) == sorted(RULES)


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two three " * 40_000)], "doc_id long, text string")
    assert judge_quality(docs).first().n_repeat_words == 120_000
    assert judge_quality(docs.limit(0)).count() == 0
