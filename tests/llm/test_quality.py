import re
from collections import Counter

from pricetide.llm.quality import count_text, judge, keep_good

PROSE = "the old boat went down to the quiet harbour and nobody saw it leave that night. "
TEXTS = [None, "", " \n ", "one", "a b c a b c a b c", "x x x x", "l1\n\nl1\n l1\nl2 \nl2 ", "## a|b $5 <i>\tÉté naïve x", "a\x1cb c\x0bd", "long " * 30000]


def slow_counts(text):
    """The same counts, read off their definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(x in lines[:k] for k, x in enumerate(lines)), len(inside)]


def test_counts_match_their_definition():
    for text in TEXTS:
        c = count_text(text)
        assert [c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words] == slow_counts(text), text and text[:50]


def made_up(k):
    words = [f"w{(k * 7919 + j * j * 31) % 997}" for j in range(90)]
    return " ".join(words[:45]) + ".\n" + " ".join(words[45:]) + "."


def test_rules_agree_on_noise_and_keep_prose(spark):
    # Texts made up for the test: prose, and the same with symbols or capitals.
    good = [(k, made_up(k), "en") for k in range(60)]
    bad = [(100 + k, made_up(k).replace(" ", "$$$ "), "en") for k in range(6)] + [(200 + k, made_up(k).upper().replace(" ", "!! "), "en") for k in range(6)]
    odd = [(300, None, None), (301, "", "x"), (1, made_up(1), "en")]
    documents = spark.createDataFrame(good + bad + odd, "doc_id long, text string, votes string")
    kept = sorted(r["doc_id"] for r in judge(documents).where("kept").collect())
    assert kept == sorted([k for k in range(60)] + [1])
    assert sorted(r["doc_id"] for r in keep_good(documents).collect()) == kept
    assert judge(documents.limit(0)).count() == 0 and keep_good(documents.limit(0)).columns == documents.columns
