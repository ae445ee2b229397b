import hashlib
import re

from pricetide.llm.fill_in_middle import move_middles, restore_texts

BLANKS = "\x20\x09-\x0d"
UNITS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")


def one_by_one(doc_id, text, seed=42, percent=50, suffix_first=80):
    """The same cuts, text by text."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["", None, " ", "\n\t ", "a", " a", "a ", "one two  three\n", "\x85é ß\x1c 日本語 🙂 \x00 x\xa0y", "< P> <", "a <P> b", "<", "<S", ">", "M> x <M", "\x0b\x0cword", "é" * 7 + " "]


def check(found, rows, **options):
    assert len(found) == len(rows)
    expected = sorted(((i, *one_by_one(i, t, **options), t or "") for i, t in rows), key=repr)
    assert sorted((tuple(r) for r in found), key=repr) == expected


def test_same_as_text_by_text(spark):
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(600)]
    rows += [(k, " ".join(f"w{j}<" for j in range(k % 90)) + " " * (k % 3)) for k in range(600, 900)] + [(5, "a b c")] * 3
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, output string, form string")
    check(restore_texts(move_middles(documents)).collect(), rows)
    check(restore_texts(move_middles(documents, 7, 100, 30)).collect(), rows, seed=7, percent=100, suffix_first=30)
    assert restore_texts(move_middles(documents.limit(0))).count() == 0


def test_very_long_text_among_short_ones(spark):
    rows = [(1, "a b"), (2, "wörd \n" * 1_000_000), (3, None), (4, "x" * 5_000_000), (6, " c d ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    check(restore_texts(move_middles(documents, percent=100)).collect(), rows, percent=100)


def test_null_doc_id(spark):
    documents = spark.createDataFrame([(None, "a b c d")], "doc_id long, text string")
    row = restore_texts(move_middles(documents, percent=100)).first()
    assert row["restored"] == "a b c d" and row["output"] == one_by_one("", "a b c d", percent=100)[-1]
