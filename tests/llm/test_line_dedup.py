import itertools
import random

from pricetide.llm.components import connected_components
from pricetide.llm.line_dedup import drop_repeated_lines, plain, repeated_lines


def slow_components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 440)] + [(500, k) for k in range(501, 560)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame([*links, links[0], (None, 3)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == slow_components(nodes, links) and len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_up(draw, words=25):
    return " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randrange(3, 9))) for _ in range(words))


def test_similar_lines_go_and_others_stay(spark):
    # Lines made up for the test; some are repeated with a changed word.
    draw = random.Random(2)
    lines = [made_up(draw) for _ in range(60)]
    rows = []
    for k in range(120):
        words = lines[k % 60].split()
        if k >= 60 and k % 3:
            words[k % 20] = "changed"
        rows.append((k, "short\n" + " ".join(words) + "\n" + made_up(draw), "en"))
    rows += [(200, None, "x"), (201, "", "x"), (202, lines[3].upper() + "\n\n" + lines[3], None), (203, "z" * 100_000, "x"), (204, "z" * 90_000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, line string")
    every = [(d, k, plain(line)) for d, t, _ in rows for k, line in enumerate((t or "").split("\n")) if plain(line)]
    sets = [{t[k:k + 5] for k in range(len(t) - 4)} or {t} for _, _, t in every]
    links = [(a, b) for a, b in itertools.combinations(range(len(every)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = slow_components(range(len(every)), links)
    expected = {every[k][:2] for k in range(len(every)) if root[k] != k}
    assert {tuple(r) for r in repeated_lines(documents).collect()} == expected
    cleaned = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents).collect()}
    for doc_id, text, _ in rows:
        assert cleaned[doc_id] == (None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (doc_id, k) not in expected))
    assert drop_repeated_lines(documents.limit(0)).columns == documents.columns


def test_short_lines_go_too(spark):
    # Texts made up for the test.
    rows = [(1, "Yes\n\nRead more here\n-"), (2, "yes \n\nread  more here\nNo"), (3, "-\n\n-\nSubscribe to our news letter now"), (4, "Subscribe to our news letter now!\nno")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents).collect()}
    assert cleaned == {1: rows[0][1], 2: "\nNo", 3: "\nSubscribe to our news letter now", 4: ""}


def test_long_text_of_equal_lines_and_clashing_names(spark):
    # Made up for the test: each name is one that the operator might use itself.
    rows = [(1, "line of text\n" * 80_000 + "end", 5, 6, 7), (2, "another one", 5, 6, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, dropped int, dropped_from int, dropped_lines int")
    cleaned = drop_repeated_lines(documents)
    assert cleaned.columns == documents.columns
    assert sorted(tuple(r) for r in cleaned.collect()) == [(1, "line of text\nend", 5, 6, 7), (2, "another one", 5, 6, 7)]


def test_one_changed_word(spark):
    # Lines made up for the test: a word of four letters changes at the end, or
    # within lines that are long enough for it.
    draw, rows = random.Random(6), []
    for size in range(40, 121, 4):
        line = "".join(draw.choices("abcdefghilmnoprstu", k=size))
        at = size - 4 if size < 84 else size // 2
        rows += [(len(rows), line[:at - 1] + " word" + line[at + 4:]), (len(rows) + 1, line[:at - 1] + " else" + line[at + 4:])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in repeated_lines(documents).collect()) == list(range(1, len(rows), 2))
