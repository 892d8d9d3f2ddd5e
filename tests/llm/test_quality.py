"""Quality figures against plain Python on small texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from skytiles.llm.quality import QualitySpec, quality_figures, quality_filter


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def texts():
    rows = [f"Common  banner line for all\nown text {i} " + " ".join(f"é{i}x{k}" for k in range(12)) for i in range(30)]
    rows += ["common banner LINE for all", "Common banner line for all\nfew words", None, "", " \n ", "a b c d e a b c d e f g h i j", "#*$ <> é\n#*$ <> é\n\n\nx"]
    rows += ["one two three four five six seven eight nine ten eleven"] * 15 + [" ".join(f"w{i}" for i in range(30000)) + " w1 w2 w3 w4 w5 w6"]
    return rows


def test_figures_equal_plain_python(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, None if i % 2 else "h") for i, t in enumerate(rows)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_figures(docs).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        assert tuple(found[i])[1:7] == plain(text), text


def test_boilerplate_is_removed_and_depleted_documents_go(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "h", 7) for i, t in enumerate(rows)], "doc_id long, text string, source string, _host int")
    kept = {r.doc_id: r.text for r in quality_filter(docs).collect()}
    assert all(kept[i].startswith(f"own text {i}") for i in range(30))
    assert 30 not in kept and 31 not in kept
    copies = [i for i, t in enumerate(rows) if t and t.startswith("one two three")]
    assert all(i in kept for i in copies), "exact copies of an article are no boilerplate"


def test_near_copies_of_an_article_are_no_boilerplate(spark):
    article = [[f"line{k}word{i}" for i in range(40)] for k in range(4)]
    rows = ["\n".join(" ".join(line) for line in article)]
    for i in range(30):  # each copy has one word changed
        copy = [list(line) for line in article]
        copy[i % 4][i] = f"edit{i}"
        rows.append("\n".join(" ".join(line) for line in copy))
    rows += [" ".join(f"other{i}x{k}" for k in range(20)) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(rows)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality_filter(docs).collect()} == dict(enumerate(rows))


def test_lines_of_few_among_many_documents_are_removed(spark):
    own = [" ".join(f"own{i}x{k}" for k in range(12)) for i in range(400)]
    rows = [f"Read more on our front page\n{t}" if i < 12 else t for i, t in enumerate(own)]
    rows.append("Read more on our front page\n" * 2 + "one two three four five six")
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(rows)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality_filter(docs).collect()} == dict(enumerate(own))
    assert {r.doc_id for r in quality_figures(docs).where("kept").collect()} == set(range(400))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_figures(empty, QualitySpec()).count() == 0 and quality_filter(empty).count() == 0
