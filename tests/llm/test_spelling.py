"""Spelling variants against every pair of words, on made-up words."""

import random

import pytest

from pedalgrid.llm import spelling


def one_edit_by_table(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] == 1


def expected(counts, times=5):
    near = {w: [v for v in counts if one_edit_by_table(w, v)] for w in counts}
    best = {w: min(v, key=lambda o: (-counts[o], o)) if v else None for w, v in near.items()}
    forms = {w: f if f and counts[f] >= times * counts[w] else None for w, f in best.items()}
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, counts[w], len(near[w]), forms[w], counts[forms[w]] if forms[w] else None, root(w)) for w in counts}


def made_words():
    draw = random.Random(4)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(6, 9))) for _ in range(150)}
    long = "abcdefghij" * 30
    words |= {long, long + "k", long[:150] + "x" + long[151:], long[1:], "aaaaaaaa", "aaaaaaa", "aaaaaaaaa"}
    return {w: draw.choice([5, 6, 30, 200, 1500]) for w in sorted(words)}


@pytest.mark.parametrize("trie_words", [20_000, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, trie_words):
    """With few words to a trie, common beginnings are cut into parts that meet."""
    monkeypatch.setattr(spelling, "TRIE_WORDS", trie_words)
    counts = made_words()
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 9), ("short", 9), ("", 9)]
    words = spark.createDataFrame(rows, "word string, n bigint")
    found = spelling.with_roots(spelling.near_words(words)).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(counts)
    assert set(map(tuple, found)) == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Wheels wheels, WHEELS! ÉCOLES"), (2, "x" * 50 + " " + "wheels " * 40_000), (3, None), (4, ""), (None, "wheels")],
        "doc_id bigint, text string")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, least_count=1).collect()}
    assert found == {"wheels": 40_004, "x" * 50: 1, "Écoles": 1}


def test_one_character_is_left_out_of_one_word_in_199():
    import zlib

    left_out = 0
    for doc in range(2000):
        word, h = "pedals", zlib.crc32(f"{doc}:pedals".encode())
        found = spelling.thinned(word, zlib.crc32(f"{doc}:".encode()))
        left_out += found != word
        assert found == (word if h % 199 else word[:h % 6] + word[h % 6 + 1:])
    assert left_out


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling.with_roots(spelling.near_words(empty)).count() == 0
