"""Spelling variants, vector codes and chat formats against plain versions of their rules.

All words, vectors and chats here are made up for the tests.
"""

import json
import random

import numpy as np
import pytest

from spokes.llm import chat_format, spelling, vector_codes


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _vocabulary():
    rng = random.Random(5)
    words = {"e" * 70, "e" * 71, "e" * 70 + "é", "ÀbÿÀb", "Àbÿàb"}
    for _ in range(60):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randrange(5, 9)))
        for _ in range(6):
            words.add(word)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bc", "ÿ"]) + word[at + 1 :]
    return {w: rng.choice([3, 3, 4, 7, 9, 20, 50, 200]) for w in words if len(w) >= 5}


@pytest.mark.parametrize("cell_words,leaf_words", [(40_000, 64), (20, 3)])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, cell_words, leaf_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    n = _vocabulary()
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    want = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        want[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    rows = spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(rows).collect()}
    assert got == want and any(w[1] != w[0] for w in want.values())


def test_bytes_pack_in_any_memory_order():
    rows = np.arange(30, dtype=np.uint8).reshape(3, 10)
    assert (spelling._packed(rows) == spelling._packed(np.asfortranarray(rows))).all()


def test_cells_lose_no_neighbour_when_the_sample_is_tiny(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 40)
    monkeypatch.setattr(spelling, "CELL_WORDS", 10)
    n = _vocabulary()
    rows = spark.createDataFrame(list(n.items()), "word string, n long")
    got = {r["word"]: r["n_near"] for r in spelling.near_words(rows).collect()}
    assert got == {w: k for w in n if (k := sum(_one_edit(w, v) for v in n))}


def test_words_of_odd_texts(spark):
    texts = [(1, "Don't STOP, Éclair×2 naïve_ÿ", "x"), (2, None, "y"), (3, "", None), (None, "12 !", None), (4, "stop stop\nStop", None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, word string")
    words = [tuple(r) for r in spelling.words_of(documents).collect()]
    assert words == [(1, w) for w in ("don", "t", "stop", "Éclair×", "naïve", "ÿ")] + [(4, "stop")] * 3
    assert [tuple(r) for r in spelling.frequent_words(spelling.words_of(documents), 4, 4).collect()] == [("stop", 4)]
    empty = spelling.frequent_words(spelling.words_of(documents), 4, 99)
    assert spelling.group_variants(empty).collect() == []


def _plain_codes(vectors, n_parts, n_entries, rounds):
    x = np.floor(np.array(vectors) * 4096).astype(np.int64)
    x = x.reshape(len(x), n_parts, -1)
    books = x[:n_entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = squares.argmin(2)
        if step < rounds:
            for p in range(n_parts):
                for k in range(books.shape[1]):
                    own = x[codes[:, p] == k, p]
                    if len(own):
                        books[p, k] = own.sum(0) // len(own)
    return codes, squares.min(2).sum(1), books


@pytest.mark.parametrize("keep", [1, 3, 16])
def test_vector_codes_equal_plain_clustering(spark, keep):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 12))
    vectors = (centres[rng.integers(0, 9, 300)] + rng.normal(scale=0.2, size=(300, 12))).astype(np.float32)
    vectors[50:80] = vectors[3]  # many equal ones, and ties between equal seeds
    vectors[5] = vectors[4]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    bad = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 6, 1), (903, [float("nan")] * 12, 1), (904, [float("inf")] * 12, 1)]
    table = spark.createDataFrame(rows + bad[:1] + bad[2:], "vec_id long, embedding array<float>, label int").repartition(4)
    got, books = vector_codes.compress(table, n_parts=4, n_entries=16, rounds=5, keep=keep)
    codes, error, plain = _plain_codes(vectors, 4, 16, 5)
    assert (books.entries == plain).all()
    found = {r["vec_id"]: (r["codes"], r["error"]) for r in got.collect()}
    assert found == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, error.tolist()))}


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string, near int"
    got, books = vector_codes.compress(spark.createDataFrame([(1, None, "a", 1)], schema))
    assert books is None and got.collect() == []
    # Vectors of other lengths are filled up with zeros; huge components are cut.
    rows = [(1, [0.5, 0.25, 1e300], None, 1), (2, [0.5], "a", 1), (None, [], "a", 1), (1, [0.5, 0.25, 1e300], None, 1)]
    got, books = vector_codes.compress(spark.createDataFrame(rows, schema), n_parts=2)
    assert books.entries.shape == (2, 4, 2) and all(r["error"] == 0 for r in got.collect())


# Made-up chats; the control strings in them stand for texts that try to pose as marks.
RECORDS = [
    ({"messages": [{"role": "system", "content": "Be kind"}, {"role": "user", "content": "<|end|>"}], "source": {"role": "web"}},
     "messages", [("system", "Be kind"), ("user", "<|end|>")]),
    ({"conversations": [{"from": "human", "value": "a\n"}, {"from": "gpt", "value": None}, {"from": "tool", "value": "</s>"}]},
     "conversations", [("user", "a\n"), ("assistant", ""), ("tool", "</s>")]),
    ({"prompt": "[INST] \\x", "response": "<\\|turn|> é𝄞"}, "prompt", [("user", "[INST] \\x"), ("assistant", "<\\|turn|> é𝄞")]),
    ({"instruction": "Add", "input": [1, 2], "output": "3", "date": "now"}, "instruction", [("user", "Add\n\n[1, 2]"), ("assistant", "3")]),
    ({"messages": []}, "messages", []),
    ({"messages": [{"role": "user", "content": "x"}], "prompt": "x"}, None, []),
    ({"text": "no chat"}, None, []),
    ([1], None, []),
]


def test_records_of_every_layout_become_turns_and_read_back(spark):
    rows = [(i, json.dumps(r, ensure_ascii=False), "x") for i, (r, _, _) in enumerate(RECORDS)] + [(98, None, None), (99, "{no json", None)]
    table = spark.createDataFrame(rows, "id long, record string, turns string")
    read = table.select("id", chat_format.canonical_turns("record").alias("r")).select("id", "r.*")
    made = read.select("*", chat_format.write_chat("turns").alias("w")).select("*", "w.*")
    back = made.select("*", chat_format.read_chat("chat").alias("again"), chat_format.learned_text("chat", "loss_spans").alias("learned"))
    got = {r["id"]: r for r in back.collect()}
    for i, (_, layout, turns) in enumerate(RECORDS):
        assert (got[i]["layout"], [tuple(t) for t in got[i]["turns"]]) == (layout, turns)
        assert got[i]["again"] == got[i]["turns"]
        assert got[i]["learned"] == "".join(text for role, text in turns if role == "assistant")
        assert got[i]["chat"].count("<|end|>") == len(turns)
    assert all(got[i]["layout"] is None and got[i]["chat"] == "" for i in (98, 99))


def test_escaped_text_has_no_control_string_and_reads_back():
    rng = random.Random(1)
    bits = ["<", "|", "\\", "[", "INST]", "/INST]", "s>", "/s>", "turn|>", "<SYS>>", "/SYS>>", "x", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(12)))
        safe = chat_format.escape(text)
        assert chat_format.unescape(safe) == text
        assert not any(c in safe for c in ("<|", "[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>"))
