"""Packing, token files and tool calls: exact round trips and full sequences."""

import json
import os

import numpy as np
import pytest

from tradepanel.llm import packing, range_coder, token_files
from tradepanel.llm.tokens import TokenIds
from tradepanel.llm.tool_calls import link_tool_calls
from tradepanel.session import scratch_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")


def expected_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(FOLDER, name)).encode(text or "", add_special_tokens=False).ids


def test_best_fit_decreasing_equals_the_plain_method():
    draw = np.random.default_rng(2)
    lengths = sorted(draw.integers(1, 101, 2_000).tolist(), reverse=True)
    rooms: list[int] = []
    for length in lengths:
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if not fits:
            rooms.append(100)
            fits = [len(rooms) - 1]
        rooms[min(fits, key=lambda i: rooms[i])] -= length
    steps = packing.plan({n: lengths.count(n) for n in set(lengths)}, 100)
    assert steps[:, 2].max() < len(rooms) <= -(-sum(lengths) // 100) + 20


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_ids_of_the_whole_text(name):
    encode = TokenIds(os.path.join(FOLDER, name))
    for text in ("", " ", "a   b\xa0c\xa0d", "a  b\u3000c", "x. y, z.\nq", "it's, 5. á. É,", "a\tb  c", "one two\none"):
        assert np.frombuffer(encode(text), "<u4").tolist() == expected_ids(name, text)


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together_and_keep_their_ids(name):
    """Made-up words; some letters come apart into a letter and a mark, which joins the stop behind it."""
    encode, handed = TokenIds(os.path.join(FOLDER, name)), []

    class Counting:
        def encode_batch_fast(self, texts, tokenizer=encode.tokenizer, **options):
            handed.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encode.tokenizer = Counting()
    letters = np.random.default_rng(8).choice(list("abcdeéßñλж"), (300, 7))
    text = " ".join(["".join(word) for word in letters] + ["aİ.", "\u0958.", "ab***", "x1"])
    assert np.frombuffer(encode(text), "<u4").tolist() == expected_ids(name, text)
    assert len(handed) < 20


@needs_tokenizers
def test_packed_sequences_have_no_gaps(docs, rows):
    pieces = packing.pack(packing.token_pieces(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), capacity=64), capacity=64).collect()
    texts: dict = {}
    bins: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(texts.get(p.doc_id, b"")) // 4
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
        bins.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text, _ in rows:
        assert np.frombuffer(texts[doc_id], "<u4").tolist() == expected_ids("byte_bpe_50k.json", text) + [0]
    for places in bins.values():
        ends = np.cumsum([0, *[length for _, length in sorted(places)]])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64


def test_range_coder_round_trip():
    draw = np.random.default_rng(4)
    ids = np.concatenate([draw.integers(0, 50_000, (3, 500)), draw.integers(0, 4, (3, 500)), np.zeros((1, 500), int)])
    counts = np.bincount(ids.ravel(), minlength=50_000)
    words, sizes = range_coder.encode(ids, counts)
    assert (range_coder.decode(words, sizes, 500, counts) == ids).all()
    assert sizes[6] < 10  # one id only
    assert sizes[3:6].max() < sizes[:3].min() / 2  # few ids against any


def test_large_vocabularies_and_fewer_bits_than_the_counts_alone():
    draw = np.random.default_rng(6)
    counts = np.zeros(262_144, int)
    ids = draw.choice([0, 7, 262_143], (2, 300))
    assert (range_coder.decode(*range_coder.encode(ids, counts), 300, counts) == ids).all()  # the counts may be off
    with pytest.raises(ValueError):
        range_coder.encode(ids, np.zeros(262_145, int))
    chance = 1 / np.arange(1, 5001)
    phrases = draw.choice(5000, (400, 4), p=chance / chance.sum())
    ids = phrases[draw.integers(0, 400, 64 * 256)].reshape(64, 1024)
    counts = np.bincount(ids.ravel(), minlength=50_000)
    share = counts[counts > 0] / ids.size
    _, sizes = range_coder.encode(ids, counts)
    assert 32 * sizes.sum() / ids.size < -(share * np.log2(share)).sum()


@needs_tokenizers
def test_token_files_round_trip(spark, docs, rows):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, os.path.join(FOLDER, "word_bpe_49k.json"), end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = expected_ids("word_bpe_49k.json", text) + [2]
        row = found[doc_id]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up calls: c needs b, which needs a; d and e need each other; f lacks its argument."""
    need = lambda other: json.dumps({"q": {"result_of": other}})
    calls = [(1, 5, "a", "ask", '{"q": "x"}'), (1, 1, "b", "ask", need("a")), (1, 0, "c", "ask", need("b")),
             (1, 2, "d", "ask", need("e")), (1, 3, "e", "ask", need("d")), (1, 4, "f", "ask", "{}"),
             (2, 0, "a", "other", None), (2, 1, None, "ask", "{}"), (1, 9, "a", "ask", '{"q": "late"}')]
    results = [(1, 6, "a", "A"), (1, 7, "b", "B"), (1, 8, "c", None), (1, 8, "z", "Z"), (1, 8, "f", "F")]
    schemas = {"ask": {"properties": {"q": {"type": "string"}}, "required": ["q"]}}
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id bigint, turn bigint, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, turn bigint, call_id string, content string"), schemas,
    ).collect()
    found = {(r.conv_id, r.call_id): r for r in linked}
    assert [found[1, k].level for k in "abcdef"] == [0, 1, 2, None, None, 0]
    assert [found[1, k].problem for k in "abc"] == [None] * 3
    assert found[1, "f"].problem == "missing argument q" and found[1, "z"].problem == "result without a call"
    assert found[2, "a"].problem == "unknown tool" and "circular" in found[1, "d"].problem
    assert found[1, "a"].message == '{"call":{"arguments":{"q":"x"},"id":"a","name":"ask"},"result":"A"}'
    assert len(linked) == 8 and found[1, "a"].copies == 2 and found[1, "z"].copies == 0


def test_tool_calls_without_a_conversation_and_with_odd_arguments(spark):
    """Made-up calls, one holding half of a surrogate pair."""
    arguments = {"a": '{"q": "\\ud800", "n": null}', "b": '{"n": 1.5}', "c": '{"deep": {"x": "no"}}', "d": '{"any": [1, "x"]}'}
    calls = spark.createDataFrame([(None, k, i, "t", v) for i, (k, v) in enumerate(arguments.items())], "conv_id bigint, call_id string, turn bigint, name string, arguments string")
    results = calls.selectExpr("conv_id", "turn", "call_id", "'R' as content")
    schema = {"properties": {"q": {}, "n": {"type": ["integer", "null"]}, "any": {"items": {"type": "integer"}},
                             "deep": {"properties": {"x": {"enum": ["yes"]}}}}}
    found = {r.call_id: r for r in link_tool_calls(calls, results, {"t": schema}).collect()}
    assert [found[k].problem for k in "abcd"] == [
        None, "argument n is no integer or null", "argument deep.x is none of the listed values", "argument any[1] is no integer"
    ]
    assert '"q":"\\ud800"' in found["a"].message
