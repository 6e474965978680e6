"""Operators on small made-up rows: brute force, round trips and odd input."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.llm import chat, contamination, language_model, mixture, near_duplicates, privacy, quality
from salesflow.llm import token_store, toxicity, vector_search

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, different for every seed."""
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, 0, "x") for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    return [" ".join(base), " ".join(base).upper(), " ".join(near), None, "", " \n\t", "one", "one", "a b c d",
            "x" * 70_000 + " end", " ".join(prose(2, 5000)), "é ü 　 <|endoftext|> it's", " ".join(near)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<>[]\\/|sINTSY ok"))
def test_escaped_text_comes_back_and_holds_no_control_string(text):
    shown = chat.escape(text)
    assert chat.unescape(shown) == text
    assert not re.search(r"</?s>|\[/?INST\]|<</?SYS>>|<\|", shown)


def test_turn_spans_and_rewritten_history():
    turns = [chat.Turn(i, r, t) for i, (r, t) in enumerate([("user", "a"), ("assistant", "b"), ("user", "c")])]
    found = list(chat.spans(chat.tagged_template, turns))
    assert "".join(text for text, _ in found) == chat.tagged_template(turns)
    assert not any(rewrites for _, rewrites in found)
    forgetful = lambda ts: "".join("." if t.role == "assistant" and t is not ts[-1] else t.text for t in ts)
    assert [rewrites for _, rewrites in chat.spans(forgetful, turns)] == [False, False, True]


def test_a_template_may_move_the_system_turn(spark):
    def moving(turns):
        last = max((t.position for t in turns if t.role == "user"), default=None)
        system = "".join(f"({t.text})" for t in turns if t.role == "system")
        return "".join(f"{system if t.position == last else ''}[{t.text}]" for t in turns if t.role != "system")

    # Made-up turns.
    rows = [(1, i, role, f"text {i}") for i, role in enumerate(["system", *["user", "assistant"] * 3])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.format_conversations(turns, moving).orderBy("position").collect()
    assert [r.rewrites_history for r in got] == [False, False, False, True, False, True, False]
    assert got[5].formatted == "[text 3][text 4](text 0)[text 5]"


def test_conversations_with_nulls_and_ties(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "</s>"), (1, 1, "assistant", "</s>"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 8, 1, 0)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, odd_texts):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, odd_texts)).collect()}
    assert {d: r.component_id for d, r in got.items() if not r.kept} == {1: 0, 2: 0, 7: 6, 12: 0}
    assert [got[d].n_shingles for d in (0, 3, 4, 5, 6, 8)] == [196, 0, 0, 0, 1, 1]
    assert near_duplicates.near_duplicate_groups(documents(spark, odd_texts).limit(0)).count() == 0


def test_leaks_need_the_whole_item(spark):
    item = prose(3, 40)
    texts = [" ".join([*prose(4, 90), *item, *prose(5, 90)]), " ".join(item[:20]), None, "", " ".join(prose(6, 300))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    found = contamination.leaked_items(documents(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 7)]
    assert contamination.leaked_items(documents(spark, texts), items.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, odd_texts):
    docs = documents(spark, [*odd_texts, *(" ".join(prose(i, 50 + i)) for i in range(60))])
    mix = mixture.mixture(docs, shard_words=1000)
    assert mix.columns[: len(docs.columns)] == docs.columns
    sizes = docs.select("source", mixture.word_count("text").alias("size"))
    target = {r.source: r for r in mixture.source_targets(sizes).collect()}
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum("mix_taken").alias("n")).collect()}
    assert taken.keys() == target.keys()
    assert all(abs(taken[s] - t.target) <= 1 and t.target <= 2 * t.source_size for s, t in target.items())
    assert mixture.mixture(docs.limit(0)).count() == 0


def test_shards_share_blocks_exactly(spark):
    quotas = spark.createDataFrame([(1, 5), (2, 500), (3, 0)], "source_no int, n long")
    rows = mixture.shard_quotas(quotas, 4).toPandas()
    assert rows.groupby("source_no").n.sum().to_dict() == {1: 5, 2: 500, 3: 0}
    assert set(rows.groupby("shard").n.sum()) <= {126, 127}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=1200))
def test_every_id_is_read_alone_and_together(ids):
    codes = token_store.encode_ids(np.array(ids, dtype=np.uint32))
    assert token_store.decode_ids(codes).tolist() == ids
    assert [token_store.id_at(codes, i) for i in range(len(ids))] == ids


def test_stored_tokens_match_the_tokenizer(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = token_store.write_token_store(documents(spark, odd_texts), str(tmp_path / "ids"), path, segment_tokens=500)
    start, plain = 0, Tokenizer.from_file(path)
    for row, text in zip(token_store.stored_documents(stored).orderBy("doc_id").collect(), odd_texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    random = np.random.default_rng(5)
    points = np.floor(random.normal(0, 40, (900, 6)))
    points[100:400] = points[100]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got = vector_search.nearest(rows, F.col("vec_id") % 90 == 0, k=7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 900, 90):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert [tuple(r) for r in got] == want
    assert vector_search.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_personal_data_and_telling_words(spark):
    # Invented addresses and a well-known test card number.
    texts = [f"call Zorro at u{i}@example.org now" for i in range(30)] + ["call now"] * 30
    texts += ["4111 1111 1111 1111, 10.0.0.256 10.0.0.1 +1 (23) 456-78901", None, "", "a@b.c_x@d.e"]
    found = {r.doc_id: r for r in privacy.personal_data(documents(spark, texts)).collect()}
    assert found[0].sanitised == "call [REMOVED] [REMOVED] [EMAIL] now"
    assert [s.kind for s in found[60].base] == [2, 1, 3]
    assert [(s.start, s.end) for s in found[63].base] == [(0, 5), (5, 11)]
    assert 30 not in found and 61 not in found


def labelled(spark, texts, name, labels):
    return documents(spark, texts), spark.createDataFrame(list(enumerate(labels)), f"doc_id long, {name} int")


def test_pairs_of_terms_count_beyond_their_sum(spark):
    """Only both words together are toxic (made-up words)."""
    random = np.random.default_rng(3)
    a, b = random.integers(0, 2, (2, 1200))
    texts = [" ".join([*prose(i, 5), *["blarg"] * x, *["zonk"] * y]) for i, (x, y) in enumerate(zip(a, b, strict=True))]
    docs, labels = labelled(spark, texts, "toxic", (1 - (a ^ b)).tolist())
    model = toxicity.train(docs, labels)
    scores = model.scores(pa.array(["blarg zonk", "blarg", "zonk", None, ""]))
    assert min(scores[0], scores[3], scores[4]) > 0.5 > max(scores[1:3])
    kept = toxicity.toxicity_scores(docs, model)
    assert kept.columns == docs.columns and kept.count() == 1200
    assert toxicity.train(docs.limit(0), labels).scores(pa.array(["x"])).tolist() == [0.5]


def test_quality_of_unseen_texts(spark):
    texts = [" ".join(prose(i, 60)) if i % 2 else " ".join(["spam!!"] * (40 + i % 30)) for i in range(400)]
    docs, labels = labelled(spark, texts, "quality", [i % 2 for i in range(400)])
    model = quality.train(docs, labels.where("doc_id < 300"))
    scores = [r.score for r in quality.quality_scores(docs.where("doc_id >= 300"), model).orderBy("doc_id").collect()]
    assert min(scores[1::2]) > 0.7 > max(scores[::2])
    assert np.isfinite(model.scores(quality.measures(pa.array(["", None])))).all()


def test_seen_passages_are_likelier_and_counts_are_exact(spark, odd_texts):
    docs = documents(spark, [*odd_texts, *(" ".join(prose(1, 200)) for _ in range(30)), " ".join(prose(99, 200))])
    got = {r.doc_id: r for r in language_model.text_scores(docs, F.col("doc_id") < 43).collect()}
    assert got[0].score > got[43].score and got[43].n_known == 1
    assert (got[3].n_tokens, got[4].n_tokens, got[0].n_tokens) == (1, 1, 201)
    assert all(np.isfinite(r.score) and r.score < 0 for r in got.values())


def shuffled(seed: int, n: int) -> str:
    """Words of a made-up vocabulary of 2,000 in random order."""
    return " ".join(f"v{x}" for x in np.random.default_rng(seed).integers(0, 2000, n))


def test_many_contexts_do_not_blur_each_other(spark):
    docs = documents(spark, [shuffled(i % 200, 1000) for i in range(800)])
    got = language_model.text_scores(docs, F.col("doc_id") < 600).where("doc_id >= 600")
    assert got.agg(F.sum("score") / F.sum("n_tokens")).first()[0] > -1.2


def test_every_text_learned_from_is_likelier_than_new_ones(spark):
    docs = documents(spark, [shuffled(i, 300) for i in range(620)])
    got = language_model.text_scores(docs, F.col("doc_id") < 600).select("doc_id", "score").collect()
    assert min(r.score for r in got if r.doc_id < 600) > max(r.score for r in got if r.doc_id >= 600)


def test_contexts_of_common_words_may_lie_in_several_parts(spark, monkeypatch):
    docs = documents(spark, [shuffled(i % 50, 300) for i in range(100)])
    scores = lambda: [r.score for r in language_model.text_scores(docs, F.col("doc_id") < 80).orderBy("doc_id").collect()]
    monkeypatch.setattr(language_model, "SPLIT_TOKENS", 5)
    monkeypatch.setattr(language_model, "HELD_BACK", 1 << 40)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    split = scores()
    monkeypatch.setattr(language_model, "SPLIT_TOKENS", 1 << 21)
    assert np.allclose(split, scores(), rtol=1e-6)


def test_packed_counts_are_not_compressed_again(spark, monkeypatch):
    """Parquet would compress each task's rows in one piece, in buffers that executors keep."""
    kept, written = {}, language_model.written
    monkeypatch.setattr(language_model, "HELD_BACK", 2)
    monkeypatch.setattr(language_model, "written", lambda df, name, *a, **k: kept.setdefault(name, written(df, name, *a, **k)))
    docs = documents(spark, [" ".join(prose(i, 300)) for i in range(60)])
    assert language_model.text_scores(docs, F.col("doc_id") < 50).count() == 60
    packed = {"text-blocks", "word-contexts", "tuning-odds", "letters", "letter-counts", "letter-odds"}
    for name in packed:
        parts = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in kept[name].inputFiles()]
        columns = [m.row_group(g).column(c) for m in parts for g in range(m.num_row_groups) for c in range(m.num_columns)]
        assert {c.compression for c in columns} == {"UNCOMPRESSED"}, name


def _peak_bytes(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_word_probabilities_need_little_memory_beside_their_result():
    n = 1 << 20
    code = language_model._bits_of(np.arange(n) % 60_000 + 1)
    odds, places = np.zeros((language_model.CODE_BITS, 1), dtype=np.int16), np.zeros(n, dtype=np.int64)
    words = language_model.Stream(code, [places] * 3, 0, [odds] * 3)
    assert _peak_bytes(lambda: language_model.Mixer.untuned().log_probability(words)) < 8 * n + (16 << 20)


def test_letters_are_counted_in_slices_with_the_same_sums():
    spelled = [f"word{i:x}" for i in range(150_000)]
    words = pa.table({"key": pa.array(range(len(spelled))), "word": pa.array(spelled, pa.binary())})
    assert _peak_bytes(lambda: language_model._distinct(words)) < 64 << 20
    keys, n = language_model._distinct(words)
    ((_, _, letters),) = language_model._letters(words, 1 << 30)
    whole = [np.unique(k, return_counts=True) for k in letters.keys]
    assert np.array_equal(keys, np.concatenate([k for k, _ in whole]))
    assert np.array_equal(n, np.concatenate([n for _, n in whole]))


def test_slices_of_keys_hold_whole_contexts(monkeypatch):
    monkeypatch.setattr(language_model, "SYMBOLS_AT_ONCE", 10)
    context = np.repeat(np.arange(6, dtype=np.uint64), [3, 25, 4, 4, 4, 1])
    keys = context << np.uint64(language_model.CODE_BITS) | np.arange(len(context), dtype=np.uint64)
    parts = [context[at] for at in language_model._by_context(keys)]
    assert [sorted(set(p.tolist())) for p in parts] == [[0], [1], [2, 3], [4, 5]]
    assert np.array_equal(np.concatenate(parts), context)
