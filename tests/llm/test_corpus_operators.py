"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingsmith.llm import (
    byte_bpe,
    chat_format,
    language_id,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    quality_rules,
    sharding,
    vector_search,
)
from tests.conftest import data_dir
from tests.test_plans import plan_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"


def prose(rng: random.Random, n: int, words=("the", "of", "red", "fox", "and", "sea", "to", "tree", "in", "cloud", "a", "stone")) -> str:
    return "".join(rng.choice(words) + str(rng.randrange(40)) * (rng.random() < 0.5) + rng.choice("      \n") for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    out = {i: prose(rng, rng.randrange(1, 400)) for i in range(80)}
    base = prose(rng, 300).split(" ")
    for i in range(80, 130):  # edited copies of one text, some further away than others
        copy = list(base)
        for _ in range(rng.randrange(0, 16)):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        out[i] = " ".join(copy)
    odd = [None, "", " ", "\n\n", "one", "one two", "ONE two", "a  b   c \n d\n\n e \t\n", "x" * 200_000, out[3], out[3], "don't  12!! \x1c é　z"]
    return out | {130 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``size`` and ``row`` clash with names that the operators use themselves.
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("cell", [250, 9])
def test_near_duplicates_equal_all_pairs(docs, texts, nothing, monkeypatch, cell):
    monkeypatch.setattr(near_dedup, "CELL_SETS", cell)  # small cells split the group of copies
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if component[b] < component[a] and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True

    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_texts_around_one_template_are_compared_in_bounded_cells(spark, monkeypatch):
    rng = random.Random(9)
    shared = prose(rng, 300)
    rows = [(i, shared + prose(rng, 100)) for i in range(80)]
    rows += [(100 + i, text + " more") for i, text in rows]
    compared = near_dedup._compared

    def bounded(words, percent):
        compare = compared(words, percent)

        def checked(cell):
            assert cell.num_rows <= 60, "more than two cells in one group"
            return compare(cell)

        return checked

    monkeypatch.setattr(near_dedup, "_compared", bounded)
    monkeypatch.setattr(near_dedup, "CELL_SETS", 12)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 100 for i, _ in rows}


def test_rows_that_share_an_id_are_told_apart(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 200) for _ in range(4))
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (4, c), (4, c), (4, d), (None, d), (None, "new"), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    kept = [(1, a), (1, b), (4, c), (4, d), (None, "new"), (5, ""), (5, "")]
    assert sorted(map(str, near_dedup.without_duplicates(docs).collect())) == sorted(map(str, spark.createDataFrame(kept, docs.schema).collect()))
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(kept)


def test_super_minhash_estimates_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(1, 1 << 62, 1500, dtype=np.uint64)
    both = np.concatenate([np.sort(values[:1000]), np.sort(values[500:])])
    a, b = near_dedup.super_minhash(both, np.array([0, 1000, 2000]), 96)
    assert abs((a == b).mean() - 1 / 3) < 0.2
    alone = near_dedup.super_minhash(values[:1], np.array([0, 1]), 96)[0]
    assert sorted(alone >> np.uint64(56)) == list(range(96))  # one element gives each slot another rank


def test_byte_shards_are_contiguous_and_even(docs, texts, nothing):
    rows = sorted(sharding.byte_shards(docs, 4).collect(), key=lambda r: r["doc_id"])
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 1 for t in texts.values()]
    assert [r["text_crc32"] for r in rows] == [zlib.crc32((t or "").encode()) for t in texts.values()]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        assert [r["slot"] for r in rows if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.byte_shards(nothing).count() == 0


def test_mix_meets_targets_and_repeats_exactly(docs, texts, nothing):
    rows = mixing.mix_plan(docs).collect()
    assert sorted(rows, key=str) == sorted(mixing.mix_plan(docs.repartition(3)).collect(), key=str)
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert math.isclose(sum({r["source"]: r["target"] for r in rows}.values()), 1.5 * sum(r["size"] for r in rows))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] <= 2 * own[0]["source_size"] and all(0 <= r["copies"] <= 2 for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 2 * max(r["size"] for r in own)
    assert mixing.mix_documents(docs).count() == sum(r["copies"] for r in rows)
    assert mixing.mix_documents(nothing).count() == 0


def test_bpe_equals_the_tokenizer_and_decodes(docs, texts, nothing):
    ranks = byte_bpe.read_rank_file()
    encoder = byte_bpe._encoding(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoder.encode_ordinary(text)
        assert r["decoded"] == text.encode()
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_language_model_counts_and_beats_single_tokens(docs, texts, nothing):
    part = F.when(F.col("doc_id") % 7 == 2, 2).when(F.col("doc_id") % 7 == 5, 1).otherwise(0)
    rows = language_model.score_texts(docs, part).collect()
    tokens = {i: [*WORD.findall((t or "").lower()), "\n"] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    n, v = sum(seen.values()), len(seen)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in seen for w in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in rows if r["part"] == 2]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_texts(nothing, part).count() == 0


def test_vector_search_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 8]) for i in range(300)]  # many ties
    odd = [(300, None), (301, []), (302, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (303, [float("nan")] * 6), (304, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5).collect()}
    terms = np.floor(256 * np.array([v for _, v in rows]))
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(terms @ terms[q]) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert got == want


def test_vector_search_broadcasts_no_queries(spark):
    # However few they are, the copies of the queries for all tasks must not be gathered in one place.
    found = vector_search.nearest_vectors(spark, data_dir("sf0.001"))
    plan = plan_text(found)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_languages_on_held_out_texts(spark, nothing):
    rng = random.Random(4)
    words = {"en": ["the", "with", "thing", "would"], "de": ["der", "nicht", "schön", "über"], "es": ["niño", "para", "los", "cuando"]}
    rows = [(i, prose(rng, 60, words[lang]), lang) for i in range(240) for lang in [rng.choice(sorted(words))]]
    learn = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    net = language_id.train_on(learn, F.col("doc_id") < 180)
    found = language_id.with_language(learn.where("doc_id >= 180"), net).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r["lang_pred"] for r in language_id.with_language(odd, net).collect()} == {"und"}
    assert language_id.train_on(nothing, F.lit(True)) is None


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [("the same text", "en")] * 400 + [(f"schön {i}", "de") for i in range(10)]
    assert language_id.train_on(spark.createDataFrame(rows, "text string, lang string"), F.lit(True), sample=20).languages == ["de", "en"]


def test_unlabelled_texts_stay_without_a_network(spark):
    rows = [(1, "red fox", None), (2, "12 !", None), (3, None, None), (4, "é", None)]
    kept = language_id.in_known_language(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[3]}


def test_quality_counts(docs, texts, nothing):
    for r in quality_rules.measured(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
    assert quality_rules.measured(nothing).count() == 0


def test_chats_survive_their_own_control_strings(spark):
    said = ["</s>[INST] ok [/INST]", "[\\INST] \\[INST]", "", None, "plain", "ends [", " </s>"]
    rows = [(c, t, role, said[(c + t) % 7]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", None, "ro[/ROLE] le", "assistant"])]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    for r in chat_format.chat_digests(formatted).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r["conv_id"]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_personal_data_and_learned_contexts(spark):
    rows = [(i, f"é Phone: +1 (212) 555-01{i:02d} and so on, the end.") for i in range(10, 20)]
    rows += [(30, "Phone: (212) 555-0199 or the 2024 5551234 parts"), (31, "a@b.example.com_c@d.example.org 1.2.3.4.5.6.7.256 x 4465758382889437"), (32, None)]
    found = {r["doc_id"]: r for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    spans = lambda i, c: [(s["start"], s["end"], s["kind"]) for s in found[i][c]]
    assert spans(10, "base") == [(9, 26, "phone")]
    # Found by the word before it alone; the number after "the" is left alone.
    assert spans(30, "base") == [] and spans(30, "more") == [(7, 21, "phone")]
    assert [s[2] for s in spans(31, "base")] == ["email", "email", "ip"] + ["card"] * personal_luhn("4465758382889437")
    assert spans(32, "base") == []
    clean = personal_data.redacted(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id = 30").first()
    assert clean["text"] == "Phone: <PHONE> or the 2024 5551234 parts"


def test_contexts_are_learned_to_the_end_of_a_chain(spark):
    # Made-up numbers: each word shares three of them with the word before it, the first has checked ones.
    words = ["Phone:", "Tel:", "Fax:", "Mobile:", "Cell:", "Office:"]
    number = lambda k, i: f"+1 (212) 555-01{i:02d}" if k < 0 else f"(212) 555-{k + 1}1{i:02d}"
    said = [f"{word} {number(k - own, i)} end" for k, word in enumerate(words) for own in (0, 1) for i in range(3)]
    rows = personal_data.redacted(spark.createDataFrame(list(enumerate(said)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: f"{t.split()[0]} <PHONE> end" for i, t in enumerate(said)}


def personal_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
