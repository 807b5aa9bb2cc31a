"""The corpus pipeline and personal data on made-up documents with odd columns, repeated ids and missing labels."""

import random
import re
from collections import Counter

import corpus_pipeline
from pingsmith.llm.mixing import mix_documents, mix_plan
from pingsmith.llm.personal_data import document_personal_data, personal_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _text string, lang_pred string, row string, _copies int"


def documents(spark):
    rng = random.Random(4)
    words = {"en": "the of red fox and sea to tree".split(), "xx": "ka lo mi pu re sa te vo".split()}
    rows = []
    for i in range(120):
        lang = "en" if i % 3 else "xx"
        text = " ".join(rng.choice(words[lang]) + str(rng.randrange(99)) for _ in range(rng.randrange(30, 90)))
        rows.append((i // 2, text, lang if i % 5 else None, f"s{i % 2}" if i % 7 else None, len(text), "a", "b", "c", "d", i))
    rows += [rows[3]] * 3 + [(500, None, None, None, None, *rows[0][5:]), (501, "  ", "en", "s0", 2, *rows[0][5:])]
    rows.append((502, rows[5][1] + " write to ann@mail.example now", "en", "s1", 0, *rows[0][5:]))
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_columns_of_any_name(spark):
    docs = documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "").checkpoint()
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert {r._id for r in out.collect()} == {"a"} and {r.lang_pred for r in out.collect()} == {"c"}
        docs = out
    assert docs.where("text IS NULL OR lang IS NULL").count() == 0
    tokens = corpus_pipeline.encode_tokens(spark, docs, "")
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 0").count() == 0


def test_the_mix_takes_what_the_plan_says_of_repeated_rows(spark):
    docs = documents(spark)
    planned = Counter()
    for r in mix_plan(docs).collect():
        planned[r.doc_id] += r.copies
    taken = Counter(r.doc_id for r in mix_documents(docs).collect())
    assert taken == +planned


def test_spans_are_ordered_by_start_and_kind(spark, tmp_root):
    spark.createDataFrame([(1, "see 1.2.3.4@b.example")], "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    assert document_personal_data(spark, tmp_root).first().spans == "email:4:21,ip:4:11"


def test_a_long_word_before_a_number_is_learned(spark):
    # Made-up numbers: three checked ones after a long word teach it, the fourth has no plus sign.
    word = "telephone" * 8 + ":"
    texts = [f"call {word} +49 30 1234 567{i} today" for i in range(3)] + [f"call {word} 030 1234 5679 today"]
    found = {r.doc_id: r for r in personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    (span,) = found[3].more
    assert (span.kind, texts[3][span.start : span.end]) == ("phone", "030 1234 5679")


def test_checked_spans_equal_the_patterns(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["1", "25", ".", "@", "a", "b-", " ", "+4", "9999", "4000 0000 0000 0002", "(", "é"]) for _ in range(rng.randrange(40))) for _ in range(800)]
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.base] for r in personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    )
    for i, text in enumerate(texts):
        found = [(m.start(), n, m.end(), kind) for n, (kind, p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m[0])]
        assert got[i] == [(a, b, kind) for a, _, b, kind in sorted(found)], text
