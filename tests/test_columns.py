"""Edge cases of the column expressions, on small rows built here."""

import datetime

from pyspark.sql import functions as F

from pingsmith.functions import columns as C

# A made-up test key and ciphertexts produced with OpenSSL (AES-128-ECB over NUL-padded text).
TEST_KEY = "0123456789abcdef"
VECTORS = [
    ("wCZcA0eVdcp9aLpo8aOkEg==", "u42|20240101"),
    ("aWOH2LqAcZg8kzZl0GB8Aw==", "0123456789|abcde"),
    ("1OhNoxhMKt4hl1f24IXbNA==", "nopipe"),
    ("SCuzKAO/PdKjtXTx8suNPxExeM514eUQRC2c3XSaDJY=", "a-longer-client-id|20240131|x"),
    ("fdSBIjL9rLbEOpnaKXhtXg==", None),  # decrypts to bytes that are not UTF-8
    ("YWJj", None),  # a partial block
    ("!!!", None),  # not base64
    ("wCZc A0eVdcp9aLpo8aOkEg==", None),  # a stray character
    ("", ""),
    (None, None),
]


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_decrypt_known_vectors(spark):
    df = spark.createDataFrame([(c, e) for c, e in VECTORS], "c string, expected string")
    out = df.select("expected", C.aes_ecb_decrypt_text(F.col("c"), F.lit(TEST_KEY)).alias("got"))
    for row in out.collect():
        assert row["got"] == row["expected"]


def test_decrypt_then_first_token(spark):
    df = spark.createDataFrame([(c,) for c, _ in VECTORS], "c string")
    plain = C.aes_ecb_decrypt_text(F.col("c"), F.lit(TEST_KEY))
    got = {r["c"]: r["t"] for r in df.select("c", C.first_token(plain).alias("t")).collect()}
    assert got["wCZcA0eVdcp9aLpo8aOkEg=="] == "u42"
    assert got["1OhNoxhMKt4hl1f24IXbNA=="] == "nopipe"
    assert got["SCuzKAO/PdKjtXTx8suNPxExeM514eUQRC2c3XSaDJY="] == "a-longer-client-id"
    assert got[None] is None


def test_lenient_int(spark):
    cases = {
        " 12 ": 12, "+3": 3, "-2": -2, "007": 7, "1.5": None, "n/a": None, "1e3": None, "": None,
        "12345678901234567890": None, "9223372036854775807": 9223372036854775807, "٣": None,
        " ": None, "1_000": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("x", C.lenient_int(F.col("x")).alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_truthy_is_a_presence_test(spark):
    cases = {"True": True, "False": True, "0": True, "1": True, " ": True, "": False, None: False}
    rows = one_column(spark, list(cases)).select("x", C.truthy(F.col("x")).alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_strict_bool(spark):
    cases = {
        "True": True, " yes ": True, "Y": True, "1": True, "t": True, "False": False, "no": False,
        "0": False, "N": False, "": None, "maybe": None, "2": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("x", C.strict_bool(F.col("x")).alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_first_token(spark):
    cases = {"a|b|c": "a", "nopipe": "nopipe", "|x": "", "": "", "a\\|b": "a\\", None: None}
    rows = one_column(spark, list(cases)).select("x", C.first_token(F.col("x")).alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_parse_day_requires_eight_digit_valid_dates(spark):
    cases = {
        "20240131": datetime.date(2024, 1, 31), "20240532": None, "2024011": None, " 20240101": None,
        "2024-05-03": None, "bad": None, "": None, "20240229": datetime.date(2024, 2, 29), None: None,
    }
    rows = one_column(spark, list(cases)).select("x", C.parse_day(F.col("x")).alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_epoch_millis_day_is_utc_and_tolerant(spark):
    cases = {"1715376453936": "20240510", "0": "19700101", "-1": "19691231", " 86400000 ": "19700102",
             "n/a": None, "1.5": None, None: None, "99999999999999999": None}
    rows = one_column(spark, list(cases)).select("x", C.epoch_millis_day(F.col("x")).alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_iso_millis_parsing(spark):
    ok = "2024-05-30T22:52:50.123Z"
    rows = one_column(spark, [ok, "2024-05-30 22:52:50", "2024-02-30T01:00:00.000Z", "2024-05-30T22:52:50Z", None]).select(
        "x", C.parse_iso_millis(F.col("x")).alias("t"), C.iso_millis_utc_date(F.col("x")).alias("d")
    ).collect()
    got = {r["x"]: (r["t"], r["d"]) for r in rows}
    assert got[ok][0] == datetime.datetime(2024, 5, 30, 22, 52, 50, 123000)
    assert got[ok][1] == datetime.date(2024, 5, 30)
    assert all(v == (None, None) for k, v in got.items() if k != ok)


def test_search_entries_last_duplicate_wins(spark):
    schema = "sc array<struct<engine:string,source:string,count:bigint>>"
    rows = [
        ([("g", "urlbar", 9), ("g", "urlbar", 2), ("y", "bar", None), (None, "bar", 4), (None, "bar", 5)],),
        ([],),
        (None,),
    ]
    out = spark.createDataFrame(rows, schema).select(C.search_entries(F.col("sc")).alias("e")).collect()
    assert [tuple(e) for e in out[0]["e"]] == [("g", "urlbar", 2), ("y", "bar", 0), (None, "bar", 5)]
    assert out[1]["e"] == [] and out[2]["e"] == []


def test_mode_with_null_tie_order(spark):
    cases = [((1, 1, 1), True), ((0, 2, 2), False), ((0, 0, 3), None), ((2, 3, 3), False), ((1, 0, 1), True), ((0, 1, 2), None)]
    df = spark.createDataFrame([c for c, _ in cases], "t long, f long, n long")
    got = df.select(C.mode_with_null(F.col("t"), F.col("f"), F.col("n")).alias("m")).collect()
    assert [r["m"] for r in got] == [e for _, e in cases]


def test_map_helpers_and_first_element(spark):
    schema = "m map<string,struct<version:string>>, a array<struct<event:string,object:string>>"
    rows = [
        ({"testpilot@partner.example": ("1.2",)}, [("enabled", "x"), ("disabled", "y")]),
        ({"other@x.org": ("9",)}, []),
        ({"testpilot@partner.example": None}, None),
        (None, None),
    ]
    key = "testpilot@partner.example"
    out = spark.createDataFrame(rows, schema).select(
        C.map_has_key(F.col("m"), key).alias("h"),
        C.map_entry_field(F.col("m"), key, "version").alias("v"),
        C.array_first_field(F.col("a"), "event").alias("e"),
    ).collect()
    assert [tuple(r) for r in out] == [(True, "1.2", "enabled"), (False, None, None), (True, None, None), (None, None, None)]


def test_search_log_compat_cuts_at_backslash_pipe(spark):
    from pingsmith.operators import extracts as X
    from pingsmith.sources.tables import SEARCH_LOG_COLUMNS

    ids = ["a|1", "b\\|2", "c", None]
    rows = [tuple([u] + [None] * (len(SEARCH_LOG_COLUMNS) - 1)) for u in ids]
    log = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SEARCH_LOG_COLUMNS))
    default = [r["partner_client_id"] for r in X.search_log_typed(log).collect()]
    legacy = [r["partner_client_id"] for r in X.search_log_typed(log, compat=True).collect()]
    assert default == ["a", "b\\", "c", None]
    assert legacy == ["a|1", "b", "c", None]


def test_spec_coerces_transform_results_and_missing_paths(spark):
    from pyspark.sql import types as T

    from pingsmith.functions.spec import Field, TableSpec, project

    df = spark.createDataFrame([("12", {"a.b": ("v1",)}), ("x", None)], "n string, m map<string,struct<version:string>>")
    spec = TableSpec(
        fields=[
            Field("as_int", "n", T.LongType(), transform=lambda c: F.concat(c, F.lit("0"))),
            Field("dotted_key", "m/a.b/version"),
            Field("absent", "nothing/here", T.LongType()),
            Field("absent_transformed", "nothing", T.BooleanType(), transform=lambda c: c.isNull()),
        ]
    )
    rows = [tuple(r) for r in project(df, spec).collect()]
    assert rows == [(120, "v1", None, True), (None, None, None, True)]
