"""Column expressions used by the extracts and rollups.

Every function maps Columns to a Column, so the work stays inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# AES key sizes in bytes that the ECB decryption accepts.
AES_KEY_BYTES = (16, 24, 32)

# Text accepted by the strict boolean parser, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# \z and not $, which also matches before a final line break.
_INT_TEXT = r"^[+-]?[0-9]+\z"
_BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"
_DAY_TEXT = r"^[0-9]{8}\z"
_ISO_MILLIS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def first_token(c: Column, delimiter: str = "|") -> Column:
    """Text before the first delimiter, the whole text when there is none; NULL stays NULL."""
    return F.substring_index(c, delimiter, 1)


def lenient_int(c: Column) -> Column:
    """Integer text to bigint: optional sign and ASCII digits, surrounding spaces allowed.

    Anything else ('1.5', 'n/a', '1e3', '', other digit scripts, out of 64-bit range)
    gives NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def truthy(c: Column) -> Column:
    """Presence test: true for any non-empty text (so 'False' and '0' are true), else false."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def strict_bool(c: Column) -> Column:
    """Real boolean parsing of flag text; unknown words, empty text and NULL give NULL."""
    t = F.lower(F.trim(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def in_set(c: Column, values) -> Column:
    """Exact membership that is false, not NULL, for a NULL input."""
    return F.coalesce(c.isin(*values), F.lit(False))


def equals(c: Column, value) -> Column:
    """Exact equality that is false, not NULL, for a NULL input."""
    return c.eqNullSafe(F.lit(value))


def map_has_key(m: Column, key: str) -> Column:
    """Whether a map holds a key; NULL when the map is NULL."""
    return F.map_contains_key(m, F.lit(key))


def map_entry_field(m: Column, key: str, field: str) -> Column:
    """A field of a map entry; NULL when the map, the key or the entry is missing."""
    return F.try_element_at(m, F.lit(key)).getField(field)


def array_first_field(arr: Column, field: str) -> Column:
    """A field of an array's first element; NULL for a NULL or empty array."""
    return F.get(arr, 0).getField(field)


def parse_day(c: Column) -> Column:
    """A yyyyMMdd day as a date; NULL unless the text is exactly eight digits forming a valid date."""
    return F.when(c.rlike(_DAY_TEXT), F.try_to_date(c, "yyyyMMdd"))


def format_day(d: Column) -> Column:
    """A date as yyyyMMdd text."""
    return F.date_format(d, "yyyyMMdd")


def day_offset(day: Column, days) -> Column:
    """The yyyyMMdd day a number of days after (or before, if negative) a yyyyMMdd day."""
    return format_day(F.date_add(parse_day(day), days))


def parse_iso_millis(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSZ' text as a UTC timestamp; NULL for any other shape or invalid time."""
    return F.when(
        c.rlike(_ISO_MILLIS_TEXT),
        F.try_to_timestamp(F.regexp_replace(c, "Z$", "+0000"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
    )


def iso_millis_utc_date(c: Column) -> Column:
    """The UTC date of a valid 'yyyy-MM-ddTHH:mm:ss.SSSZ' time, read from its text (no time zone lookup)."""
    return F.when(parse_iso_millis(c).isNotNull(), F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999-12-31 (UTC).
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300799999
_MS_PER_DAY = 86400000


def epoch_millis_day(c: Column) -> Column:
    """The UTC yyyyMMdd day of epoch milliseconds given as integer text; NULL if it does not parse.

    Computed with integer day arithmetic, so the session time zone does not matter.
    """
    ms = lenient_int(c)
    days = ((ms - F.pmod(ms, F.lit(_MS_PER_DAY))) / F.lit(_MS_PER_DAY)).cast("int")
    in_range = ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)
    return F.when(in_range, format_day(F.date_add(F.lit("1970-01-01").cast("date"), days)))


def aes_padding_block(key: Column) -> Column:
    """The AES-ECB/PKCS encryption of empty input under ``key``: one full padding block."""
    return F.aes_encrypt(F.lit("").cast("binary"), key, F.lit("ECB"), F.lit("PKCS"))


def aes_ecb_decrypt_text(cipher_b64: Column, key: Column, padding_block: Column | None = None) -> Column:
    """Decrypt base64 AES-ECB ciphertext that was NUL-padded to whole 16-byte blocks.

    Spark only decrypts ECB with PKCS padding, and ECB blocks are independent, so
    appending the encryption of an empty input (one full padding block) lets the
    PKCS decryption return exactly the NUL-padded plaintext. Trailing NULs are then
    removed. NULL input, non-base64 text, a length that is not whole blocks and
    plaintext that is not valid UTF-8 all give NULL; an empty input stays empty.
    The key is a Column so that it never appears as a literal in query plans.
    ``padding_block`` may be given precomputed (it depends on the key only), which
    halves the cipher work per row.
    """
    valid_text = cipher_b64.rlike(_BASE64_TEXT)
    blob = F.try_to_binary(cipher_b64, F.lit("base64"))
    if padding_block is None:
        padding_block = aes_padding_block(key)
    plain = F.try_aes_decrypt(F.concat(blob, padding_block), key, F.lit("ECB"), F.lit("PKCS"))
    text = F.try_validate_utf8(plain.cast("string"))
    return F.when(valid_text, F.rtrim(text, F.lit("\u0000")))


def aes_ecb_reencrypt(cipher_b64: Column, old_key: Column, old_padding_block: Column, new_key: Column) -> Column:
    """Base64 AES-ECB ciphertext of whole blocks, decrypted with one key and encrypted with another.

    NULL for anything else: no base64, no block, or a part of a block. No padding is added: the
    block that Spark's PKCS padding appends to whole blocks is cut off again.
    """
    blob = F.when(cipher_b64.rlike(_BASE64_TEXT), F.try_to_binary(cipher_b64, F.lit("base64")))
    size = F.octet_length(blob)
    plain = F.try_aes_decrypt(F.concat(blob, old_padding_block), old_key, F.lit("ECB"), F.lit("PKCS"))
    moved = F.substring(F.aes_encrypt(plain, new_key, F.lit("ECB"), F.lit("PKCS")), F.lit(1), size)
    return F.when((size > 0) & (size % 16 == 0), F.translate(F.base64(moved), "\r\n", ""))


def dedupe_entries_last_wins(arr: Column, *key_fields: str) -> Column:
    """Keep, for each key among an array's structs, only the last element holding that key.

    An element survives when no later element has the same key fields (NULL equal to
    NULL). Works inside one row, so it needs no row identity and no shuffle.
    """

    def survives(x, i):
        later = F.slice(arr, i + 2, F.size(arr) - i - 1)
        same = F.exists(later, lambda y: _all_equal_null_safe(x, y, key_fields))
        return ~same

    return F.filter(arr, survives)


def _all_equal_null_safe(x: Column, y: Column, fields) -> Column:
    cond = None
    for name in fields:
        eq = x.getField(name).eqNullSafe(y.getField(name))
        cond = eq if cond is None else cond & eq
    return cond


SEARCH_KEY = T.StructType(
    [T.StructField("engine", T.StringType()), T.StructField("source", T.StringType())]
)
SEARCH_MAP = T.MapType(SEARCH_KEY, T.LongType())


def search_entries(search_counts: Column) -> Column:
    """A row's search counts as (engine, source, count) entries, the last duplicate winning
    and a NULL count read as 0; NULL gives an empty array."""
    deduped = dedupe_entries_last_wins(F.coalesce(search_counts, F.array()), "engine", "source")
    return F.transform(
        deduped,
        lambda e: F.struct(
            e.getField("engine").alias("engine"),
            e.getField("source").alias("source"),
            F.coalesce(e.getField("count"), F.lit(0).cast("bigint")).alias("count"),
        ),
    )


def empty_search_map() -> Column:
    """An empty map typed like the profile's search counts."""
    return F.create_map().cast(SEARCH_MAP)


def mode_with_null(n_true: Column, n_false: Column, n_null: Column) -> Column:
    """Most frequent of true, false and NULL from their counts; ties go to true, then false, then NULL."""
    return (
        F.when((n_true >= n_false) & (n_true >= n_null) & (n_true > 0), F.lit(True))
        .when((n_false >= n_null) & (n_false > 0), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def hours_from_seconds(total_seconds: Column) -> Column:
    """Seconds (an exact decimal sum) to hours as a double."""
    return total_seconds.cast("double") / F.lit(3600.0)


def exact_sum(c: Column) -> Column:
    """Sum of a bigint column as decimal(38,0), so very large values cannot overflow."""
    return F.sum(c.cast("decimal(38,0)"))


def as_bigint(c: Column) -> Column:
    """An exact (decimal) total as bigint; NULL only if it does not fit in 64 bits."""
    return c.try_cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
