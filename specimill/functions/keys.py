"""Object ids and salted row keys (``salt:id``) that distribute them across the store's key ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The salt of an id is its Java string hash, masked to 28 bits, modulo the number of salts.
HASH_BASE = 31
HASH_MASK = 0xFFFFFFF
SEPARATOR = ":"
MALFORMED_KEY_MESSAGE = (
    "Expected key in form of salt:value (e.g. 123:dataset1). Received: "
)

# Characters above U+FFFF (the only four-byte ones in UTF-8) are hashed as a surrogate pair.
_HASH_STEP = f"""(hash, letter) -> {HASH_MASK}L & if(
    octet_length(letter) < 4,
    hash * {HASH_BASE} + ascii(letter),
    (hash * {HASH_BASE} + {0xD800} + shiftright(ascii(letter) - {0x10000}, 10)) * {HASH_BASE}
        + {0xDC00} + (ascii(letter) & {0x3FF}))"""


def build_object_id(prefix: str, key: Column) -> Column:
    """Build the object id for a record key, or null if the key is null."""
    return F.concat(F.lit(f"{prefix}/"), key.cast("string"))


def check_modulus(modulus: int) -> int:
    """Validate that the salt modulus is positive and return it."""
    if modulus <= 0:
        raise ValueError(f"The salt modulus must be positive, not {modulus}")
    return modulus


def salt_width(modulus: int) -> int:
    """Return the width to which salts are zero-padded so that keys sort in salt order."""
    return len(str(check_modulus(modulus) - 1))


def text_hash(text: Column) -> Column:
    """Compute the 28-bit polynomial hash of the text's UTF-16 code units."""
    chars = F.split(text, "")
    return F.call_function("aggregate", chars, F.expr("0L"), F.expr(_HASH_STEP)).cast(
        "int"
    )


def salt(object_id: Column, modulus: int) -> Column:
    """Compute the id's salt, from 0 to ``modulus - 1``."""
    return text_hash(object_id) % check_modulus(modulus)


def salted_key(
    salt_value: Column, object_id: Column, width: int | Column | None = None
) -> Column:
    """Build ``salt:id`` from a known salt, optionally zero-padded to ``width`` digits."""
    digits = salt_value.cast("string")
    if width is not None:
        digits = F.lpad(digits, width, "0")
    return F.concat(digits, F.lit(SEPARATOR), object_id)


def row_key(object_id: Column, modulus: int) -> Column:
    """Build the id's canonical row key, which is the only key that lookups use."""
    return salted_key(salt(object_id, modulus), object_id, salt_width(modulus))


def id_from_key(key: Column) -> Column:
    """Extract the id after the key's first colon, or the whole key if it has no colon."""
    return F.substr(key, F.instr(key, SEPARATOR) + 1)


def salt_from_key(key: Column, strict: bool = False) -> Column:
    """Parse the 32-bit salt before the first colon. If invalid, return null, or raise if strict."""
    parsed = F.regexp_extract(key, r"\A([+-]?[0-9]+):", 1).try_cast("int")
    return (
        F.coalesce(parsed, F.raise_error(malformed_key_message(key)))
        if strict
        else parsed
    )


def malformed_key_message(key: Column) -> Column:
    """Build the error message for a key without a valid salt."""
    return F.concat(F.lit(MALFORMED_KEY_MESSAGE), key)


def region_split_keys(modulus: int) -> list[str]:
    """Return the store's region split keys, e.g. ``'1', '2', '3'`` for three salts.

    Region *n* holds salt *n*. The last region sorts after all salts and holds only invalid keys.
    """
    width = salt_width(modulus)
    split_keys = [f"{region:0{width}d}" for region in range(1, modulus + 1)]
    if len(split_keys[-1]) > width:
        split_keys[-1] = chr(ord("9") + 1)
    return split_keys


def region_of(key: Column, modulus: int) -> Column:
    """Return the region index (the count of split keys <= ``key``), even for a malformed key."""
    leading_digits = F.regexp_extract(key, rf"\A[0-9]{{{salt_width(modulus)}}}", 0)
    split_keys = F.split(F.lit(",".join(region_split_keys(modulus))), ",")
    fallback_region = F.size(F.filter(split_keys, lambda split_key: split_key <= key))
    return F.least(
        F.coalesce(leading_digits.try_cast("int"), fallback_region), F.lit(modulus)
    )
