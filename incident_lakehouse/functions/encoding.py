"""Repair of text that was decoded with the wrong character set.

UTF-8 bytes read as Latin-1 turn ``é`` into ``Ã©`` and ``→`` into ``â†’``.
Reversing it means encoding the text as Latin-1 and decoding the bytes as
UTF-8, which is only exact for values that survive both steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character of the text is at most U+00FF, i.e. representable in Latin-1.
LATIN1_ONLY = r"\A[\x{0}-\x{FF}]*\z"
ABOVE_LATIN1 = r"[^\x{0}-\x{FF}]"
REPLACEMENT_CHARACTER = "\ufffd"
# Its UTF-8 bytes read as Latin-1, and control characters that stand for it meanwhile.
SPELT_REPLACEMENT = REPLACEMENT_CHARACTER.encode().decode("latin-1")
SET_ASIDE = "\x00\x01\x00"


def _latin1_bytes_as_utf8(text: Column) -> Column:
    """Reinterpret the Latin-1 bytes of ``text`` as (possibly invalid) UTF-8."""
    return F.encode(text, "ISO-8859-1").cast("string")


def repair_text(c: Column) -> Column:
    """Lossless repair: decode only values that round-trip exactly.

    A value whose characters are all at most U+00FF and whose Latin-1 bytes
    are valid UTF-8 becomes that UTF-8 decoding; every other value, and NULL,
    is kept as it is.
    """
    text = c.cast("string")
    latin1 = text.rlike(LATIN1_ONLY)
    decoded = _latin1_bytes_as_utf8(F.when(latin1, text))
    return F.when(latin1 & F.is_valid_utf8(decoded), decoded).otherwise(text)


def repair_text_lossy(c: Column) -> Column:
    """Lossy repair: drop whatever fails either step.

    Characters above U+00FF are dropped before encoding, and byte sequences
    that are not valid UTF-8 are dropped after decoding, so ``'café'`` gives
    ``'caf'`` and both arrow forms vanish.  NULL stays NULL.
    """
    text = F.regexp_replace(c.cast("string"), ABOVE_LATIN1, "")
    # A replacement character that the bytes really spell is set aside while invalid bytes turn into new ones.
    bytes_ = F.replace(text, F.lit(SPELT_REPLACEMENT), F.lit(SET_ASIDE))
    decoded = F.replace(F.make_valid_utf8(_latin1_bytes_as_utf8(bytes_)), F.lit(REPLACEMENT_CHARACTER), F.lit(""))
    return F.replace(decoded, F.lit(SET_ASIDE), F.lit(REPLACEMENT_CHARACTER))
