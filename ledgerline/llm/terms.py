"""Terms of a text: runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

No byte of a non-ASCII character is an ASCII byte, so terms can be cut from the
UTF-8 bytes of a text without decoding them.
"""

from __future__ import annotations

_FOLDED = bytes(
    byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def terms_of(text: bytes | str | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included; NULL has none."""
    return text.translate(_FOLDED).split() if text else []
