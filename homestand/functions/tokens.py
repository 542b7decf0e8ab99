"""Expressions that convert attributes to tokens with a home or visitor suffix."""

from collections.abc import Iterable

from homestand.functions.sql import isolate_codegen, string_literal
from homestand.layout import Attribute

_DIGEST_BYTES = 64


def attribute_token(attribute: Attribute, default: str = "NULL") -> str:
    """Return the attribute's token, or the ``default`` expression if its value is null or empty."""
    token = (
        f"concat({attribute.name}, {string_literal(attribute.side)})"
        if attribute.side
        else attribute.name
    )
    return f"IF(octet_length({attribute.name}) > 0, {token}, {default})"


def token_bag(attributes: Iterable[Attribute], keep_empty: bool = False) -> str:
    """Return tokens in attribute order. Missing values are skipped, or emit only their suffix with ``keep_empty``."""
    if keep_empty:
        return isolate_codegen(
            f"array({', '.join(attribute_token(attr, string_literal(attr.side)) for attr in attributes)})"
        )
    empty = string_literal("")
    return isolate_codegen(
        f"array_remove(array({', '.join(attribute_token(attr, empty) for attr in attributes)}), {empty})"
    )


def token_count(tokens: str, token: str) -> str:
    return f"(size({tokens}) - size(array_remove({tokens}, {token})))"


def hash_tokens(tokens: str) -> str:
    """Replace each token in an array with its 64-bit hash."""
    return f"transform({tokens}, token -> xxhash64(token))"


def lookup_key(token: str) -> str:
    """Return a key of at most 64 bytes for a token, so limiting a lookup's entry count also limits its size.

    A long token, such as a comment entered in the park field, is replaced by its SHA-256 digest. Unhashed
    tokens are always shorter than a digest, so they cannot collide with hashed ones.
    """
    return f"IF(octet_length({token}) < {_DIGEST_BYTES}, {token}, sha2({token}, 256))"
