"""Synthetic training examples for the secret tagger: credentials the regex patterns miss, and hard negatives.

All values are randomly generated at training time. None is a real credential or derived from one.
"""

from __future__ import annotations

import re
import string
from random import Random

# In a template, <x9> expands to nine characters from alphabet x, and <x4-9> to between four and nine.
_ALPHABETS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "U": string.ascii_uppercase + string.digits,
    "w": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
}
_PLACEHOLDER = re.compile(r"<([a-zA-Z])(\d+)(?:-(\d+))?>")

# Credentials that are recognisable without context.
_STANDALONE_SECRET_TEMPLATES = (
    "ghp_<w36>",
    "glpat-<w20>",
    "sk-<w32-48>",
    "sk_live_<w24>",
    "xoxb-<d11>-<w24>",
    "AIza<w35>",
    "AKIA<U16>",
    "ASIA<U16>",
    "eyJ<w17-33>.eyJ<w24-60>.<w43>",
    "<w28-48>",
    "<b40>",
    "<h32-64>",
    "<H32-64>",
)
# Values that count as credentials only inside one of the context templates.
_CONTEXTUAL_SECRET_TEMPLATES = (
    "<w8-24>",
    "<a4-8><d2-4>",
    "<A1><a4-7><d1-4><a0-3>",
    "<b22>==",
    "<h12-24>",
)
_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "pwd={}",
    "passphrase: {}",
    'password = "{}"',
    '"private_key": "{}",',
    "export <A3-6>_KEY={}",
    "credentials => '{}'",
)
_NON_SECRET_TEMPLATES = (
    "<d4>-<d2>-<d2>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d6-19>",
    "+<d1> (<d3>) <d3>-<d4>",
    "v<d1>.<d1-2>.<d1>",
    "<a3-12>.<d2>@<a4><d1>.example.org",
    "https://example.org/<a4-9>/<a4-9>-<a4-9>",
    "<a3-6><A1><a4-8><A1><a4-8><A1><a3-8>",
    "<a4-8>_<a4-8>_<a4-8>",
    "<A4-8>_<A4-8>_<A4-8>",
    "<a14-34>",
    "<A1><a14-30>",
    "<A6-30>",
    "<a3-6><d1-3>",
    '<a4-8> = "<a4-12>"',
    "<a4-8>: <a4-8><d0-2>",
    "<a4-8>=<d1-6>",
    "the password <a2-9> <a2-9>",
    "a secret <a3-12>",
    "each token, <a3-12>",
    "the key. <A1><a2-9>",
)


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def generate_example_line(rng: Random) -> tuple[str, str, str]:
    """Generate a random ``(prefix, secret, suffix)`` example. Negative examples have an empty secret and suffix."""
    draw = rng.random()
    if draw < 0.55:
        return _fill_template(rng.choice(_NON_SECRET_TEMPLATES), rng), "", ""
    if draw < 0.75:
        return "", _fill_template(rng.choice(_STANDALONE_SECRET_TEMPLATES), rng), ""
    prefix, suffix = _fill_template(rng.choice(_CONTEXT_TEMPLATES), rng).split("{}")
    return (
        prefix,
        _fill_template(
            rng.choice(_CONTEXTUAL_SECRET_TEMPLATES * 2 + _STANDALONE_SECRET_TEMPLATES),
            rng,
        ),
        suffix,
    )
