"""Generate labelled examples from an unlabelled corpus by injecting synthetic PII into its texts.

All names, numbers and secrets are randomly generated. Each mention appears with a context cue and is often repeated
without one, which trains the model to propagate labels between repeated tokens. Hard negatives limit false positives.
"""

from __future__ import annotations

import random
import string

from skyledger.llm import pii_patterns
from skyledger.llm.pii_patterns import Span

# Context templates that introduce a mention, by PII kind. The None key holds non-PII contexts.
CONTEXT_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "my name is {}",
            "signed by {}",
        ),
        *("Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Señora {}"),
    ),
    "phone": ("call {}", "phone: {}", "tel. {}", "fax {}", "mobile {}"),
    "secret": (
        'token = "{}"',
        "api_key={}",
        "password: {}",
        "secret = '{}'",
        "Bearer {}",
    ),
    "email": ("{}", "<{}>", "mail {}"),
    "ip": ("{}", "from {}"),
    "card": ("{}", "card {}"),
    None: (
        "{}",
        "{},",
        "in {}",
        "the {}",
        "is {}",
        "by {}",
        "order {}",
        "commit {}",
        "({})",
        "so. {}",
    ),
}

# Mention formats by PII kind: 9 = digit, x = hex digit, z = alphanumeric, w = lowercase word, W = capitalized word.
MENTION_FORMATS = {
    "name": ("W", "W W"),
    "phone": (
        "999-9999",
        "(999) 999-9999",
        "999.999.9999",
        "999-999-9999",
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
    ),
    "secret": ("x" * 32, "x" * 40, "z" * 12, "z" * 20, "z" * 36),
    "email": ("w@w.org", "w.99@w9.w.com"),
    "ip": ("19.99.9.199", "199.199.99.99"),
    "card": ("9" * 16, "9999 9999 9999 9999", "9999-9999-9999-9999"),
    None: (
        *("W", "W W", "W. W", "W. W W", "W, W"),
        *(
            "9",
            "999",
            "9999",
            "9.9",
            "9.9.9",
            "9999-99-99",
            "9999-9999",
            "9" * 16,
            "x" * 40,
        ),
    ),
}

# Number of PII mentions injected into each text, along with an equal number of non-PII mentions.
MENTIONS_PER_TEXT = 6


def inject_mentions(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert mentions between words, and return the new text with spans for the injected PII and pattern matches."""
    words = text.split(" ")
    parts = [(position, word, "", "", None) for position, word in enumerate(words)]
    pii_kinds = rng.choices(
        [
            kind
            for kind, templates in CONTEXT_TEMPLATES.items()
            if kind
            for _ in templates
        ],
        k=MENTIONS_PER_TEXT,
    )
    for kind in (*pii_kinds, *[None] * MENTIONS_PER_TEXT):
        mention = _generate_mention(kind, rng)
        repeat_mention = mention if kind == "card" else mention.split()[-1]
        for template, rendered in [
            (rng.choice(CONTEXT_TEMPLATES[kind]), mention),
            *[("{}", repeat_mention)] * rng.choice((0, 0, 1, 2)),
        ]:
            prefix, suffix = (template + rng.choice(("", ".", ","))).split("{}")
            rendered = rendered.upper() if rng.random() < 0.2 else rendered
            parts.append((rng.uniform(-1, len(words)), prefix, rendered, suffix, kind))

    rendered, spans, start = [], [], 0
    for _, prefix, mention, suffix, kind in sorted(parts, key=lambda part: part[0]):
        rendered.append(prefix + mention + suffix)
        if kind:
            spans.append(
                (start + len(prefix), start + len(prefix) + len(mention), kind)
            )
        start += len(rendered[-1]) + 1
    augmented_text = " ".join(rendered)
    return augmented_text, spans + pii_patterns.find_matches(augmented_text)


def _generate_mention(kind: str | None, rng: random.Random) -> str:
    alphabets = {
        "9": string.digits,
        "x": "0123456789abcdef",
        "z": string.ascii_letters + string.digits * 3,
    }

    def expand_symbol(symbol: str) -> str:
        if symbol in "wW":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
            return word.title() if symbol == "W" else word
        return rng.choice(alphabets.get(symbol, symbol))

    while True:
        mention = "".join(map(expand_symbol, rng.choice(MENTION_FORMATS[kind])))
        if pii_patterns.is_card(mention) == (kind == "card"):
            return mention
