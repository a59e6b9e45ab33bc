"""Generate labelled PII training examples from an unlabelled corpus.

Corpus snippets are labelled with the regex patterns, then interleaved with synthetic values of each
kind, in standard and obfuscated formats, and with hard negatives that only resemble PII.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.columns import bounded_sample, map_texts, sanitize_text
from flatmart.llm.pii.patterns import PII_KINDS, find_regex_spans, luhn_remainder
from flatmart.operators.reuse import materialize

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_EXAMPLES_TYPE = f"array<struct<text: string, spans: {_SPANS_TYPE}>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)

# Template placeholders: # is a decimal digit, and ~ (hard negatives only) is a hexadecimal digit.
_PHONE_TEMPLATES = (
    "+# (###) ###-####",
    "+## ## ########",
    "+## # ## ## ## ##",
    "+###########",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "1-###-###-####",
    "0# ## ## ## ##",
    "0#.##.##.##.##",
    "0### #######",
    "0###/#######",
    "(0##) #### ####",
    "00## ### ### ###",
    "(+##) ### ### ###",
)
_HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "#.#",
    "#.##.#",
    "v#.#.#",
    "$#,###.##",
    "##%",
    "####",
    "##",
    "######",
    "##########",
    "#,###,###",
    "####-####",
    "(####)",
    "No. #####",
    "~" * 8,
    "~" * 32,
    f'"{"~" * 40}"',
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "at",
    "dot",
    "@",
)
_DOMAIN_SUFFIXES = (
    "com",
    "org",
    "net",
    "edu",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
    "example.com",
)
_EMAIL_SEPARATORS = (
    ("@", "."),
    ("@", "."),
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    ("(at)", "(dot)"),
    (" (at) ", "."),
    ("[at]", "."),
    (" at ", " dot "),
    (" AT ", " DOT "),
    (" @ ", "."),
)


def bootstrap_examples(
    docs: DataFrame,
    text: str = "text",
    *,
    max_documents: int = 1000,
    num_examples: int = 8000,
) -> DataFrame:
    """Generate about `num_examples` rows of `text` and `spans` from at most `max_documents` docs."""
    texts = docs.select(sanitize_text(text).alias("text"))
    sample = materialize(bounded_sample(texts, "text", max_documents))
    examples_per_doc = num_examples // max(sample.count(), 1) + 1

    def generate_batch(batch: pa.Array, seeds: pa.Array) -> pa.Array:
        sources = zip(map(str.split, batch.to_pylist()), map(Random, seeds.to_pylist()))
        examples = [
            [_generate_example(words, rng) for _ in range(examples_per_doc)]
            for words, rng in sources
        ]
        return pa.array(examples, pa.list_(_EXAMPLE_ARROW_TYPE))

    return sample.select(
        F.inline(map_texts(generate_batch, _EXAMPLES_TYPE, "text", "sample_order"))
    )


def generate_fake_value(kind: str, rng: Random) -> str:
    """Generate a random synthetic value of the given PII kind."""
    match kind:
        case "email":
            at, dot = rng.choice(_EMAIL_SEPARATORS)
            local_suffix = rng.choice(
                [
                    "",
                    dot + _generate_name(rng),
                    "_" + _generate_name(rng),
                    "##",
                    dot + "##",
                ]
            )
            host = _generate_name(rng) + rng.choice(
                ["", "", "#", "-" + _generate_name(rng)]
            )
            domain_suffix = rng.choice(_DOMAIN_SUFFIXES).replace(".", dot)
            return _fill_template(
                _generate_name(rng) + local_suffix + at + host + dot + domain_suffix,
                rng,
            )
        case "ip" if rng.random() < 0.6:
            octets = (str(rng.randrange(256)) for _ in range(4))
            return rng.choice([".", ".", "[.]", " dot "]).join(octets)
        case "ip":
            groups = [f"{rng.getrandbits(rng.choice([8, 16, 16])):x}" for _ in range(8)]
            if rng.random() < 0.5:
                groups[rng.randint(1, 3) : rng.randint(5, 7)] = [""]
            return ":".join(groups)
        case "card":
            payload = _fill_template(rng.choice("3456") + "#" * 14, rng)
            digits = payload + str(-luhn_remainder(payload + "0") % 10)
            separator = rng.choice(["", " ", "-", ".", "/", "_", " - "])
            return separator.join(
                digits[start : start + 4] for start in range(0, 16, 4)
            )
    return _fill_template(rng.choice(_PHONE_TEMPLATES), rng)


def _generate_example(words: list[str], rng: Random) -> dict:
    text, spans = "", []
    for _ in range(2):
        word_index = rng.randrange(max(len(words), 1))
        snippet = " ".join(words[word_index : word_index + rng.randint(1, 7)])[:80]
        local_spans = list(find_regex_spans(snippet))
        prefix = snippet + rng.choice([" ", " ", " ", "\n", ": ", " <", ' "'])
        kind = rng.choice([*PII_KINDS, "email", None, None])
        value = generate_fake_value(kind, rng) if kind else _generate_hard_negative(rng)
        if kind:
            local_spans.append((kind, len(prefix), len(prefix) + len(value)))
        spans += [
            (kind, len(text) + start, len(text) + end)
            for kind, start, end in local_spans
        ]
        text += (
            prefix
            + value
            + rng.choice([" ", " ", " ", "\n", ". ", ", ", "> ", '" ', "! "])
        )
    return {"text": text, "spans": spans}


def _generate_hard_negative(rng: Random) -> str:
    domain = f"{_generate_name(rng)}.{rng.choice(_DOMAIN_SUFFIXES)}"
    name_templates = [
        domain,
        f"https://www.{domain}/##",
        f"@{_generate_name(rng)}",
        f"{_generate_name(rng)}.txt",
    ]
    return _fill_template(
        rng.choice([*_HARD_NEGATIVE_TEMPLATES, *name_templates, *name_templates]), rng
    )


def _generate_name(rng: Random) -> str:
    name = "".join(rng.choices(string.ascii_lowercase * 2 + "éü", k=rng.randint(2, 8)))
    return name.title() if rng.random() < 0.1 else name


def _fill_template(template: str, rng: Random) -> str:
    choices = {"#": string.digits, "~": string.hexdigits[:16]}
    return "".join(
        rng.choice(choices[char]) if char in choices else char for char in template
    )
