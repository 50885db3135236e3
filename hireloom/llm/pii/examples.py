"""Generate labelled PII training examples from an unlabelled corpus.

Corpus excerpts are weakly labelled with the regex patterns. Synthetic values are then injected,
including formats that the patterns miss and hard negatives that only resemble PII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.corpus import uniform, sanitize_text
from hireloom.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans
from hireloom.llm.pii.tagger import TRAINING_WINDOW, LabelledText
from hireloom.operators.frames import select_columns

MAX_EXCERPTS = 4000

# Templates for synthetic values: W is a word, # a digit, N a number up to 255 and H a hex digit.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W_W##@W.W.net",
        "W.##@W#.W.com",
        "W+W@W-W.co.uk",
        "W [at] W [dot] com",
        "W.W(at)W(dot)org",
        "W[at]W.de",
        "W @ W.com",
    ),
    "ip": ("N.N.N.N", "N.N.#.N", "##.#.##.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "####/####/####/####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0##/#######",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "####",
    "######",
    "#.#",
    "v#.##.#",
    "####-##-##",
    "##/##/####",
    "##:##:##",
    "$#,###.##",
    "##%",
    "(####)",
    "####-####",
    "W##",
    "W.W",
    "www.W.com",
    "@W",
    "+#",
    "H" * 32,
    "W(W)",
    "W[W]",
    "(W) W",
    "W [#] W",
    "W/W",
)


def sample_excerpts(docs_df: DataFrame, max_excerpts: int = MAX_EXCERPTS) -> list[str]:
    """Sample up to ``max_excerpts`` documents by hash and return one training window from each."""
    # Pre-filter the rows; otherwise every task would send a full sample of its own.
    fraction = 2 * max_excerpts / max(docs_df.count(), 1)
    hashed_df = select_columns(
        docs_df, text=sanitize_text(), draw=uniform("doc_id", "text")
    )
    sampled_df = hashed_df.filter(F.col("draw") < fraction)
    start = F.pmod(
        F.xxhash64("draw"), F.greatest(F.length("text") - TRAINING_WINDOW, F.lit(1))
    )
    excerpts_df = select_columns(
        sampled_df, "draw", excerpt=F.substring("text", start + 1, TRAINING_WINDOW)
    )
    return [
        row["excerpt"]
        for row in excerpts_df.orderBy("draw", "excerpt").take(max_excerpts)
    ]


def generate_labelled_examples(
    excerpts: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[LabelledText]:
    """Yield ``num_examples`` labelled training windows, padding short context with random words."""
    rng = Random(seed)
    for _ in range(num_examples):
        context = rng.choice(excerpts) if excerpts and rng.random() < 0.85 else ""
        while len(context) < TRAINING_WINDOW:
            context += f" {_random_word(rng)}{rng.choice(['', '', '', '.', ',', ':'])}"
        kind = rng.choice([*PII_KINDS, "email", None, None])
        value = render_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), context, rng
        )
        context_length = max(TRAINING_WINDOW - len(value) - 1, 0)
        insert_at = rng.randint(0, context_length)
        prefix = f"{context[:insert_at]} "
        separator = rng.choice(
            [" ", " ", " ", ". ", ", ", "\n", rng.choice("!?;)*&%$#") + " "]
        )
        suffix = (separator + context[insert_at:])[: context_length - insert_at]
        start, end = len(prefix), len(prefix) + len(value)
        spans = find_pattern_spans(prefix) + ([Span(kind, start, end)] if kind else [])
        spans += [
            Span(match_kind, end + a, end + b)
            for match_kind, a, b in find_pattern_spans(suffix)
        ]
        yield LabelledText(prefix + value + suffix, spans)


def render_template(template: str, context: str, rng: Random) -> str:
    """Generate a synthetic value from a template, sampling some of its words from the context."""
    words = re.findall(r"[a-z]{3,12}", context)
    generators = {
        "W": lambda: rng.choice([*words, *(_random_word(rng) for _ in range(4))]),
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(16):x}",
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
