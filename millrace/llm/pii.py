"""PII detection and redaction with a semi-Markov conditional random field (CRF).

Fixed patterns with checksum validation detect email and IP addresses, card numbers and international phone numbers.
The model covers what patterns cannot: names, street addresses, secrets, dates of birth, identity, account and device
numbers, and alternative formats of the four pattern types, in prose as well as in configs, records and URLs. Every span
of up to `MAX_ENTITY_TOKENS` tokens within a line is a candidate. Candidates are scored on span-level features, such as
shape and checksum, and on the words in and around them; dynamic programming then selects boundaries and types jointly.
The model never removes a pattern match.

The model is trained on a bounded number of lines. Inference scores every text in full and requires no shuffle.

Null or empty text has no spans and is unchanged by redaction. Duplicate rows get the same spans. Ties between
labellings go to the one whose last entity ends first. For a text or line of any length, time is linear and memory use
is about 15 times the input size. An empty corpus gives empty output and a model trained only on synthetic lines.
Redaction modifies only `text`, so other column names cannot conflict.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    split,
    when,
)

from millrace.llm.batches import map_chunks
from millrace.llm.bpe import load_vocabulary
from millrace.llm.pii_examples import extract_non_pii_words, generate_labelled_lines
from millrace.llm.pii_features import CONTEXT_TOKENS, Lexicon, TextLattice, Tokens
from millrace.llm.pii_spans import KINDS, Span, find_pattern_spans
from millrace.llm.sampling import hash_sample
from millrace.llm.semi_crf import Segment, SemiCrf, fit_semi_crf
from millrace.llm.text import document_key, sanitize_text

MAX_ENTITY_TOKENS = 10

_TOKEN_BATCH_SIZE = 30_000
_LINES_PER_BATCH = 64

DetectedSpan = tuple[str, int, int, bool]
"""A span's `kind`, `start` and `end`, and whether it was detected by a pattern."""


@dataclass(frozen=True)
class PiiModel:
    """A trained PII model: the lexicon used for feature extraction and the CRF weights."""

    lexicon: Lexicon
    crf: SemiCrf

    def entities(self, text: str, batch_size: int = _TOKEN_BATCH_SIZE) -> list[Span]:
        """Return the entity spans of the highest-scoring labelling of `text`.

        Tokens are scored `batch_size` at a time, in windows whose overlap exceeds the context of any feature.
        """
        tokens = Tokens.of(f"\n{text}\n")
        segment_scores = {}
        for batch_start in range(0, len(tokens.starts), batch_size):
            offset = max(0, batch_start - CONTEXT_TOKENS)
            window = tokens.window(
                offset, batch_start + batch_size + MAX_ENTITY_TOKENS + CONTEXT_TOKENS
            )
            for (first, last, label), score in self.crf.gaining_segments(
                TextLattice(window, self.lexicon)
            ).items():
                if batch_start <= offset + first < batch_start + batch_size:
                    segment_scores[Segment(offset + first, offset + last, label)] = (
                        score
                    )
        return [
            Span(
                KINDS[label], int(tokens.starts[first]) - 1, int(tokens.ends[last]) - 1
            )
            for first, last, label in self.crf.best_labelling(segment_scores)
        ]


def detect_pii(text: Column | str, model: PiiModel) -> Column:
    """Return all (`kind`, `start`, `end`, `by_pattern`) spans in `text`, sorted by `KINDS` order and then by start."""
    result_type = (
        "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    )
    return map_chunks(
        sanitize_text(text),
        lambda texts: find_spans_batch(texts.to_pylist(), model),
        result_type,
    )


def redact(documents_df: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `<EMAIL>`. Overlapping spans use the first span's kind."""

    def redact_batch(batch: pa.Array) -> list[str]:
        texts = batch.to_pylist()
        return list(map(_replace_spans, texts, find_spans_batch(texts, model)))

    return documents_df.withColumn(
        "text",
        when(
            isnotnull("text"), map_chunks(sanitize_text("text"), redact_batch, "string")
        ),
    )


def fit_on_corpus(
    documents_df: DataFrame,
    dictionary: Sequence[str] | None = None,
    max_lines: int = 2_000,
    max_line_chars: int = 1_000,
    n_synthetic_lines: int = 28_000,
) -> PiiModel:
    """Fit a model without annotations by inserting synthetic values into a sample of (`doc_id`, `text`) rows.

    The sample takes one line of up to `max_line_chars` characters from each of at most `max_lines` documents; both
    documents and lines are selected by hash. Lowercase words that repeat in the sample or appear in `dictionary` are
    treated as common words, which are unlikely to be names. Proper nouns in `dictionary` are used as names.
    """
    lines = F.filter(
        split(sanitize_text("text"), "\n"),
        lambda line: length(line).between(1, max_line_chars),
    )
    keyed_df = documents_df.select(document_key().alias("key"), lines.alias("lines"))
    sampled_line = get("lines", pmod(F.hash("key"), greatest(size("lines"), lit(1))))
    sample_rows = hash_sample(
        keyed_df.select("key", sampled_line.alias("line")), "key", max_lines
    ).collect()

    corpus_words = extract_non_pii_words([row.line for row in sample_rows if row.line])
    repeated_words = [
        word
        for word, count in Counter(corpus_words).items()
        if count > 1 and word.isalpha()
    ]
    dictionary = load_default_dictionary() if dictionary is None else dictionary
    return fit_on_examples(
        generate_labelled_lines(corpus_words, dictionary, n_synthetic_lines),
        filter(str.islower, [*dictionary, *repeated_words]),
    )


def fit_on_examples(
    lines: Iterable[tuple[str, Sequence[Span]]], common_words: Iterable[str] = ()
) -> PiiModel:
    """Fit a model on lines in which all PII is annotated. Spans are expanded to token boundaries.

    Raises `ValueError` if the expanded spans overlap, cross a line break or exceed `MAX_ENTITY_TOKENS` tokens.
    """
    lines, lexicon = list(lines), Lexicon(common_words)
    batch_starts = range(0, max(1, len(lines)), _LINES_PER_BATCH)
    examples = [
        partial(
            _build_training_example, lines[start : start + _LINES_PER_BATCH], lexicon
        )
        for start in batch_starts
    ]
    return PiiModel(lexicon, fit_semi_crf(examples, len(KINDS), MAX_ENTITY_TOKENS))


def load_default_dictionary() -> list[str]:
    """Load the words in the default tokenizer's vocabulary, skipping one- and two-letter tokens (mostly subwords)."""
    tokens = (
        token[1:]
        for token in load_vocabulary().spellings.to_pylist()
        if token.startswith(b" ")
    )
    return [token.decode() for token in tokens if len(token) > 2 and token.isalpha()]


def find_spans_batch(texts: Sequence[str], model: PiiModel) -> list[list[DetectedSpan]]:
    """Return the PII spans of each text.

    The texts are joined with newlines and scored together. This is safe because no feature crosses a line boundary.
    """
    offsets = _line_offsets(texts)
    entities_by_text = [[] for _ in texts]
    for kind, start, end in model.entities("\n".join(texts)):
        text_index = bisect_right(offsets, start) - 1
        entities_by_text[text_index].append(
            Span(kind, start - offsets[text_index], end - offsets[text_index])
        )
    return [
        sorted(
            _merged(text, entities), key=lambda span: (KINDS.index(span[0]), span[1])
        )
        for text, entities in zip(texts, entities_by_text, strict=True)
    ]


def find_spans(text: str, model: PiiModel) -> list[DetectedSpan]:
    """Return the PII spans of a single text."""
    return find_spans_batch([text], model)[0]


def redact_text(text: str, model: PiiModel) -> str:
    """Replace the PII spans of a single text with placeholders."""
    return _replace_spans(text, find_spans(text, model))


def _merged(text: str, entities: Sequence[Span]) -> Iterator[DetectedSpan]:
    """Yield all pattern spans, then the model spans that they neither fully cover nor overlap with the same kind."""
    kind_mask = bytearray(len(text))
    for kind, start, end in find_pattern_spans(text):
        kind_mask[start:end] = [KINDS.index(kind) + 1] * (end - start)
        yield kind, start, end, True
    for kind, start, end in entities:
        if (
            0 in kind_mask[start:end]
            and KINDS.index(kind) + 1 not in kind_mask[start:end]
        ):
            yield kind, start, end, False


def _replace_spans(text: str, spans: Sequence[DetectedSpan]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_training_example(
    lines: Sequence[tuple[str, Sequence[Span]]], lexicon: Lexicon
) -> tuple[TextLattice, list[Segment]]:
    texts = [text for text, _ in lines]
    tokens = Tokens.of("\n".join(["", *texts, "\n"]))
    entities = []
    for offset, (text, spans) in zip(_line_offsets(texts), lines, strict=False):
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            first = int(np.searchsorted(tokens.ends, offset + 1 + start, side="right"))
            last = int(np.searchsorted(tokens.starts, offset + 1 + end)) - 1
            overlaps = entities and entities[-1].last >= first
            if (
                overlaps
                or "\n" in text[start:end]
                or not 0 <= last - first < MAX_ENTITY_TOKENS
            ):
                raise ValueError(
                    f"the {kind} from {start} to {end} cannot be an entity"
                )
            entities.append(Segment(first, last, KINDS.index(kind)))
    return TextLattice(tokens, lexicon), entities


def _line_offsets(texts: Sequence[str]) -> list[int]:
    """Return the start offset of each text when the texts are joined with newlines."""
    return list(accumulate((len(text) + 1 for text in texts), initial=0))
