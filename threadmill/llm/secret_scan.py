"""Detect credentials in text using regex patterns and a compression-based novelty score.

Identifiers and placeholders consist of words that occur nearby or elsewhere in the corpus, so a compressor primed
with those words encodes them in a few bytes. Randomly generated keys are nearly incompressible.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from threadmill.llm.texts import with_fields

# Known secret formats, as kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
NOVEL = "novel"

# Matches credential keywords, common API key prefixes, and usernames in URLs.
SENSITIVE_PATTERN = (
    r"(?i)passw|passphrase|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie"
    r"|\b(?:gh[opsu]_|glpat-|xox[abps]-|sk[-_])|://[^\s:/@]+:"
)
# The lookback distance for a sensitive keyword, and the context window size on each side of a candidate.
REACH_CHARS, CONTEXT_CHARS = 64, 512

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
# Bits per character for each alphabet. The smallest matching alphabet is used.
_ALPHABETS = {r"[0-9A-Fa-f-]+": 4, r"[a-z0-9]+|[A-Z0-9]+=*": 5, r".+": 6}
# Approximate growth of a frame's entropy tables in bytes, regardless of what is appended.
_TABLE_BYTES = 2
# Learn only identifier parts, so a frequently duplicated key cannot end up in the dictionary.
_IDENTIFIER_PART = re.compile(
    r"(?<![a-z0-9])[A-Z]?[a-z]{4,24}(?![a-z0-9])|(?<=[a-z]{3})[A-Z][a-z]{3,24}"
)
# Common identifier and placeholder words, for corpora that contain little code.
_CODE_WORDS = """
    access account address admin application authentication authorization cache callback change client config
    configuration connection context create credentials current database default development dummy encryption
    endpoint environment example expired factory field file from generate get handler hash header here identifier
    insert invalid key length local manager message name number options parameter password path placeholder
    private production project provider public refresh replace request response sample secret server service
    session settings storage store string test timeout token type update user validate value variable with your
"""
_DICTIONARY_PREFIX = "_".join(_CODE_WORDS.split())
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = 1.0
) -> DataFrame:
    """Add a ``secrets`` column with the kind, start, end and novelty of each finding in the full ``text``.

    Offsets are in code points, end exclusive. Findings are sorted by start, then by kind (``SECRET_PATTERNS``
    order, then ``novel``). Findings of different kinds may overlap. A pattern finding spans the full match, so an
    assignment runs from its keyword to the end of its value, and reports the novelty of that value.

    Novelty is the compressed size a string adds to its context, divided by the entropy of a random string of the
    same length and alphabet (base 16, 32 or 64). It is computed for strings of 16 or more characters that follow
    or contain a sensitive keyword and are not a single plain word. Those scoring at least ``min_novelty`` are
    reported as ``novel``. ``dictionary`` primes the compressor and defaults to ``build_identifier_dictionary(docs)``.

    All rows are preserved, including duplicates, and an existing ``secrets`` column is overwritten. Null and empty
    texts have no findings, text length is unlimited, and empty input returns no rows. Only ``text`` is read.
    """
    dictionary = build_identifier_dictionary(docs) if dictionary is None else dictionary
    scan_batch = partial(_scan, dictionary=dictionary, min_novelty=min_novelty)
    return with_fields(
        docs,
        scan_batch,
        "secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, novelty: DOUBLE>>",
    )


def build_identifier_dictionary(docs: DataFrame, n_words: int = 4_096) -> bytes:
    """Build a compression dictionary from the top ``n_words`` words near sensitive keywords, plus ``_CODE_WORDS``."""
    counts_df = docs.select("text").mapInArrow(
        _count_identifiers, "word STRING, n BIGINT"
    )
    top_words_df = (
        counts_df.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "word")
        .limit(n_words)
    )
    corpus_words = " ".join(row.word for row in reversed(top_words_df.collect()))
    return " ".join(
        [
            corpus_words,
            _DICTIONARY_PREFIX.upper(),
            _DICTIONARY_PREFIX.title().replace("_", ""),
        ]
    ).encode()


def _find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and value of each text matching ``pattern``. Only these are converted to Python strings."""
    is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    return (
        (i, texts[i].as_py())
        for i in np.flatnonzero(is_match.to_numpy(zero_copy_only=False))
    )


def _count_identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for _, text in _find_matching_texts(batch["text"], SENSITIVE_PATTERN):
            starts = (
                match.start()
                for match in re.finditer(SENSITIVE_PATTERN, text, re.ASCII)
            )
            nearby_words = (
                _IDENTIFIER_PART.findall(
                    text, max(0, pos - REACH_CHARS), pos + REACH_CHARS
                )
                for pos in starts
            )
            counts.update({word for words in nearby_words for word in words})
        yield pa.record_batch(
            [list(counts), list(counts.values())],
            pa.schema({"word": pa.string(), "n": pa.int64()}),
        )


def _scan(texts: pa.Array, dictionary: bytes, min_novelty: float) -> pa.StructArray:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Matching identifier parts in the dictionary requires the optimal parser and a short minimum match length.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        min_match=3,
        window_log=18,
        hash_log=15,
        chain_log=16,
        search_log=4,
        target_length=32,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    findings = [[] for _ in range(len(texts))]
    prefilter = "|".join(
        f"(?:{pattern})"
        for pattern in [
            SENSITIVE_PATTERN,
            *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        ]
    )
    for i, text in _find_matching_texts(texts, prefilter):
        scores = {
            span: _novelty_score(compressor, text, *span)
            for span in _find_candidates(text)
        }
        pattern_findings = [
            (kind, *match.span(), scores.get(match.span(match.lastindex)))
            for kind, match in _match_secret_patterns(text)
        ]
        novel_findings = [
            (NOVEL, *span, scores[span])
            for span in scores
            if scores[span] >= min_novelty
        ]
        findings[i] = sorted(
            pattern_findings + novel_findings, key=lambda finding: finding[1]
        )
    return pa.StructArray.from_arrays([pa.array(findings, _FINDINGS_TYPE)], ["secrets"])


def _match_secret_patterns(text: str) -> Iterator[tuple[str, re.Match[str]]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            (kind, match)
            for match in matches
            if len(match[match.lastindex]) >= min_length
        )


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    sensitive_regex = re.compile(SENSITIVE_PATTERN, re.ASCII)
    for match in _CANDIDATE.finditer(text):
        is_plain_word = match[0].isalpha() and (
            match[0][1:].islower() or match[0].isupper()
        )
        if not is_plain_word and sensitive_regex.search(
            text, max(0, match.start() - REACH_CHARS), match.end()
        ):
            yield match.span()


def _novelty_score(
    compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
) -> float:
    """Score how incompressible a candidate is, given its context with any copies of the candidate removed.

    Uses the original or the snake_case spelling, whichever compresses better.
    """
    candidate = text[start:end]
    context = (
        text[max(0, start - CONTEXT_CHARS) : start] + text[end : end + CONTEXT_CHARS]
    )
    # Pad the context: a short one would be stored uncompressed, along with any candidate appended to it.
    context = (_DICTIONARY_PREFIX + context.replace(candidate, "")).encode()
    payloads = (
        context + variant.encode()
        for variant in {candidate, re.sub("[-/]", "_", candidate)}
    )
    added_bytes = min(len(compressor.compress(payload)) for payload in payloads) - len(
        compressor.compress(context)
    )
    bits_per_char = next(
        bits
        for alphabet, bits in _ALPHABETS.items()
        if re.fullmatch(alphabet, candidate)
    )
    return 8 * max(added_bytes - _TABLE_BYTES, 0) / (bits_per_char * len(candidate))
