"""Finding credentials in text, by their known shapes and by how badly they tokenize.

A vocabulary learned from real text covers words and identifiers with few tokens, but needs one for every character
or two of a random string. So a long string with few characters per token is reported as ``random``, unless it is a
known kind of digest or identifier. Three patterns are always reported besides:

* ``assign``: a password, secret, token or API key with the value that is assigned to it;
* ``access``: a cloud access key id;
* ``hex``: a long run of lower-case hexadecimal digits.
"""

import base64
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from arrivalcast.llm.text import doc_id, sanitized_text
from arrivalcast.llm.tokens import read_vocabulary

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

# In each pattern, group 1 is the secret itself. A match with too short a secret is passed over whole.
_MIN_SECRET_LENGTH = 6
_SECRET_PATTERNS = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    r"(AKIA[A-Z0-9]{16,})",
    r"([0-9a-f]{24,})",
)
# In a shorter string, the tokens are too few to tell a rare word from a random one.
_MIN_RANDOM_LENGTH = 20
# Shorter parts of a name have few characters per token, whatever they are.
_MIN_WORD_LENGTH = 4
_SYMBOLS = "!@#$%^&*?~"
_PLAIN_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{_MIN_RANDOM_LENGTH},}}={{0,2}}"
_CANDIDATE_PATTERN = rf"[A-Za-z0-9{_SYMBOLS}+/_-]{{{_MIN_RANDOM_LENGTH},}}={{0,2}}"
# Strings that may tokenize badly without being secret.
_KNOWN_FORMAT_PATTERNS = {
    "hexadecimal digest": r"([A-Za-z0-9]{1,12}[-_/])*(0x)?([0-9a-f]+|[0-9A-F]+)",
    "integrity hash": r"(md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*",
    "content identifier": r"Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}",
    "UUID": r"([A-Za-z0-9]{0,12}[-_/])*[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number with an exponent": r"[-+]?[0-9]+[Ee][-+]?[0-9]+",
    "international domain label": r"xn--[a-z0-9-]{1,59}",
    "camel case name": r"[a-z]*+([A-Z][a-z]{2,}+[0-9]{0,4}+)+",
}
# A word, or a path, date or name with separators. Digits, separators and percent escapes tokenize badly in any text, so
# such a string is judged by its letters.
_URL_ESCAPE_PATTERN = "%[0-9A-F]{2}"
_SEPARATOR_PATTERN = rf"(?:{_URL_ESCAPE_PATTERN}|[-_/+{_SYMBOLS}])"
_TIMESTAMP_PATTERN = r"[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2}(?:-?[0-9]{2}){0,2}Z?"
_PATH_DIGEST_PATTERN = r"(?<=/)[0-9a-f]{24,}(?=/)"
_LETTERS_PATTERN = r"[A-Z]?[a-z]++|[A-Z]++"
_IDENTIFIER_PATTERN = rf"{_SEPARATOR_PATTERN}*+(?:(?:{_LETTERS_PATTERN}){{0,2}}+[0-9]*+(?:{_SEPARATOR_PATTERN}++|$))+"
# How byte-level vocabularies split a text before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Merging takes quadratic time, so a very long string is counted in parts of this many characters.
_CHUNK_LENGTH = 1024

_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    """Places in code points, the end exclusive. The secret itself runs from ``value_start`` to the end."""

    kind: str
    start: int
    end: int
    value_start: int


class SecretScanner:
    """Finds secrets inside a task. The vocabulary is only loaded once a string needs the token test."""

    def __init__(self, ranks: str, max_ratio: float):
        self._ranks = ranks
        self._max_ratio = max_ratio
        self._encoding = None
        self._patterns = [re.compile(pattern, re.ASCII) for pattern in _SECRET_PATTERNS]
        self._candidate = re.compile(_CANDIDATE_PATTERN)
        self._plain_candidate = re.compile(_PLAIN_CANDIDATE_PATTERN)
        self._name = re.compile(_IDENTIFIER_PATTERN)
        self._letters = re.compile(f"{_URL_ESCAPE_PATTERN}|({_LETTERS_PATTERN})")
        self._known = re.compile("|".join(_KNOWN_FORMAT_PATTERNS.values()))
        self._stamp = re.compile(f"{_TIMESTAMP_PATTERN}|{_PATH_DIGEST_PATTERN}")

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """The place, text and spans of each text that has any. One pass in Arrow skips those that cannot."""
        suspect = pc.match_substring_regex(
            texts, f"{_SECRET_PATTERNS[0]}|{_CANDIDATE_PATTERN}"
        )
        for place in np.flatnonzero(suspect.to_numpy(zero_copy_only=False)):
            text = texts[place].as_py()
            if spans := self.spans(text):
                yield place, text, spans

    def spans(self, text: str) -> list[Span]:
        """By start, and then in the order of the kinds. A random string that a pattern covers is not repeated."""
        found = [
            Span(kind, match.start(), match.end(), match.start(1))
            for kind, pattern in zip(PATTERN_KINDS, self._patterns)
            for match in pattern.finditer(text)
            if len(match[1]) >= _MIN_SECRET_LENGTH
        ]
        covered = np.zeros(len(text), bool)
        for span in found:
            covered[span.start : span.end] = True
        for match in self._candidate.finditer(text):
            for start, end in self._random_places(match, covered):
                found.append(Span(RANDOM_KIND, start, end, start))
        return sorted(found, key=lambda span: span.start)

    def _random_places(
        self, candidate: re.Match, covered: np.ndarray
    ) -> list[tuple[int, int]]:
        """A candidate is one string across its symbols, unless a long run between them is something else."""
        if covered[slice(*candidate.span())].all():
            return []
        runs = list(self._plain_candidate.finditer(candidate.string, *candidate.span()))
        places = [
            run.span()
            for run in runs
            if not covered[slice(*run.span())].all() and self._is_random(run[0])
        ]
        inner = candidate[0].strip(_SYMBOLS)
        broken = any(symbol in inner for symbol in _SYMBOLS) or not runs
        return (
            [candidate.span()]
            if broken and len(places) == len(runs) and self._is_random(candidate[0])
            else places
        )

    def _is_random(self, string: str) -> bool:
        # A final equals sign may assign to a name as well as pad a key. In a name, a time or digest is one number.
        shape = self._stamp.sub("0", string.rstrip("="))
        if self._known.fullmatch(shape):
            return False
        if not self._name.fullmatch(shape):
            return self._tokenize_badly([string])
        # Even real words tokenize badly in capitals.
        words = [
            word.lower()
            for word in self._letters.findall(shape)
            if len(word) >= _MIN_WORD_LENGTH
        ]
        return self._tokenize_badly(words) or any(
            self._tokenize_badly([word]) for word in words
        )

    def _tokenize_badly(self, strings: list[str]) -> bool:
        length = sum(map(len, strings))
        if length < _MIN_RANDOM_LENGTH:
            return False
        if self._encoding is None:
            pairs = (line.split() for line in self._ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        parts = (
            string[at : at + _CHUNK_LENGTH]
            for string in strings
            for at in range(0, len(string), _CHUNK_LENGTH)
        )
        return length < self._max_ratio * sum(
            len(self._encoding.encode_ordinary(part)) for part in parts
        )


def find_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, max_ratio: float = 2.0
) -> DataFrame:
    """For each row, its ``doc_id`` and its ``spans`` (see `Span`), without a shuffle.

    Matches of one kind are leftmost and do not overlap; those of different kinds may. An empty text has no spans,
    and null or repeated ids are passed on.

    Args:
        vocabulary_path: a tiktoken rank file; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
        max_ratio: strings with fewer characters per token are random. Base64 has about 1.4, and prose over 3.
    """

    def spans_of(texts: pa.Array, scanner: SecretScanner) -> pa.Array:
        found = {place: spans for place, _, spans in scanner.scan(texts)}
        return pa.array(
            [found.get(place, []) for place in range(len(texts))], _SPAN_LIST_TYPE
        )

    return docs.select(
        doc_id().alias("doc_id"),
        _apply_scan_udf(spans_of, _SPAN_LIST_TYPE, vocabulary_path, max_ratio).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, max_ratio: float = 2.0
) -> DataFrame:
    """All rows and columns of ``docs``, with `PLACEHOLDER` in ``text`` for each secret of `find_secrets`.

    Overlapping secrets become one placeholder, and the name in an assignment stays. Other texts, null included, are
    unchanged.
    """

    def redacted(texts: pa.Array, scanner: SecretScanner) -> pa.Array:
        changed = {
            place: _redact_spans(text, spans)
            for place, text, spans in scanner.scan(texts)
        }
        return pa.array(
            [changed.get(place) for place in range(len(texts))], pa.string()
        )

    return docs.withColumn(
        "text",
        coalesce(
            _apply_scan_udf(redacted, pa.string(), vocabulary_path, max_ratio), "text"
        ),
    )


def _apply_scan_udf(
    result_of: Callable[[pa.Array, SecretScanner], pa.Array],
    kind: pa.DataType,
    vocabulary_path: str | None,
    max_ratio: float,
) -> Column:
    ranks = read_vocabulary(vocabulary_path, "byte_bpe_50k.tiktoken")

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(ranks, max_ratio)
        for texts in batches:
            yield result_of(texts, scanner)

    return arrow_udf(scan, from_arrow_type(kind))(sanitized_text())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= done:
            parts += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join([*parts, text[done:]])
