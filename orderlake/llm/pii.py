"""Pseudonymise personal data (PII) consistently across a corpus.

E-mail addresses, phone, card, account and national ID numbers, IP addresses, secrets and names are each
replaced with a synthetic surrogate of the same kind, script and format, and for names the same gender.
The text still reads naturally and referential integrity is preserved: each entity has the same surrogate
everywhere, and no two entities share one.
"""

import hmac
import ipaddress
import logging
import os
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from orderlake.llm.names import HAN_GIVEN, HAN_SURNAMES, SCRIPTS, ScriptNames
from orderlake.llm.people import (
    find_name_occurrences,
    extract_known_names,
    build_name_filter,
)
from orderlake.llm.rows import add_computed_columns, temp_column_name, sanitise_text
from orderlake.sinks.scratch import Scratch

log = logging.getLogger(__name__)

KEY_ENV_VAR = "ORDERLAKE_SURROGATE_KEY"
DEMO_KEY = b"demo-key"
MAX_ATTEMPTS = 64

# Placeholder kind for a candidate name. Corpus-wide statistics determine whether it is a name, and of which kind.
NAME = "name"

_ENTITY_COLUMNS = ["kind", "value"]
_MENTIONS_SCHEMA = "array<struct<start: int, stop: int, kind: string, value: string, certain: boolean>>"
_SPANS_SCHEMA = "array<struct<start: int, stop: int, kind: string>>"


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their count and spans."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pseudonymised_df = replace_personal_data(
        docs_df, get_surrogate_key(), Scratch(spark)
    )
    return pseudonymised_df.select(
        "doc_id", "text", size("surrogates").alias("n_surrogates"), "surrogates"
    )


def get_surrogate_key() -> bytes:
    """Return the key in ``ORDERLAKE_SURROGATE_KEY``, or warn and fall back to an insecure key meant only for demos."""
    if key := os.environ.get(KEY_ENV_VAR):
        return key.encode()
    log.warning("%s is not set, so anyone can recompute the surrogates", KEY_ENV_VAR)
    return DEMO_KEY


def require_secret_key() -> None:
    """Exit unless a secret key is configured, since anyone could otherwise recompute the surrogates."""
    if get_surrogate_key() == DEMO_KEY:
        raise SystemExit(f"set the environment variable {KEY_ENV_VAR} to a secret")


def replace_personal_data(
    docs_df: DataFrame, key: bytes, scratch: Scratch, text_column: str = "text"
) -> DataFrame:
    """Pseudonymise the text column and add ``surrogates``: the ``start``, ``stop`` and ``kind`` of each in the new text.

    An existing ``surrogates`` column is replaced. Each input row gives one output row, and duplicates give identical
    results; no id column is needed. Texts are scanned in full. Those without PII, including null and empty ones, are
    returned unchanged, and empty input gives empty output. The result is deterministic for a given key and corpus.

    A name detected in any text is replaced in all texts. A name that is also a common word, as in
    "Mr. Brown", is replaced only in texts where context confirms it.

    ``docs_df`` is scanned twice to extract names and twice to rewrite, so that only rows with PII are
    materialised and shuffled. Their originals are deleted from scratch space before this returns.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    # Positional column names are always valid in Parquet and cannot collide with the working columns.
    positional_columns = [f"column_{index}" for index in range(len(docs_df.columns))]
    text_alias = positional_columns[
        [name.lower() for name in docs_df.columns].index(text_column.lower())
    ]
    with Scratch(docs_df.sparkSession) as pii_scratch:
        renamed_df = docs_df.toDF(*positional_columns)
        names_df = extract_known_names(
            renamed_df.select(sanitise_text(text_alias).alias("text")), pii_scratch
        )
        name_filter = build_name_filter(names_df)
        output_schema = {"mentions": _MENTIONS_SCHEMA}
        scanned_df = add_computed_columns(
            renamed_df,
            sanitise_text(text_alias),
            output_schema,
            lambda texts: [find_mentions(texts, name_filter.value)],
        )
        affected_df = scanned_df.filter(size("mentions") > 0)
        affected_df = pii_scratch.keep(
            affected_df.withColumn("row", monotonically_increasing_id())
        )
        with_edits_df = affected_df.join(
            _build_edits(
                affected_df.select("row", inline("mentions")),
                names_df,
                key,
                pii_scratch,
            ),
            "row",
            "left",
        )
        text_and_edits = struct(sanitise_text(text_alias).alias("text"), "edits")
        rewritten_df = add_computed_columns(
            with_edits_df,
            text_and_edits,
            {text_alias: "string", "spans": _SPANS_SCHEMA},
            _apply_edits,
        )
        changed_df = scratch.keep(rewritten_df.select(*positional_columns, "spans"))
    unchanged_df = scanned_df.filter(size("mentions") == 0).select(
        *positional_columns, array().cast(_SPANS_SCHEMA)
    )
    spans_column = temp_column_name()
    return (
        changed_df.union(unchanged_df)
        .toDF(*docs_df.columns, spans_column)
        .withColumn("surrogates", col(spans_column))
        .drop(spans_column)
    )


def _build_edits(
    mentions_df: DataFrame, names_df: DataFrame, key: bytes, scratch: Scratch
) -> DataFrame:
    """Return the sorted edits for each ``row``: the span, kind and surrogate of every confirmed mention."""
    entities_df = (
        mentions_df.filter(col("kind") != NAME)
        .select(*_ENTITY_COLUMNS)
        .unionByName(names_df.select(*_ENTITY_COLUMNS))
    )
    surrogates_df = assign_surrogates(entities_df, key, scratch).join(
        names_df, _ENTITY_COLUMNS, "left"
    )
    mention_kind = when(col("everyday").isNotNull(), NAME).otherwise(col("kind"))
    edit = struct("start", "stop", "kind", col("surrogate").alias("value"))
    return (
        mentions_df.withColumnRenamed("kind", "found_as")
        .join(surrogates_df.withColumn("found_as", mention_kind), ["found_as", "value"])
        .filter(col("certain") | ~col("everyday"))
        .groupBy("row")
        .agg(array_sort(collect_list(edit)).alias("edits"))
    )


def assign_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Each pass generates one candidate per entity. It is rejected if it is already assigned, or if it equals a real
    value in the corpus and is not just a common name. If several entities get the same candidate, only one keeps it.
    Only unassigned entities are retried, so each pass is much smaller than the previous one.
    """
    pending_df = originals_df = scratch.keep(
        entities.select(*_ENTITY_COLUMNS).distinct()
    )
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        output_schema = {"surrogate": "string", "common": "boolean"}
        candidates_df = add_computed_columns(
            pending_df,
            struct(*_ENTITY_COLUMNS),
            output_schema,
            partial(_generate_surrogates, key=key, attempt=attempt),
        )
        # The lowest precedence value wins: assigned surrogates, then common names, real values and other candidates.
        ranked_df = candidates_df.withColumn(
            "precedence", when(col("common"), 1).otherwise(3)
        ).drop("common")
        reserved_df = originals_df.select(
            col("value").alias("surrogate"), lit(2).alias("precedence")
        )
        for assigned_df in assigned_dfs:
            reserved_df = reserved_df.unionByName(
                assigned_df.select("surrogate", lit(0).alias("precedence"))
            )
        accepted_df = (
            ranked_df.unionByName(reserved_df, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(F.min(struct("precedence", *_ENTITY_COLUMNS)).alias("claim"))
            .select("claim.kind", "claim.value", "surrogate")
            .filter(col("value").isNotNull())
        )
        assigned_dfs.append(scratch.keep(accepted_df))
        if assigned_dfs[-1].count() == pending_df.count():
            return reduce(DataFrame.unionByName, assigned_dfs)
        pending_df = scratch.keep(
            pending_df.join(assigned_dfs[-1], _ENTITY_COLUMNS, "left_anti")
        )
    raise RuntimeError(
        f"{pending_df.count()} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _generate_surrogates(
    entities: pa.StructArray, key: bytes, attempt: int
) -> list[tuple]:
    return list(
        zip(
            *(
                generate_surrogate(key, **entity, attempt=attempt)
                for entity in entities.to_pylist()
            ),
            strict=True,
        )
    )


def _apply_edits(rows: pa.StructArray) -> tuple[list[str], list[list]]:
    texts, spans = [], []
    for row in rows.to_pylist():
        original = row["text"]
        segments = []
        row_spans = []
        position = 0
        offset_shift = 0
        for start, stop, kind, surrogate, _ in _resolve_overlaps(
            [Mention(**edit) for edit in row["edits"] or ()]
        ):
            replacement = apply_original_format(original[start:stop], kind, surrogate)
            segments += [original[position:start], replacement]
            row_spans.append(
                (start + offset_shift, start + offset_shift + len(replacement), kind)
            )
            position = stop
            offset_shift = offset_shift + len(replacement) - (stop - start)
        texts.append("".join(segments) + original[position:])
        spans.append(row_spans)
    return texts, spans


# PII detection within a single text.


class Mention(NamedTuple):
    """A PII span in code points. ``value`` is the entity's canonical form, independent of spacing and case."""

    start: int
    stop: int
    kind: str
    value: str
    certain: bool = True


NUMBER_KINDS = ("card", "national_id", "phone")

# Each run of local-part characters is tried only once, from its start, so it needs no length limit.
_EMAIL = regex.compile(
    r"""(?: \G | (?<![\w.+%'-]) ) [\p{Han}.+%'-]*+
        (?P<email> [\w.+%'-]++ @ (?:[\w-]++\.)+ [^\W\d_\p{Han}]{2,}+ )""",
    regex.VERBOSE,
)

# Each alternative captures the part to replace in a named group, which excludes country codes and secret labels.
_STRUCTURED = regex.compile(
    r"""(?<![A-Za-z0-9]) (?:
        (?i: token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key ) \w{0,20}+ ["']? [ ]?[:=][ ]? ["']?
        (?P<secret> (?=[A-Za-z_+/=-]{0,256}+[0-9]) [A-Za-z0-9_+/=-]{8,}+ (?:\.[A-Za-z0-9_-]{8,}+)*+ )
      | (?: AKIA|gh[pousr]_|sk-|sk_live_|xox[abp]-|Bearer[ ] )
        (?P<secret> (?=[A-Za-z_-]{0,256}+[0-9]) [A-Za-z0-9_-]{16,}+ (?:\.[A-Za-z0-9_-]{8,}+)*+ )
      | (?P<iban> [A-Z]{2}[0-9]{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[0-9]{1,3})? ) (?!\w)
      | (?<![\w:]) (?P<ipv6> (?:[0-9A-Fa-f]{0,4}+:){2,7} [0-9A-Fa-f]{1,4}+ ) (?![\w:])
      | (?<![0-9][.-]) (?:
            (?P<ipv4> [0-9]{1,3} (?:\.[0-9]{1,3}){3} )
          | (?P<card> [0-9]{13,19}+ | [0-9]{4} (?:[ -][0-9]{4}){3} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5} )
          | (?P<national_id> [0-9]{3}-[0-9]{2}-[0-9]{4} | [0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2} )
          | (?:\+?1[ .-]?)? (?P<phone> (?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-]) [0-9]{3}[.-][0-9]{4} )
          | (?<![0-9][ ]) (?P<phone> [2-9][0-9]{2}[ ][2-9][0-9]{2}[ ][0-9]{4} ) (?![ ][0-9])
          | \+ (?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}) [ .-]?
            (?P<phone> \(?[0-9] (?:\)?[ .-]?\(?[0-9]){6,11} )
          | (?P<phone> \([0-9]{2,4}\)[ ]?[0-9]{3,5}[ -][0-9]{4} | 0[1-9] (?:[ .][0-9]{2}){4} )
        ) (?![0-9]|[.-][0-9]|[A-Za-z]{1,16}+[0-9]) )""",
    regex.VERBOSE,
)

# Cheap prefilters, per text (for Arrow's fast regex engine) and per line. Every match above must pass them.
_STRUCTURED_PREFILTER = r"[0-9@]|:[A-Fa-f]*:"
_CANDIDATE_LINE = regex.compile(r"^[^\n0-9@:]*+[0-9@:].*+", regex.MULTILINE)


def find_mentions(
    texts: pa.Array, name_filter: np.ndarray | None = None
) -> list[list[Mention]]:
    """Return the mentions in each text: structured PII matches, plus candidate names that pass ``name_filter``."""
    mentions_by_text = [[] for _ in range(len(texts))]
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _STRUCTURED_PREFILTER)
    ).to_pylist():
        mentions_by_text[row_index] = _resolve_overlaps(
            list(_find_structured_mentions(texts[row_index].as_py()))
        )
    if name_filter is not None and name_filter.any():
        for mentions, occurrences in zip(
            mentions_by_text, find_name_occurrences(texts, name_filter), strict=True
        ):
            mentions += (
                Mention(kind=NAME, **occurrence._asdict()) for occurrence in occurrences
            )
    return mentions_by_text


def _resolve_overlaps(mentions: list[Mention]) -> list[Mention]:
    """Return non-overlapping mentions, preferring the earliest start and then the longest span."""
    resolved = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.stop)):
        if not resolved or resolved[-1].stop <= mention.start:
            resolved.append(mention)
    return resolved


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(account: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for line in _CANDIDATE_LINE.finditer(text):
        patterns = (_EMAIL, _STRUCTURED) if "@" in line[0] else (_STRUCTURED,)
        for match in (
            match
            for pattern in patterns
            for match in pattern.finditer(text, *line.span())
        ):
            kind = match.lastgroup
            if value := _canonicalise(kind, match[kind]):
                yield Mention(*match.span(kind), kind, value)


def _canonicalise(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    if kind in NUMBER_KINDS:
        digits = "".join(filter(str.isdigit, raw_value))
        # Treat 16 digits as a card even with a typo. Other lengths are often timestamps or codes, so validate them.
        is_card = len(digits) == 16 or (
            digits[0] in "3456" and not luhn_remainder(digits)
        )
        return digits if kind != "card" or is_card else None
    if kind == "ipv4":
        octets = [int(octet) for octet in raw_value.split(".")]
        return ".".join(map(str, octets)) if max(octets) < 256 else None
    if kind == "ipv6":
        try:
            return (
                str(ipaddress.IPv6Address(raw_value))
                if len(raw_value.partition(":")[0]) == 4
                else None
            )
        except ValueError:
            return None
    if kind == "iban":
        account = raw_value.replace(" ", "")
        return account if iban_remainder(account) == 1 else None
    return raw_value.lower() if kind == "email" else raw_value


# Surrogate generation and formatting for a single entity.

# After this many collisions, assume the format has few free values left and add a character per further attempt.
FORMAT_PRESERVING_ATTEMPTS = 6


class _KeyedRandom:
    """A deterministic HMAC-based random generator, seeded by a key and a label and unpredictable without the key."""

    def __init__(self, key: bytes, *label: object):
        self._state = hmac.digest(key, "\0".join(map(str, label)).encode(), "sha256")

    def pick[T](self, options: Sequence[T]) -> T:
        self._state = hmac.digest(self._state, b"", "sha256")
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def scramble(self, text: str) -> str:
        """Randomise digits and letters, preserving script and case. Hex strings of 16 or more characters stay hex."""
        is_hex = len(text) >= 16 and set(text) <= set(string.hexdigits + "-")
        return "".join(self._like(character, is_hex) for character in text)

    def _like(self, character: str, is_hex: bool) -> str:
        if character.isdigit():
            return self.pick(string.digits)
        if not character.isalpha():
            return character
        if is_hex:
            options = "abcdef"
        elif script := _detect_script(character):
            options = (
                script.vowels
                if character.lower() in script.vowels
                else script.consonants
            )
        else:
            # Unicode groups letters by script, so sample from nearby code points.
            options = list(
                filter(
                    str.isalpha,
                    map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1)),
                )
            )
        return (
            self.pick(options).upper()
            if character.isupper()
            else self.pick(options).lower()
        )


def generate_surrogate(
    key: bytes, kind: str, value: str, attempt: int
) -> tuple[str, bool]:
    """Return a surrogate for a canonical value, and whether it is a common name that is not identifying on its own."""
    if common_names := _common_names(kind, value):
        # A keyed cyclic permutation ensures that no two names collide and none maps to itself.
        permutation = sorted(
            common_names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        return permutation[permutation.index(value) - 1], True
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    if kind in NUMBER_KINDS:
        return _generate_number(rng, kind, value + "0" * extra_length), False
    if kind == "email":
        return _generate_email(rng, key, "a" * extra_length + value), False
    if kind == "ipv4":
        return _generate_ipv4(rng, value, keep_widths=not extra_length), False
    if kind == "ipv6":
        groups = (
            group and f"{rng.pick(range(0x1000, 0x10000)):x}"
            for group in value.split(":")
        )
        return str(ipaddress.IPv6Address(":".join(groups))), False
    if kind == "iban":
        account = rng.scramble(value[4:])
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}",
            False,
        )
    if kind == "secret":
        return rng.scramble(value + "0" * extra_length), False
    if value[0] in HAN_SURNAMES:
        given_name = "".join(
            rng.pick(HAN_GIVEN[kind]) for _ in range(len(value) - 1 + extra_length)
        )
        return (
            generate_surrogate(key, "surname", value[0], attempt)[0] + given_name,
            False,
        )
    return _name(rng, kind, value, attempt), False


def apply_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format the surrogate with the original's separators or capitalisation."""
    if kind in (*NUMBER_KINDS, "iban"):
        characters = iter(surrogate)
        return "".join(
            next(characters) if old_char.isalnum() else old_char
            for old_char in original
        ) + "".join(characters)
    if kind in ("secret", "ipv4"):
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in ("email", "ipv6"):
        pairs = zip(surrogate, original.ljust(len(surrogate)), strict=False)
        return "".join(
            new_char.upper() if old_char.isupper() else new_char
            for new_char, old_char in pairs
        )
    return surrogate.capitalize()


def _detect_script(character: str) -> ScriptNames | None:
    return SCRIPTS.get(unicodedata.name(character, "").partition(" ")[0])


def _common_names(kind: str, value: str) -> list[str]:
    """Return the common names for the value's kind and script, or an empty list if it is not among them."""
    names = (
        list(HAN_SURNAMES)
        if kind == "surname"
        else getattr(_detect_script(value[0]), kind, "").split()
    )
    return names if value in names else []


def _generate_number(rng: _KeyedRandom, kind: str, digits: str) -> str:
    """Generate a number of the same length. Cards keep their network digit and Luhn remainder, valid or not."""
    first_digit = (
        digits[0] if kind == "card" or digits[0] == "0" else rng.pick("23456789")
    )
    number = first_digit + rng.scramble(digits[1:])
    if kind != "card":
        return number
    return number[:-1] + str(
        (luhn_remainder(digits) - luhn_remainder(number[:-1] + "0")) % 10
    )


def _generate_email(rng: _KeyedRandom, key: bytes, address: str) -> str:
    """Generate an e-mail address, mapping each domain consistently and preserving its top-level domain."""
    local_part, _, domain = address.rpartition("@")
    host, _, tld = domain.rpartition(".")
    return f"{rng.scramble(local_part)}@{_KeyedRandom(key, 'domain', domain).scramble(host)}.{tld}"


def _generate_ipv4(rng: _KeyedRandom, address: str, keep_widths: bool) -> str:
    ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.pick(ranges_by_width[len(octet)] if keep_widths else range(256)))
        for octet in address.split(".")
    )


def _name(rng: _KeyedRandom, kind: str, name: str, attempt: int) -> str:
    """Generate a pronounceable name of similar length in the same script, with a gendered ending where applicable."""
    script = _detect_script(name[0])
    if script is None:
        return rng.scramble(name + name[-1] * attempt)
    ending = {"female_name": script.female_ending, "male_name": script.male_ending}.get(
        kind, ""
    )
    syllable_count = max(2, (len(name) - len(ending)) // 2) + attempt // 2
    stem = "".join(
        rng.pick(script.consonants) + rng.pick(script.vowels)
        for _ in range(syllable_count)
    )
    return stem + rng.pick(script.consonants) + ending
