"""Replace PII with format-preserving surrogates using built-in Spark functions.

Each mention is normalised to an identity, such as the digits of a number, a lowercased email address or the stem of a
family name. Each identity in the corpus gets a surrogate generated from a keyed hash, with a retry if it collides with
a real identity or another surrogate. The surrogate is then formatted to match each mention. As a result, an entity is
replaced consistently across all documents, and distinct entities stay distinct.
"""

from __future__ import annotations

import hmac
import itertools
import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.sql import aliased_columns, over, text_literal
from skyledger.llm.personal_names import (
    FAMILY_NAME_SUFFIXES,
    GIVEN_NAMES,
    LETTERS,
    TITLES,
)
from skyledger.operators.skew import skew_safe_join
from skyledger.sources.scratch import materialize

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DIGIT_GROUPS = r"(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
_CAPITALISED = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"

EMAIL = r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
NUMBER_PATTERNS = {
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": rf"(?:\+1[ .-]?|1-)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[.-]\d{{4}}|\+[1-9]\d{{1,2}}{_DIGIT_GROUPS}",
}

# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT",
    28: "CY HU PL",
    29: "BR UA",
}

_IBAN = r"(?=[A-Z]{{2}}\d)(?:{})(?![\p{{L}}\d])".format(
    "|".join(
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
)
_NUMBER = (
    rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})(?![\p{{L}}\d]|\.\d)"
)
_NAME_PREFIX = rf"(?:{_GIVEN_NAME}|(?:{'|'.join(TITLES)})\.?) (?:\p{{Lu}}\. )?(?!(?:{'|'.join(TITLES)})\b)"
_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"
_FAMILY_NAME = (
    rf"(?=\p{{Lu}}){_WORD_START}{_NAME_PREFIX}(?=({_CAPITALISED}){_WORD_END})"
)
_NON_NAME_PII = f"{EMAIL}|{_IBAN}|{_NUMBER}"
_COUNTRY_CODE = text_literal(r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d)|1-)")
_FAMILY_NAME_SUFFIX = text_literal(rf"(?<=...)(?:{'|'.join(FAMILY_NAME_SUFFIXES)})$")
_AMBIGUOUS_STEM = f"kind = 'family_name' AND (surrogate RLIKE {_FAMILY_NAME_SUFFIX} OR surrogate RLIKE '^(?:{_GIVEN_NAME})$')"

_ENTITIES_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, surrogate: string>>"
)
_ATTEMPTS_PER_LENGTH = 8


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout each ``text`` and record the replacements in ``entities``.

    Detects email addresses, card, bank account, phone and social security numbers, IPv4 addresses, and names in Latin,
    Cyrillic and Greek script. A capitalised word that follows a given name or title at least once is treated as a
    family name throughout that text, and the text's given names are then replaced too. Each entity has a ``kind``,
    ``start`` and exclusive ``end`` offsets in code points of the original text, and a ``surrogate``.

    Names keep their script, gender and suffix. Numbers keep their punctuation and country or card network, and cards
    and accounts get valid check digits. A surrogate is longer than the original only if the format's value space is
    nearly exhausted.

    All rows and other columns are preserved, except that an existing ``entities`` column is overwritten. Null, empty
    and PII-free texts are unchanged and have no entities. The result depends only on the key and the set of texts.
    """
    rows_df = docs.drop("entities").selectExpr(
        "struct(*) AS row", "make_valid_utf8(text) AS text"
    )
    has_non_name_pii = f"text RLIKE '[0-9@]' AND text RLIKE {text_literal(f'{_WORD_START}(?:{_NON_NAME_PII})')}"
    has_pii = (
        f"nvl({has_non_name_pii} OR text RLIKE {text_literal(_FAMILY_NAME)}, false)"
    )
    pii_df = materialize(
        rows_df.filter(has_pii).selectExpr("row", "unhex(sha2(text, 256)) AS digest"),
        "personal",
    )
    mentions_df = materialize(_extract_mentions(pii_df), "mentions")

    # Use a derived key so the caller's key never appears in query plans or logs.
    secret = hmac.digest(key.encode(), b"surrogates", "sha256").hex()
    mapping_df = assign_surrogates(
        mentions_df.filter("kind != 'given_name'")
        .select("kind", "identity")
        .distinct(),
        secret,
    )
    formatted_df = skew_safe_join(
        mentions_df, mapping_df, ["kind", "identity"], "left"
    ).withColumn("surrogate", expr(_format_surrogate(secret)))
    entity = "struct(start, gap, struct(kind, start, start + length(mention) AS end, surrogate) AS entity)"
    parts_df = formatted_df.groupBy("digest").agg(
        *aliased_columns(parts=f"sort_array(collect_list({entity}))")
    )

    head = "array_join(transform(parts, part -> part.gap || part.entity.surrogate), '')"
    tail = (
        "substr(make_valid_utf8(row.text), int(element_at(parts, -1).entity.end) + 1)"
    )
    changed_df = skew_safe_join(pii_df, parts_df, ["digest"]).select(
        col("row").withField("text", expr(f"{head} || {tail}")).alias("row"),
        *aliased_columns(entities="parts.entity"),
    )
    unchanged_df = rows_df.filter(f"NOT {has_pii}").select(
        "row.*", *aliased_columns(entities=f"CAST(array() AS {_ENTITIES_TYPE})")
    )
    return changed_df.select("row.*", "entities").union(unchanged_df)


def assign_surrogates(identities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) row a unique ``surrogate`` that matches no real identity.

    When several identities generate the same value, the smallest keeps it and the rest retry. A generated stem is also
    retried if it matches a given name or a shorter stem plus a suffix, since two people could then get the same name.
    """
    pending_df = materialize(identities, "identities")
    reserved_df = pending_df.selectExpr("kind", "identity AS surrogate")
    assigned_dfs = []
    for attempt in itertools.count():
        seed = f"sha2(concat_ws(':', {text_literal(secret)}, {attempt}, kind, identity), 256)"
        candidates_df = pending_df.select("*", *aliased_columns(seed=seed)).select(
            "kind", "identity", *aliased_columns(surrogate=_generate_surrogate(attempt))
        )
        valid_df = candidates_df.filter(f"NOT ({_AMBIGUOUS_STEM})")
        by_surrogate = valid_df.unionByName(
            reserved_df, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        accepted_df = by_surrogate.agg(
            *aliased_columns(
                identity="min(identity)", free="every(identity IS NOT NULL)"
            )
        ).filter("free")
        assigned_dfs.append(materialize(accepted_df.drop("free"), "surrogates"))
        if assigned_dfs[-1].count() == pending_df.count():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved_df = reserved_df.unionByName(assigned_dfs[-1].drop("identity"))
        pending_df = materialize(
            pending_df.join(assigned_dfs[-1], ["kind", "identity"], "left_anti"),
            "identities",
        )


def _extract_mentions(pii_df: DataFrame) -> DataFrame:
    """Return one row per mention in each distinct text, with the text since the previous mention in ``gap``."""
    family_names = f"array_join(array_distinct(regexp_extract_all(text, {text_literal(_FAMILY_NAME)}, 1)), '|')"
    prefix = rf"{_WORD_START}(?:{_NON_NAME_PII}|(?=\p{{Lu}})(?:"
    suffix = rf"){_WORD_END}(?!-\p{{Lu}}))"
    names = f"if(families = '', '(?!)', families || {text_literal('|' + _GIVEN_NAME)})"
    texts_df = pii_df.selectExpr(
        "digest", "make_valid_utf8(row.text) AS text"
    ).distinct()
    patterns_df = texts_df.select("*", *aliased_columns(families=family_names)).select(
        "digest",
        "text",
        *aliased_columns(
            pattern=f"concat({text_literal(prefix)}, {names}, {text_literal(suffix)})"
        ),
    )
    matches_df = patterns_df.select(
        "*",
        *aliased_columns(
            gap="split(text, pattern)", mention="regexp_extract_all(text, pattern, 0)"
        ),
    )
    exploded_df = matches_df.selectExpr(
        "digest", "posexplode(arrays_zip(gap, mention))"
    ).select("digest", "pos", "col.*")

    regexes = {
        "email": EMAIL,
        "iban": _IBAN,
        **NUMBER_PATTERNS,
        "given_name": _GIVEN_NAME,
    }
    kind = " ".join(
        f"WHEN mention RLIKE {text_literal(f'^(?:{regex})$')} THEN '{k}'"
        for k, regex in regexes.items()
    )
    start = f"sum(length(gap) + length(mention)) {over(['digest'], 'pos')} - length(mention)"
    classified_df = exploded_df.filter("mention IS NOT NULL").select(
        "*", *aliased_columns(kind=f"CASE {kind} ELSE 'family_name' END")
    )
    identity = f"""CASE kind
        WHEN 'email' THEN lower(mention)
        WHEN 'family_name' THEN regexp_replace(mention, {_FAMILY_NAME_SUFFIX}, '')
        WHEN 'given_name' THEN mention
        WHEN 'ip' THEN mention
        WHEN 'iban' THEN replace(mention, ' ')
        ELSE regexp_replace(regexp_replace(mention, {_COUNTRY_CODE}, ''), '[^0-9]', '') END"""
    return classified_df.select(
        "digest",
        "gap",
        "mention",
        "kind",
        *aliased_columns(start=start, identity=identity),
    )


def _generate_surrogate(attempt: int) -> str:
    """Return SQL deriving a surrogate from ``identity`` and ``seed``, longer every few attempts so retries terminate."""
    extra_length = attempt // _ATTEMPTS_PER_LENGTH

    def sample_char(alphabet: str, position: str) -> str:
        return f"substr({alphabet}, 1 + int(pmod(xxhash64(seed, {position}), length({alphabet}))), 1)"

    def sample_string(length: str, alphabet: str) -> str:
        return f"array_join(transform(sequence(1, {length} + {extra_length}), at -> {sample_char(alphabet, 'at')}), '')"

    def get_alphabet(text_expr: str) -> str:
        script_cases = (
            f"WHEN {text_expr} RLIKE '^\\\\p{{Is{script}}}' THEN if(at % 2 = 1, '{consonants}', '{vowels}')"
            for script, (consonants, vowels) in LETTERS.items()
        )
        return f"CASE {' '.join(script_cases)} ELSE '{''.join(LETTERS['Latin'])}' END"

    digits = "'0123456789'"
    card = f"left(identity, 1) || {sample_string('length(identity) - 2', digits)}"
    doubled = f"translate(digit, {digits}, '0246813579')"
    luhn_terms = f"transform(split(reverse({card}), ''), (digit, at) -> if(at % 2 = 0, {doubled}, digit))"
    check_digit = (
        f"pmod(-aggregate({luhn_terms}, 0, (total, term) -> total + int(term)), 10)"
    )
    octets = (
        f"pmod(xxhash64(seed, {i}), {size})"
        for i, size in enumerate((223, 256, 256, 256 * 10**extra_length))
    )
    # Preserve the top-level domain and all punctuation in email addresses.
    address = f"repeat('0', {extra_length}) || regexp_replace(identity, '[^.]+$', '')"
    email_chars = f"CASE WHEN c RLIKE '[0-9]' THEN {digits} WHEN c RLIKE '\\\\p{{L}}' THEN {get_alphabet('c')} ELSE c END"
    masked_address = f"array_join(transform(split({address}, ''), (c, at) -> {sample_char(email_chars, 'at')}), '')"
    iban_chars = f"if(c < 'A', {digits}, '{string.ascii_uppercase}')"
    account = f"array_join(transform(split(substr(identity, 5), ''), (c, at) -> {sample_char(iban_chars, 'at')}), '')"
    # Compute the ISO 13616 (mod 97) check digits, where each letter expands to two digits.
    mod97_step = "(rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97"
    iban_checksum = f"98 - aggregate(split({account} || left(identity, 2) || '00', ''), 0, {mod97_step})"
    return f"""CASE kind
        WHEN 'email' THEN {masked_address} || substring_index(identity, '.', -1)
        WHEN 'family_name' THEN initcap({sample_string('greatest(length(identity) | 1, 5)', get_alphabet('identity'))})
        WHEN 'ip' THEN concat_ws('.', 1 + {', '.join(octets)})
        WHEN 'card' THEN {card} || {check_digit}
        WHEN 'iban' THEN left(identity, 2) || lpad(string({iban_checksum}), 2, '0') || {account}
        ELSE {sample_string('length(identity)', f"if(at = 1, '2345678', {digits})")} END"""


def _format_surrogate(secret: str) -> str:
    """Return SQL that formats ``surrogate`` to match its ``mention``.

    There are too few given names to exclude those in the corpus. Instead, each maps to the next name of the same script
    and gender in a keyed cyclic order, so the mapping is one-to-one and no name maps to itself.
    """
    map_entries = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        map_entries += (
            f"'{name}', '{next_name}'"
            for name, next_name in itertools.pairwise([*cycle, cycle[0]])
        )

    def apply_format(template: str) -> str:
        separators = f"split({template}, '[0-9A-Z]')"
        return f"array_join(zip_with({separators}, split(surrogate, ''), (marks, sign) -> concat_ws('', marks, sign)), '')"

    national_number = f"regexp_replace(mention, {_COUNTRY_CODE}, '')"
    return f"""CASE
        WHEN kind = 'given_name' THEN map({', '.join(map_entries)})[mention]
        WHEN kind = 'family_name' THEN surrogate || regexp_extract(mention, {_FAMILY_NAME_SUFFIX}, 0)
        WHEN kind IN ('email', 'ip') THEN surrogate
        WHEN kind = 'iban' THEN {apply_format('mention')}
        ELSE regexp_extract(mention, {_COUNTRY_CODE}, 0) || {apply_format(national_number)} END"""
