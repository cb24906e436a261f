"""Format-preserving pseudonymisation of personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from operator import or_
from string import digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.llm.arrays import UNSPACED
from plugbook.llm.expressions import let, expand_struct_once, check_column_conflicts
from plugbook.llm.feistel import FeistelCipher

# permute(values, radices) is the keyed permutation for one PII type.
Permute = Callable[[Column, Column], Column]

# The date range 1900 to 2099, factored as 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
_DIGIT_GROUP = r"(?:[ -]\d{4})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Korean uses spaces, but Hangul is included because particles attach directly to numbers.
_UNSPACED = (
    "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED) + "가-힣"
)
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]"
_MAILBOX_CHAR = f"[{_WORD_CHAR}._%+-]"
_MAILBOX = (
    f"(?:(?<!{_MAILBOX_CHAR}){_MAILBOX_CHAR}++|(?<![{_UNSPACED}])[{_UNSPACED}]++)"
)
# Common credential variable names, and the prefixes of well-known access keys and key ids.
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_KEY_PREFIX = "(?:gh[pousr]_|sk-|xox[abp]-)"
_KEY_ID_PREFIXES = ("AKIA", "ASIA")
_KEY_ID_PREFIX = f"(?:{'|'.join(_KEY_ID_PREFIXES)})"
_SECRET = (
    rf"(?:{_SECRET_NAME}|{_KEY_PREFIX}(?=[\w-]{{16}}))(?=[\w+/-]*\d)[\w+/-]{{8,}}+"
)
# A match cannot start or end inside a word or decimal number, except that a time may follow a date.
_START_BOUNDARY = rf"(?<![a-z])(?<!{_WORD_CHAR})(?<!\d\.)"
_END_BOUNDARY = rf"(?:(?!{_WORD_CHAR})(?!\.\d)|(?<=-\d\d-\d\d)(?=T\d\d))"
# First and last character of each Unicode range within which characters are permuted: digits, Latin, Greek,
# Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Thai, Georgian, kana, Han and Hangul.
_ALPHABET_RANGES = (
    *(
        "09",
        "AZ",
        "az",
        "ÀÖ",
        "ØÞ",
        "ßö",
        "øÿ",
        "Āſ",
        "ΑΡ",
        "ΣΩ",
        "άώ",
        "ЀЯ",
        "аџ",
        "ԱՖ",
        "աֆ",
    ),
    *(
        "\u05d0\u05ea",
        "\u0621\u063a",
        "\u0641\u064a",
        "अह",
        "กฮ",
        "აჰ",
        "ぁゖ",
        "ァヺ",
        "一龥",
        "가힣",
    ),
)


class PiiType(NamedTuple):
    name: str
    pattern: str
    # Returns a pseudonym of equal byte length for a match or its valid prefix, or null if validation fails.
    pseudonym: Callable[[Column, Permute], Column]


def pseudonymise(
    documents: DataFrame, key: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Replace PII in `documents` (`doc_id`, `text`) with pseudonyms derived from `key`.

    A pseudonym has the same length and format as the original value and passes the same validation.
    The mapping is one-to-one and consistent across documents, needs no lookup table or shuffle, and can
    be reversed with `reidentify`. Matches that fail validation, such as sixteen digits with a wrong
    check digit, are left unchanged, but a valid value starting inside one is still detected. If valid
    values overlap, the first is replaced. As with any permutation, a value may map to itself by chance.
    A hash of the key appears in the query plan, so treat Spark's logs as being as sensitive as the key.

    Returns `doc_id`, the passthrough columns in `carry`, the new `text`, `n_replaced`, and one count
    per entry in `PII_TYPES`. Null and empty texts are returned unchanged with zero counts, and long
    texts are scanned in full. Null ids are preserved, duplicate rows get the same result, other columns
    are ignored, and empty input produces empty output. Raises ValueError if a column in `carry`
    conflicts with an output column, `rewritten` or `kinds`.
    """
    return _replace_pii(documents, FeistelCipher(key), carry)


def reidentify(documents: DataFrame, key: str, carry: Sequence[str] = ()) -> DataFrame:
    """Reverse `pseudonymise` using the same key.

    The round trip fails only if a pseudonym happens to form another valid value with adjacent digits. For
    example, this affects one in ten space-separated card numbers that follow a four-digit number other than a year.
    """
    return _replace_pii(documents, FeistelCipher(key, inverse=True), carry)


def _replace_pii(
    documents: DataFrame, cipher: FeistelCipher, carry: Sequence[str]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("Pseudonyms need a key")
    check_column_conflicts(
        carry,
        [
            "doc_id",
            "text",
            "n_replaced",
            "rewritten",
            "kinds",
            *(f"n_{pii_type.name}" for pii_type in PII_TYPES),
        ],
    )
    text = F.col("text")
    # Use a lookahead to find matches at every start position, including overlapping ones.
    pattern = F.lit(
        f"{_START_BOUNDARY}(?=({'|'.join(pii_type.pattern for pii_type in PII_TYPES)}){_END_BOUNDARY})"
    )

    def build_candidate(match: Column, start: Column) -> Column:
        result = F.when(F.lit(False), None)
        for pii_type in PII_TYPES:
            pseudonym = pii_type.pseudonym(
                match, partial(cipher.permute, tweak=F.lit(pii_type.name))
            )
            replacement = F.struct(
                F.lit(pii_type.name).alias("kind"),
                start.alias("start"),
                pseudonym.alias("new"),
            )
            result = result.when(
                match.rlike(rf"\A(?:{pii_type.pattern})\z"), replacement
            )
        return result

    def replace_matches(matches: Column) -> Column:
        # Prepend a space so that `split` does not drop an empty first segment.
        segment_lengths = F.transform(
            F.split(F.concat(F.lit(" "), text), pattern),
            lambda segment: F.octet_length(segment),
        )
        starts = F.slice(let(segment_lengths, _prefix_sums), 1, F.size(matches))
        valid = F.filter(
            F.zip_with(matches, starts, build_candidate),
            lambda found: found["new"].isNotNull(),
        )
        changed = let(
            let(valid, _drop_overlapping_matches),
            lambda replacements: _apply_replacements(text, replacements),
        )
        unchanged = F.struct(
            text.alias("rewritten"), F.array().cast("array<string>").alias("kinds")
        )
        return F.when(F.size(matches) > 0, changed).otherwise(unchanged)

    # Prefilter: every match contains a digit, "@" or a key id prefix, which is much cheaper to check than the full pattern.
    may_contain_pii = reduce(
        or_, map(text.contains, _KEY_ID_PREFIXES), text.rlike("[0-9@]")
    )
    matches = F.when(may_contain_pii, F.regexp_extract_all(text, pattern, 1)).otherwise(
        F.array().cast("array<string>")
    )
    rewritten = documents.select(
        "doc_id", *carry, expand_struct_once(let(matches, replace_matches))
    )
    num_replaced = F.size("kinds").cast("long")
    return rewritten.select(
        "doc_id",
        *carry,
        F.col("rewritten").alias("text"),
        num_replaced.alias("n_replaced"),
        *(
            (num_replaced - F.size(F.array_remove("kinds", pii_type.name))).alias(
                f"n_{pii_type.name}"
            )
            for pii_type in PII_TYPES
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, doubling the stride each pass so that texts with many matches take O(n log n) steps."""
    passes = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )


def _match_end(found: Column) -> Column:
    return found["start"] + F.octet_length(found["new"])


def _drop_overlapping_matches(valid: Column) -> Column:
    """Greedily select non-overlapping matches from left to right."""

    def step(acc: Column, found: Column) -> Column:
        is_selected = found["start"] >= acc["end"]
        flags = F.concat(acc["flags"], F.when(is_selected, "1").otherwise("0"))
        return F.struct(
            F.when(is_selected, _match_end(found)).otherwise(acc["end"]).alias("end"),
            flags.alias("flags"),
        )

    flags = F.aggregate(
        valid, F.struct(F.lit(0).alias("end"), F.lit("").alias("flags")), step
    )["flags"]
    return let(
        F.split(flags, ""),
        lambda mask: F.filter(valid, lambda _, index: mask[index] == "1"),
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Apply `replacements` to `text`. Their start positions are 1-based byte offsets."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(F.transform(replacements, _match_end), 1)
        ends = F.array_append(replacements["start"], F.length(text_bytes) + 1)
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(text_bytes, start, end - start).cast("string"),
        )

    # Regexes read invalid UTF-8 bytes as U+FFFD, so normalise the text the same way to keep the offsets aligned.
    rewritten = _interleave(
        let(F.regexp_extract(text, "(?s).*", 0).cast("binary"), extract_gaps),
        replacements["new"],
    )
    return F.struct(rewritten.alias("rewritten"), replacements["kind"].alias("kinds"))


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _replace_digits(template: Column, new_digits: Column) -> Column:
    """Replace the digits in `template` with `new_digits`, in order."""
    return _interleave(F.split(template, r"\d"), F.split(new_digits, ""))


def _permute_digits(number: Column, permute: Permute) -> Column:
    values = permute(F.split(number, ""), F.array_repeat(F.lit(10), F.length(number)))
    return F.array_join(values.cast("array<string>"), "")


def _permute_characters(text: Column, permute: Permute) -> Column:
    """Permute characters within their `_ALPHABET_RANGES` range, leaving others unchanged. Return null if none is in a range."""

    def get_char_info(character: Column) -> Column:
        alphabet = F.get(
            F.filter(
                F.lit(list(_ALPHABET_RANGES)),
                lambda bounds: character <= F.substring(bounds, 2, 1),
            ),
            0,
        )
        code_point = F.ascii(character)

        def build_char_info(bounds: Column) -> Column:
            first = F.ascii(bounds)
            last = F.ascii(F.substring(bounds, 2, 1))
            radix = F.when(code_point >= first, last - first + 1).otherwise(1)
            return F.struct(
                character.alias("character"),
                F.least(first, code_point).alias("first"),
                radix.alias("radix"),
            )

        return let(alphabet, build_char_info)

    def decode_character(char_info: Column, value: Column) -> Column:
        decoded = F.decode(
            F.unhex(F.lpad(F.hex(char_info["first"] + value), 4, "0")), "UTF-16BE"
        )
        return F.when(char_info["radix"] > 1, decoded).otherwise(char_info["character"])

    def apply_permutation(char_infos: Column) -> Column:
        values = F.transform(
            char_infos,
            lambda char_info: F.ascii(char_info["character"]) - char_info["first"],
        )
        characters = F.zip_with(
            char_infos, permute(values, char_infos["radix"]), decode_character
        )
        return F.when(
            F.array_max(char_infos["radix"]) > 1, F.array_join(characters, "")
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit("."), 0), get_char_info),
        apply_permutation,
    )


def _pseudonymise_email(match: Column, permute: Permute) -> Column:
    """Pseudonymise an email address, preserving only the top-level domain."""
    name, tld = (F.regexp_extract(match, r"(.*)(\.[^.]*)", group) for group in (1, 2))
    return F.concat(_permute_characters(name, permute), tld)


def _pseudonymise_credential(match: Column, permute: Permute) -> Column:
    """Pseudonymise a credential, preserving its variable name and key prefix."""
    pattern = f"((?:{_SECRET_NAME})?(?:{_KEY_PREFIX}|{_KEY_ID_PREFIX})?)(.*)"
    prefix, secret = (F.regexp_extract(match, pattern, group) for group in (1, 2))
    return F.concat(prefix, _permute_characters(secret, permute))


def _pseudonymise_card(match: Column, permute: Permute) -> Column:
    """Pseudonymise a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def is_valid(number: Column) -> Column:
        return F.call_function("luhn_check", number)

    def append_check_digit(payload: Column) -> Column:
        return F.filter(
            F.transform(
                F.split(F.lit(digits), ""),
                lambda check_digit: F.concat(payload, check_digit),
            ),
            is_valid,
        )[0]

    number = _extract_digits(match)
    account = _permute_digits(F.substr(number, F.lit(2), F.length(number) - 2), permute)
    return F.when(
        is_valid(number),
        _replace_digits(
            match, let(F.concat(F.left(number, F.lit(1)), account), append_check_digit)
        ),
    )


def _pseudonymise_iban(match: Column, permute: Permute) -> Column:
    """Pseudonymise an IBAN by permuting the account digits and recomputing the two check digits.

    Text following an IBAN can look like additional groups, so the longest valid prefix is used.
    """

    def compute_mod97(iban: Column) -> Column:
        rearranged = F.split(
            F.regexp_replace(F.replace(iban, F.lit(" ")), "(....)(.*)", "$2$1"), ""
        )
        values = F.transform(
            rearranged, lambda character: F.conv(character, 36, 10).cast("int")
        )
        return F.aggregate(
            values,
            F.lit(0),
            lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97,
        )

    def is_valid(iban: Column) -> Column:
        return (
            (compute_mod97(iban) == 1)
            & (F.length(_extract_digits(iban)) > 2)
            & F.substring(iban, 3, 2).between("02", "98")
        )

    def build_pseudonym(iban: Column) -> Column:
        def format_with_check_digits(account: Column) -> Column:
            check_digits = 98 - compute_mod97(
                _replace_digits(iban, F.concat(F.lit("00"), account))
            )
            return _replace_digits(
                iban, F.concat(F.lpad(check_digits.cast("string"), 2, "0"), account)
            )

        return F.when(
            iban.isNotNull(),
            let(
                _permute_digits(F.substr(_extract_digits(iban), F.lit(3)), permute),
                format_with_check_digits,
            ),
        )

    # A space-separated IBAN has four to nine groups, each five characters long including the space.
    prefixes = F.transform(
        F.sequence(F.lit(9), F.lit(4)),
        lambda num_groups: F.substr(match, F.lit(1), 5 * num_groups - 1),
    )
    return let(
        F.get(F.filter(F.array_distinct(prefixes), is_valid), 0), build_pseudonym
    )


def _pseudonymise_ssn(match: Column, permute: Permute) -> Column:
    """Pseudonymise an SSN. Valid area numbers are 001 to 899 except 666; group and serial numbers start at 1."""

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("long"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    area, group, serial = (F.split(match, "-")[index].cast("int") for index in range(3))
    values = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(permute(values, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymise_phone(match: Column, permute: Permute) -> Column:
    """Pseudonymise a phone number, preserving the country code if North American and the first two digits otherwise."""
    number = _extract_digits(match)
    prefix_length = F.when(match.rlike(r"^\+[2-9]"), 2).otherwise(F.length(number) - 10)
    return _replace_digits(
        match,
        F.concat(
            F.left(number, prefix_length),
            _permute_digits(F.substr(number, prefix_length + 1), permute),
        ),
    )


def _pseudonymise_ip_address(match: Column, permute: Permute) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(match, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    permuted = permute(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    return F.array_join(
        F.zip_with(
            permuted, lower_bounds, lambda value, low: (value + low).cast("string")
        ),
        ".",
    )


def _pseudonymise_date(match: Column, permute: Permute) -> Column:
    """Pseudonymise a date consistently across the year-month-day, day.month.year and month/day/year formats."""

    def format_date(permuted: Column) -> Column:
        iso_date = F.date_add(
            F.lit(_FIRST_DAY), (permuted[0] * _DAY_RADICES[1] + permuted[1]).cast("int")
        ).cast("string")
        template = (
            F.when(match.contains("."), "$3.$2.$1")
            .when(match.contains("/"), "$2/$3/$1")
            .otherwise("$0")
        )
        return F.regexp_replace(iso_date, F.lit("(....)-(..)-(..)"), template)

    iso_date = F.regexp_replace(
        F.regexp_replace(match, r"(..)\.(..)\.(....)", "$3-$2-$1"),
        "(..)/(..)/(....)",
        "$3-$1-$2",
    )
    day_offset = F.datediff(iso_date.try_cast("date"), F.lit(_FIRST_DAY))
    values = F.array(
        F.floor(day_offset / _DAY_RADICES[1]), day_offset % _DAY_RADICES[1]
    )
    return F.when(
        day_offset.isNotNull(),
        let(permute(values, F.lit(list(_DAY_RADICES))), format_date),
    )


# Listed in priority order: if several types match at the same position, the first takes precedence.
PII_TYPES = (
    PiiType(
        "emails",
        rf"{_MAILBOX}@[\p{{L}}\p{{N}}.-]{{1,253}}\.\p{{L}}{{2,24}}",
        _pseudonymise_email,
    ),
    PiiType(
        "credentials",
        rf"{_SECRET}|{_KEY_ID_PREFIX}[A-Z\d]{{16}}",
        _pseudonymise_credential,
    ),
    PiiType(
        "ibans",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiType(
        "cards",
        rf"\d{{13,19}}|(?!{_YEAR}{_DIGIT_GROUP}{{4}})\d{{4}}{_DIGIT_GROUP}{{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}",
        _pseudonymise_card,
    ),
    PiiType("ssns", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType("ip_addresses", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    PiiType(
        "dates",
        rf"{_YEAR}-\d\d-\d\d|\d\d\.\d\d\.{_YEAR}|\d\d/\d\d/{_YEAR}",
        _pseudonymise_date,
    ),
    PiiType(
        "phones",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ -]?\(?\d\)?){6,13}\d",
        _pseudonymise_phone,
    ),
)
